"""Small test feeds. All names, values and data errors are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchmart.sources.feeds import FEED_SCHEMAS

SCHEMAS = {
    feed: pa.schema((column, pa.string()) for column in FEED_SCHEMAS[feed])
    for feed in FEED_SCHEMAS
}
SCHEMAS["results_late"] = pa.schema(
    [
        ("delivery_id", pa.int64()),
        ("received_at", pa.timestamp("us", "UTC")),
        *SCHEMAS["results"],
    ]
)
SCHEMAS["picks_csv"] = pa.schema(
    [("file_id", pa.int64()), ("record_no", pa.int64()), ("record_text", pa.string())]
)
SCHEMAS["team_sheets"] = pa.schema(
    {
        "match_id": pa.int64(),
        "played_on": pa.date32(),
        "team": pa.string(),
        "opponent": pa.string(),
        "player_id": pa.int64(),
    }
)

Rows = list[dict]


def write_file(path: Path, feed: str, rows: Rows) -> None:
    """Write a feed's rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[feed]), path)


def write_feeds(folder: Path, **feeds: Rows) -> str:
    """Write one Parquet file per feed. Omitted feeds are written as empty tables."""
    for feed in SCHEMAS:
        write_file(folder / f"{feed}.parquet", feed, feeds.get(feed, []))
    return str(folder)


def write_csv_feeds(folder: Path, feeds: dict[str, Rows]) -> str:
    """Write one CSV file for each of the four source feeds present in `feeds`."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed in feeds.keys() & FEED_SCHEMAS.keys():
        header = list(FEED_SCHEMAS[feed])
        records = [
            header,
            *([row.get(column) for column in header] for row in feeds[feed]),
        ]
        text = "".join(f"{format_csv_record(fields)}\n" for fields in records)
        (folder / f"{feed}.csv").write_bytes(text.encode())
    return str(folder)


def read_rows(feed_dir: str, feed: str) -> Rows:
    return pq.read_table(f"{feed_dir}/{feed}.parquet").to_pylist()


def make_rows(columns: str, *rows: tuple) -> Rows:
    """Build row dicts from space-separated column names. Tuples may omit trailing columns."""
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def make_example_feeds() -> dict[str, Rows]:
    """Build five matches that can be checked by hand and on which the two layers differ."""
    stats = " ".join(
        f"m{{0}}_{stat}" for stat in "kills assists deaths kast adr rating".split()
    )
    rounds = " ".join(
        f"r{n}_{field}" for n in (1, 2, 3) for field in ("t1", "t2", "winner")
    )
    ana = ("7", "ana", "FR")
    return {
        "picks": make_rows(
            "match_id date event_id best_of inverted_teams team_1 team_2 left_over"
            " t1_removed_1 t2_removed_1 t1_picked_1 t2_picked_1",
            ("1", "2020-12-31", "10", "3", "0", " Ants ", "Bees", "Edge")
            + ("Cave", "Dune", "Arena", "Bridge"),
            (
                "#2",
                "2021-01-03",
                "e11",
                "bo1",
                " YES ",
                "Bees",
                "Cats",
                "Arena",
                "0.0",
                " ",
            ),
            ("3", None, "10", "none", "maybe", "Cats", "Ants", "Bridge"),
            ("4", "2021-01-04", "10", "1", None, "Ants", " ", "Arena", "Cave", "Dune"),
            ("n/a", "2021-01-02", "12", "1", "n", "Dogs", "Ants", "Fort"),
        ),
        "results": make_rows(
            "match_id event_id _map team_1 team_2 result_1 result_2"
            " map_winner starting_ct match_winner rank_1 rank_2",
            (
                "1",
                "10",
                "Arena",
                "Ants",
                "Bees",
                "16",
                "9",
                "Ants",
                "Bees",
                "Ants",
                "9",
                "7",
            ),
            (
                "1",
                "10",
                "Bridge",
                "Ants",
                "Bees",
                "15",
                "15",
                None,
                "1",
                "Ants",
                "#10",
                "7",
            ),
            (
                "2",
                "11",
                "Arena",
                "Bees",
                "Cats",
                "16",
                None,
                " Bees",
                "Bees",
                "1",
                "7",
                "12",
            ),
            (
                "3",
                "10",
                "Bridge",
                "Cats",
                "Ants",
                "5",
                "16",
                "Ants",
                "Cats",
                "Ants ",
                "12",
                "9",
            ),
            (
                "99",
                "13",
                "Arena",
                "Eels",
                "Ants",
                "16",
                "2",
                "Eels",
                "Eels",
                "Eels",
                "20",
                "9",
            ),
        ),
        "economy": make_rows(
            f"match_id event_id _map team_1 team_2 {rounds}",
            ("1", "10", "Arena", "Ants", "Bees", "4350.0", "$4,100", "Ants")
            + (None, "900", "2", None, None, "Bees"),
            ("1", "10", "Edge", "Ants", "Bees", "800", "800", "Bees"),
        ),
        "players": make_rows(
            "player_id player_name country match_id event_id event_name team opponent"
            f" map_1 {stats.format(1)} map_2 {stats.format(2)}",
            (*ana, "1", "10", "Winter Cup", "Ants", "Bees")
            + ("Arena", "20", "3", "10", "75.0%", "88.4", "1.30")
            + ("Bridge", "12", "1", "0", None, None, "1.05"),
            ("8", " ", None, "2", "11", None, "Bees", None, "Arena"),
            (*ana, "3", "10", "Autumn Cup", "Ants", "Cats")
            + ("Bridge", "9", "2", "18", "50", "41.0", "0.60"),
            ("9", "cy", "DE", "99", "13", "Open", "Eels", "Ants")
            + ("Arena", "30", "1", "5", "90", "120.5", "1.90"),
        ),
    }


_TEAMS = ["Ants", "Bees", 'Cats, "B"', "Dögs", "\U0001f41d Hive", "\uffee Ring"]
_MAPS = ["Arena", "Bridge", "Cave", "Öde"]
_BLANKS = [None, "", "  "]
_CORRUPT_VALUES = {
    "id": "n/a|#3|007|1.0|１２|9223372036854775807|9223372036854775808",
    "integer": "-|-5|16.0|$4,100|1e1|12\n|7 |0|2147483647|2147483648|00000000000004|1２",
    "decimal": "-|.|-.|5.|.5|-0.0005|1.2.3|1,5|75.0%|1e2|1-|0.0000005|-0.0000005|1000000000000"
    "|999999.9999995|+1.5|n/a|1.５",
    "name": " Ants |ants|Ants\t|Ant|Dögs|\xa0Bees|0.0|1|Unknown|a\nb|it's \\| Arena|Arena",
    "date": "postponed|2020-02-30|29/2/2020| 2021-1-3 |2020-03-05\n|5/3/20|0999-01-01"
    "|2020-03-05T10:00|\t2020-03-05|2019-12-30|31/12/2018|2020-13-01",
    "flag": " YES |No|T|f|on|1.0|\ty|y\n",
    "text": '1|2| Ants|Bees |a "b", c|x\r\ny|\r|\\|"|#|NULL',
}


def generate_dirty_feeds(seed: int, n_matches: int = 260) -> dict[str, Rows]:
    """Generate realistic matches, then add corrupt values, duplicates, key conflicts and skew."""
    rng = random.Random(seed)
    feeds: dict[str, Rows] = {feed: [] for feed in FEED_SCHEMAS}
    for match_id in range(1, n_matches + 1):
        for feed, rows in _generate_match(rng, match_id).items():
            feeds[feed] += rows if rng.random() > 0.03 else []
    for feed, rows in feeds.items():
        for row in rows:
            _corrupt_row(rng, feed, row)
        rows += [dict(row) for row in rng.sample(rows, len(rows) // 25)]
        rows += [{**row, "event_id": "77"} for row in rng.sample(rows, len(rows) // 40)]
        rows += [{**row, "match_id": "m5"} for row in rng.sample(rows, 8)] + [
            rows[0]
        ] * 3
        rows += [{}]
        rng.shuffle(rows)
    return {
        **feeds,
        "results_late": _generate_deliveries(rng, feeds["results"]),
        "picks_csv": _generate_csv_records(rng, feeds["picks"]),
    }


def _generate_match(rng: random.Random, match_id: int) -> dict[str, Rows]:
    teams = rng.sample(_TEAMS, 2)
    played_maps = rng.sample(_MAPS, rng.randint(1, 3))
    ids = {"match_id": str(match_id), "event_id": str(rng.randint(1, 5))}
    header = {**ids, "team_1": teams[0], "team_2": teams[1]}
    veto = {
        column: rng.choice([*_MAPS, "0.0"])
        for column in list(FEED_SCHEMAS["picks"])[8:]
    }
    day = datetime(2020, 11, 20) + timedelta(days=rng.randint(0, 80))
    picks = {
        **header,
        **veto,
        "date": f"{day:%Y-%m-%d}",
        "best_of": "3",
        "inverted_teams": "0",
    }
    if rng.random() < 0.1:
        header = {**ids, "team_1": teams[1], "team_2": teams[0]}

    results, economy = [], []
    for map_name in played_maps:
        score_columns = (
            "result_1 result_2 ct_1 t_1 ct_2 t_2 map_wins_1 map_wins_2".split()
        )
        results.append(
            {
                **header,
                "_map": map_name,
                "rank_1": str(rng.randint(1, 150)),
                "rank_2": "20",
            }
            | {column: str(rng.randint(5, 12)) for column in score_columns}
            | {
                label: rng.choice(teams)
                for label in ("map_winner", "starting_ct", "match_winner")
            }
        )
        economy.append({**header, "_map": map_name, "t1_start": "ct", "t2_start": "t"})
        for n in range(1, rng.choice([1, 20, 31, 31])):
            economy[-1][f"r{n}_t1"] = str(rng.randrange(1000, 33000, 50))
            economy[-1][f"r{n}_t2"] = str(rng.randrange(1000, 33000, 50))
            economy[-1][f"r{n}_winner"] = teams[(rng.random() < 0.75) == (n > 8)]

    players = []
    for team, opponent in (teams, teams[::-1]):
        first_id = 4 * _TEAMS.index(team) + 1
        for player_id in rng.sample(
            range(first_id, first_id + 6), rng.choice([4, 5, 5, 5, 6])
        ):
            row = {
                **ids,
                "player_id": str(player_id),
                "team": team,
                "opponent": opponent,
            }
            row |= {"player_name": f"p{player_id % 23}", "country": "XY"[player_id % 2]}
            for slot, map_name in enumerate(played_maps, start=1):
                row[f"map_{slot}"] = map_name
                for stat in ("kills", "assists", "deaths"):
                    row[f"m{slot}_{stat}"] = str(rng.randint(0, 25))
                for stat in ("kast", "adr", "rating"):
                    row[f"m{slot}_{stat}"] = f"{rng.random() * 2:.3f}"
            players.append({**row, "event_name": f"Cup {ids['event_id']}"})
    return {
        "picks": [picks],
        "results": results,
        "economy": economy,
        "players": players,
    }


def _corrupt_row(rng: random.Random, feed: str, row: dict) -> None:
    for column, kind in FEED_SCHEMAS[feed].items():
        if rng.random() < 0.04:
            row[column] = rng.choice(_BLANKS + _CORRUPT_VALUES[kind.value].split("|"))


def _generate_deliveries(rng: random.Random, results: Rows) -> Rows:
    rows = []
    for delivery_id, row in enumerate(rng.choices(results[:60], k=120)):
        update = {
            **row,
            "result_1": str(rng.randint(0, 19)),
            "_map": rng.choice([*_MAPS, "Fort"]),
        }
        _corrupt_row(rng, "results", update)
        if rng.random() < 0.05:
            update["team_2"] = f"Newts {rng.randint(1, 3)}"
        received_at = datetime(2021, 3, rng.randint(1, 3), tzinfo=UTC)
        rows.append({**update, "delivery_id": delivery_id, "received_at": received_at})
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def format_csv_record(fields: list, always_quote: bool = False) -> str:
    """Format a CSV record, writing nulls as empty fields and quoting empty strings."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        skip_quoting = value and not always_quote and not set(value) & set('",\r\n')
        return value if skip_quoting else '"' + value.replace('"', '""') + '"'

    return ",".join(map(format_field, fields))


def _generate_csv_records(rng: random.Random, picks: Rows) -> Rows:
    corruption_templates = ["{},x", '{}"', '"{}', "", "{}\n"]
    records = []
    for file_id in range(60):
        header = rng.sample(list(FEED_SCHEMAS["picks"]), rng.choice([16, *[17] * 9]))
        header += rng.choice(
            [[], [], [], [], ["note"], ["date"], [None, ""], [None], ["Date"]]
        )
        rows = [
            [row.get(name) for name in header]
            for row in rng.sample(picks, rng.randint(0, 6))
        ]
        for record_no, fields in enumerate([header, *rows]):
            text = format_csv_record(fields, always_quote=file_id % 3 == 0)
            text = (
                rng.choice(corruption_templates).format(text)
                if rng.random() < 0.06
                else text
            )
            if rng.random() > 0.03:
                records.append(
                    {"file_id": file_id, "record_no": record_no, "record_text": text}
                )
    rng.shuffle(records)
    return records

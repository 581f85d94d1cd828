"""Test row-level expressions on fixed cases and against pure Python on generated inputs."""

import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from itertools import product

import pytest

from matchmart.functions import cells, dates, outcomes, ratios
from matchmart.functions.cells import ColumnKind
from matchmart.sources.tables import create_small_dataframe
from tests.comparing import collect_rows


def evaluate(spark, schema, rows, *expressions):
    return collect_rows(
        create_small_dataframe(spark, rows, schema).selectExpr(*expressions)
    )


def read(spark, kind, texts):
    parsed_rows = evaluate(spark, "c string", zip(texts), cells.clean("c", kind))
    return dict(zip(texts, (value for (value,) in parsed_rows), strict=True))


# The corrupt values in this file are synthetic test data.
PARSING_CASES = {
    ColumnKind.NAME: {
        " Ants ": "Ants",
        "  ": None,
        "": None,
        "\tAnts": "\tAnts",
        "\xa0": "\xa0",
    },
    ColumnKind.INTEGER: {
        "bo3": 3,
        "$4,100": 4100,
        "-5": 5,
        "16.0": 160,
        "007": 7,
        "n/a": None,
    }
    | {"2147483647": 2147483647, "2147483648": None, "\uff11\uff12": None, "12 ": 12},
    ColumnKind.ID: {
        "#5002074887": 5002074887,
        "9223372036854775807": 2**63 - 1,
        str(2**63): None,
    },
    ColumnKind.DECIMAL: {
        "75.0%": 75,
        "-0.5": Decimal("-0.5"),
        ".5": Decimal("0.5"),
        "1,5": 15,
    }
    | {"-": None, "1.2.3": None, "1e2": 12, "-0.0000005": Decimal("-0.000001")},
    ColumnKind.FLAG: {" YES ": True, "t": True, "1": True, "No": False, "0": False}
    | {"on": None, "1.0": None, "\ty": None, "y\n": None},
    ColumnKind.DATE: {"1000-01-01": date(1000, 1, 1), "31/12/9999": date(9999, 12, 31)}
    | dict.fromkeys(
        ["2020-03-05", " 2020-3-5 ", "05/03/2020", "5/3/2020"], date(2020, 3, 5)
    )
    | dict.fromkeys(
        ["", "2020-02-30", "5/3/20", "0999-01-01", "2020-03-05\n", "2020-03", "2020"]
    ),
}


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_values_are_parsed_by_column_kind(spark, kind):
    expected = {**PARSING_CASES[kind], None: None}
    assert read(spark, kind, list(expected)) == expected


def reference_parse_number(text, kind):
    """Parse a numeric string and return (value, is_malformed)."""
    cleaned = re.sub(f"[^{cells.ALLOWED_CHARACTERS[kind]}]", "", text)
    if not cleaned:
        return None, False
    if kind is not ColumnKind.DECIMAL:
        in_range = int(cleaned) < 2 ** (63 if kind is ColumnKind.ID else 31)
        return (int(cleaned), False) if in_range else (None, True)
    if not re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", cleaned):
        return None, True
    with localcontext(prec=200):
        value = Decimal(cleaned).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return (value, False) if abs(value) < 10**12 else (None, True)


@pytest.mark.parametrize("kind", cells.ALLOWED_CHARACTERS)
def test_numeric_parsing_and_malformed_flags_match_reference(spark, kind):
    fragments = [
        "",
        "0",
        "5",
        "999999",
        "0000000000",
        ".",
        "-",
        "e",
        " ",
        "\n",
        "\uff17",
    ]
    texts = sorted({"".join(parts) for parts in product(fragments, repeat=4)})
    actual = evaluate(
        spark,
        "c string",
        zip(texts),
        cells.clean("c", kind),
        cells.is_malformed("c", kind),
    )
    assert actual == [reference_parse_number(text, kind) for text in texts]
    has_value_flags = evaluate(
        spark, "c string", zip(texts), cells.has_value("c", kind)
    )
    assert has_value_flags == [(value is not None,) for value, _ in actual]


def test_only_nonblank_unparseable_dates_are_malformed(spark):
    texts = [None, "", "  ", "2020-02-29", "2021-02-29", "postponed", "\t"]
    actual = evaluate(
        spark, "c string", zip(texts), cells.is_malformed("c", ColumnKind.DATE)
    )
    assert [flag for (flag,) in actual] == [False] * 4 + [True] * 3


def test_calendar_fields_match_python_datetime(spark):
    days = [date(2018, 12, 20) + timedelta(n) for n in range(1200)] + [date(1000, 1, 8)]
    parts = dates.calendar_parts("d").values()
    actual = evaluate(
        spark, "d date", zip(days), dates.date_key("d"), dates.month_label("d"), *parts
    )
    assert actual == [
        (int(f"{d:%Y%m%d}"), f"{d:%Y-%m}", d.day, d.month, d.year)
        + (d.isoweekday(), d.isocalendar().week, d.isoweekday() > 5)
        for d in days
    ]
    week_starts = evaluate(spark, "d date", zip(days), dates.week_start("d"))
    assert week_starts == [(d - timedelta(d.weekday()),) for d in days]


def test_mean_rounds_half_away_from_zero_exactly(spark):
    cases = [
        (Decimal(total), n) for n in (1, 3, 400, 2000) for total in range(-410, 411)
    ]
    cases.append((Decimal("499999.999999"), 10**9))
    actual = evaluate(
        spark, "t decimal(28,6), n bigint", cases, ratios.rounded_mean("t", "n")
    )
    thousandths = [
        int(abs(Fraction(total)) * 1000 / n + Fraction(1, 2)) for total, n in cases
    ]
    signs = [-1 if total < 0 else 1 for total, _ in cases]
    assert actual == [
        (sign * k / 1000,) for sign, k in zip(signs, thousandths, strict=True)
    ]


def test_ratio_is_null_for_zero_divisor_or_null_input(spark):
    rows = [(20, 10), (12, 0), (12, None), (None, 3)]
    actual = evaluate(spark, "a int, b int", rows, ratios.safe_ratio("a", "b"))
    assert actual == [(2.0,), (None,), (None,), (None,)]


def test_draws_and_missing_scores_are_not_wins(spark):
    rows = [(16, 9), (9, 16), (15, 15), (16, None)]
    actual = evaluate(spark, "a int, b int", rows, outcomes.winner_by_score("a", "b"))
    assert actual == [(True,), (False,), (False,), (False,)]


def test_labels_require_exact_team_name_match(spark):
    name_exprs = ("label", "'Ants'", "'Bees'")
    actual = evaluate(
        spark,
        "label string",
        zip(["Ants", "Bees", " Ants", "1", None]),
        outcomes.resolve_slot(*name_exprs),
        outcomes.winner_by_name(*name_exprs),
    )
    assert actual == [(1, True), (2, False), *[(None, None)] * 3]

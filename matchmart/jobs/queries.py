"""Trial runs of the write jobs over a folder of feeds.

Each runs the real job against a new location in the shared scratch folder and returns its result.
To persist the tables, call the job directly with an output location, or use the command line.
"""

from pyspark.sql import DataFrame, SparkSession

from matchmart.jobs import drills, extract
from matchmart.operators.joins import lookup_optional
from matchmart.operators.reshape import union_all
from matchmart.plans import dimensions, normalized
from matchmart.plans.layers import DWH, REL, Layer
from matchmart.sources.csv_records import validate_files
from matchmart.sources.feeds import FEED_NAMES, FEED_SCHEMAS, open_feeds
from matchmart.sources.scratch import scratch_path
from matchmart.sources.tables import TableFolder

# Funnel query across three layers: counts how many of each map's results reach the dashboard.
MAP_FUNNEL_SQL = """
    WITH staged AS (
        SELECT trim(_map) AS map_name, count(*) AS n FROM staging.results GROUP BY ALL
    ), normalized AS (
        SELECT map_name, count(*) AS n FROM rel.match_map JOIN rel.map USING (map_id) GROUP BY ALL
    ), star AS (
        SELECT map_id, count(*) AS n, count_if(is_weekend) AS weekend, max(full_date) AS last_played
        FROM dwh.fact_team_map_result JOIN dwh.dim_date USING (date_sk)
        WHERE team_slot = 1
        GROUP BY ALL
    )
    SELECT map_name,
           staged.n AS staged_rows,
           coalesce(normalized.n, 0) AS normalized_maps,
           coalesce(star.n, 0) AS star_maps,
           coalesce(star.weekend, 0) AS weekend_maps,
           star.last_played
    FROM dwh.dim_map
    JOIN staged USING (map_name)
    LEFT JOIN normalized USING (map_name)
    LEFT JOIN star USING (map_id)
"""

# The winner of each map. Deliberately mixes identifier quoting, casing and aliases as analysts do.
MAP_WINNERS_SQL = (
    "SELECT f.match_id, `match`.match_date, dim_map.map_name, dim_team.team_name, "
    "rival.team_name AS opponent_name, f.round_diff "
    "FROM dwh.fact_team_map_result f "
    "JOIN rel.`match` ON `match`.match_id=f.match_id "
    "JOIN dwh.dim_team ON dim_team.team_id=f.team_id "
    "JOIN `dwh`.`dim_team` rival ON rival.team_id=f.opponent_id "
    "JOIN DWH.DIM_MAP ON dim_map.map_id=f.map_id "
    "WHERE f.is_winner"
)


def _new_output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "output")


def csv_file_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report whether each delivered picks file can be loaded, and any validation errors."""
    return validate_files(
        open_feeds(spark, feed_dir)["picks_csv"], list(FEED_SCHEMAS["picks"])
    )


def stored_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write only the normalized match table with its declared schema, and read it back."""
    folder = TableFolder(spark, _new_output_path(spark))
    folder.write(
        "match",
        REL.tables["match"].stored(normalized.match(open_feeds(spark, feed_dir))),
    )
    return folder["match"]


def sample_whole_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sample 10% of the matches across all four feeds, and count the rows per match."""
    return extract.count_rows_per_match(
        extract.sample_matches(spark, feed_dir, _new_output_path(spark))
    )

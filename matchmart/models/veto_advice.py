"""Map pick and ban recommendations for a team against a given opponent.

Each team's odds on a map come from its record there, and the two teams' odds give a win
probability. A map's *edge* is that probability minus the average over the pool. The recommended
pick has the highest edge, discounted by the opponent's ban rate. The recommended ban is the
remaining map with the largest disadvantage, weighted by the opponent's pick rate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.analytics.vetoes import TEAM_MAP_KEYS
from matchmart.operators.aggregates import (
    max_by_key,
    count_by,
    distinct_non_null,
    sum_by,
    aggregate_by,
)
from matchmart.operators.joins import lookup_optional, lookup_required
from matchmart.operators.ordered import over
from matchmart.operators.reshape import (
    derive_columns,
    drop_if_any_null,
    unpivot_with_opponent,
)
from matchmart.plans import cleaned
from matchmart.sources.scratch import materialize

FIXTURE_KEYS = ("team_name", "opponent_name")

# Pseudo-count of maps used to shrink small-sample win rates towards a more general prior.
_PRIOR_MAPS = 8
# Age is measured from this quantile of the match dates, which is robust to outlier dates.
_REFERENCE_DATE_QUANTILE = 0.9
# Floor on the decayed veto weight, so long-inactive teams still have pick and ban rates.
_MIN_WEIGHT = 1e-6


def get_past_fixtures(picks: DataFrame) -> DataFrame:
    """Return the fixtures between all teams that have played each other, in both directions."""
    return unpivot_with_opponent(
        cleaned.meetings(picks), {FIXTURE_KEYS: ("team_1", "team_2")}
    ).select(*FIXTURE_KEYS)


def recommend_vetoes(
    fixtures: DataFrame,
    scored_maps: DataFrame,
    match_rows: DataFrame,
    half_life_days: float = 90,
    min_usage_ratio: float = 0.05,
) -> DataFrame:
    """Recommend a pick and a ban, with supporting metrics, per ``team_name`` and ``opponent_name``.

    Win rates come from all ``scored_maps``, and a team without any is treated as average. Pick and
    ban rates come from all vetoes in ``match_rows``, with weights halving every ``half_life_days``.
    The pool contains every map whose weighted veto count is at least ``min_usage_ratio`` times that
    of the most frequent map. This excludes misspelt and long-retired maps; 0 disables the filter.
    """
    vetoes = materialize(_weighted_vetoes(match_rows, half_life_days))
    map_usage = materialize(sum_by(vetoes, ["map_name"], "weight"))
    map_pool = map_usage.where(
        F.col("weight") >= min_usage_ratio * map_usage.agg(F.max("weight")).scalar()
    )
    candidates = (
        distinct_non_null(fixtures, *FIXTURE_KEYS)
        .withColumn("pool", map_pool.agg(F.collect_list("map_name")).scalar())
        .selectExpr(
            *FIXTURE_KEYS, "size(pool) AS pool_size", "explode(pool) AS map_name"
        )
    )
    veto_rates = _weighted_veto_rates(vetoes).withColumnRenamed(
        "team_name", "opponent_name"
    )
    enriched = lookup_optional(
        _with_win_probability(candidates, scored_maps),
        veto_rates,
        ["opponent_name", "map_name"],
    )
    return _best_pick_and_ban(enriched.fillna(0, ["ban_rate", "pick_rate"]))


def _weighted_vetoes(match_rows: DataFrame, half_life_days: float) -> DataFrame:
    """Return distinct veto steps with a time-decayed ``weight``. Null dates use the median date."""
    daily_counts = count_by(
        match_rows.selectExpr("unix_date(match_date) AS day"), ["day"]
    )
    quantiles = f"coalesce(percentile(day, array(0.5, {_REFERENCE_DATE_QUANTILE}), n_rows), array(0, 0))"
    median_day, reference_day = (
        aggregate_by(daily_counts, [], days=quantiles).first().days
    )
    age = f"greatest({reference_day!r}D - coalesce(unix_date(match_date), {median_day!r}D), 0)"
    weight = f"greatest(pow(0.5, {age} / {half_life_days}), {_MIN_WEIGHT})"
    steps = cleaned.used_veto_steps(derive_columns(match_rows, weight=weight))
    return max_by_key(steps, ["match_id", *TEAM_MAP_KEYS, "action_type"], "weight")


def _weighted_veto_rates(vetoes: DataFrame) -> DataFrame:
    """Compute ban and pick rates per team and map, as a weighted share of the team's matches."""
    team_vetoes = drop_if_any_null(vetoes, "team_name")
    match_weights = max_by_key(team_vetoes, ["match_id", "team_name"], "weight")
    action_weights = aggregate_by(
        team_vetoes,
        TEAM_MAP_KEYS,
        bans="sum(if(action_type = 'ban', weight, 0))",
        picks="sum(if(action_type = 'pick', weight, 0))",
    )
    with_totals = lookup_required(
        action_weights, sum_by(match_weights, ["team_name"], "weight"), ["team_name"]
    )
    return with_totals.selectExpr(
        *TEAM_MAP_KEYS,
        "round(bans / weight, 9) AS ban_rate",
        "round(picks / weight, 9) AS pick_rate",
    )


def _with_win_probability(candidates: DataFrame, scored_maps: DataFrame) -> DataFrame:
    """Add ``chance``, the probability that the team beats the opponent on the map."""
    map_stats = materialize(
        aggregate_by(
            cleaned.team_maps(scored_maps),
            TEAM_MAP_KEYS,
            maps="count(*)",
            wins="count_if(won)",
        )
    )
    overall_win_rate = f"(sum(wins) + {_PRIOR_MAPS} / 2) / (sum(maps) + {_PRIOR_MAPS})"
    team_stats = aggregate_by(map_stats, ["team_name"], usual=overall_win_rate)
    smoothed_wins = f"(coalesce(wins, 0) + {_PRIOR_MAPS} * coalesce(usual, 0.5D))"
    odds = f"{smoothed_wins} / (coalesce(maps, 0) + {_PRIOR_MAPS} - {smoothed_wins})"
    for team_col, odds_col in zip(
        FIXTURE_KEYS, ("own_odds", "other_odds"), strict=True
    ):
        for stats_df, join_keys in (
            (team_stats, [team_col]),
            (map_stats, [team_col, "map_name"]),
        ):
            candidates = lookup_optional(
                candidates, stats_df.withColumnRenamed("team_name", team_col), join_keys
            )
        candidates = derive_columns(candidates, **{odds_col: odds}).drop(
            "usual", "maps", "wins"
        )
    return derive_columns(candidates, chance="own_odds / (own_odds + other_odds)")


def _best_pick_and_ban(candidates: DataFrame) -> DataFrame:
    # Round so that equal maps tie regardless of floating-point summation order.
    edge = f"round(chance - avg(chance) {over(FIXTURE_KEYS)}, 9)"
    # Opponents can change their preferences, so every map keeps a weight of at least 1 / pool_size.
    with_scores = derive_columns(
        candidates,
        gain=f"{edge} * (1 - ban_rate + 1 / pool_size)",
        threat=f"-{edge} * (pick_rate + 1 / pool_size)",
    )
    with_pick = derive_columns(
        with_scores,
        pick=f"max(struct(gain, map_name, chance, ban_rate)) {over(FIXTURE_KEYS)}",
    )
    recommendations = aggregate_by(
        with_pick,
        FIXTURE_KEYS,
        pick="max(pick)",
        ban="max(if(map_name <> pick.map_name, struct(threat, map_name, chance, pick_rate), NULL))",
    )
    return recommendations.selectExpr(
        *FIXTURE_KEYS,
        "pick.map_name AS pick_map",
        "pick.chance AS pick_win_chance",
        "pick.ban_rate AS opponent_ban_rate",
        "ban.map_name AS ban_map",
        "ban.chance AS ban_win_chance",
        "ban.pick_rate AS opponent_pick_rate",
    )

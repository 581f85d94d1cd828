"""Point-in-time forecasts for the latest calendar year, using only data known before match day."""

from pyspark.sql import DataFrame

from matchmart.analytics import vetoes
from matchmart.analytics.teams import trailing_window_sum
from matchmart.functions.ratios import clamp
from matchmart.models.regression import fit_logistic
from matchmart.operators.aggregates import count_by, aggregate_by
from matchmart.operators.joins import hint_shuffle_join, lookup_optional
from matchmart.operators.ordered import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, over
from matchmart.operators.reshape import derive_columns, unpivot_sides
from matchmart.plans import cleaned
from matchmart.plans.cleaned import MATCH_KEY, PLAYED_MAP_KEY, SCORE_COLUMNS
from matchmart.sources.scratch import materialize, materialize_with_metrics
from matchmart.sources.tables import Tables

_LATEST_YEAR = "coalesce(year(max(match_date)), 1970)"
_FORM_DAYS = 365
_PRIOR_MAPS = 10
_MAX_MARGIN = 16

_WINNER_FEATURES = (
    "coalesce(ln((rank_2 + 1D) / (rank_1 + 1D)), 0)",
    "form_1 - form_2",
    "map_form_1 - map_form_2",
    "int(picked_1) - int(picked_2)",
)


def forecast_map_winners(feeds: Tables) -> DataFrame:
    """Predict ``p_team1`` for each decided map of the latest year, training on earlier years.

    Fits a logistic regression on the two ranks, which team picked the map, and both teams' mean
    margin in the year before the match, overall and on that map.
    """
    decided_maps = cleaned.dated_scored_maps(feeds).where("result_1 <> result_2")
    ranks = cleaned.match_summaries(feeds["results"]).select(
        "match_id", "rank_1", "rank_2"
    )
    with_picks = vetoes.with_pick_flags(decided_maps, cleaned.matches(feeds["picks"]))
    with_ranks = lookup_optional(with_picks, hint_shuffle_join(ranks), MATCH_KEY)
    maps, metrics = materialize_with_metrics(with_ranks, year=_LATEST_YEAR)
    examples = materialize(
        _with_form(_with_form(maps, maps, "form"), maps, "map_form", "map_name")
    )
    train_df = examples.where(f"year(match_date) < {metrics['year']}")
    probability = fit_logistic(train_df, "result_1 > result_2", _WINNER_FEATURES)
    return examples.where(f"year(match_date) = {metrics['year']}").selectExpr(
        *PLAYED_MAP_KEY, *SCORE_COLUMNS, f"{probability} AS p_team1"
    )


def _with_form(
    examples: DataFrame, maps: DataFrame, prefix: str, *extra_keys: str
) -> DataFrame:
    """Add both teams' trailing mean margin before match day, shrunk to zero for small samples."""
    score_diff = clamp("result_1 - result_2", -_MAX_MARGIN, _MAX_MARGIN)
    team_margins = unpivot_sides(
        maps, team_name=("team_1", "team_2"), margin=(score_diff, f"-{score_diff}")
    )
    keys = ["team_name", *extra_keys]
    daily_totals = aggregate_by(
        team_margins, [*keys, "match_date"], maps="count(*)", margin="sum(margin)"
    )
    margin_sum, n_maps = (
        trailing_window_sum(c, keys, _FORM_DAYS) for c in ("margin", "maps")
    )
    form = daily_totals.selectExpr(
        *keys, "match_date", f"{margin_sum} / ({n_maps} + {_PRIOR_MAPS})"
    )
    for slot in (1, 2):
        join_keys = [f"team_{slot}", *extra_keys, "match_date"]
        examples = lookup_optional(
            examples,
            hint_shuffle_join(form.toDF(*join_keys, f"{prefix}_{slot}")),
            join_keys,
        )
    return examples


def forecast_picks(picks: DataFrame, half_life_days: int = 365) -> DataFrame:
    """Return the ``predicted_map`` and the actual map for each pick of the latest year.

    Predicts the team's most picked map on earlier days, with a pick's weight halving every
    ``half_life_days``. Falls back to the most picked map overall for a team with no history.
    """
    valid_picks = vetoes.choices(cleaned.matches(picks)).where(
        cleaned.IS_NOT_PLACEHOLDER_MAP
    )
    dated_picks, metrics = materialize_with_metrics(
        cleaned.with_match_date(valid_picks, picks), year=_LATEST_YEAR
    )
    # A null chooser represents the rollup across all teams.
    with_rollup = dated_picks.selectExpr(
        "*", "explode(array(team_name, NULL)) AS chooser"
    )
    weight = f"pow(2, datediff(match_date, make_date({metrics['year']}, 1, 1)) / {half_life_days})"
    top_picks = materialize(_prior_top_picks(with_rollup, weight))
    team_top_picks = top_picks.selectExpr(
        "chooser AS team_name", "match_date", "favourite AS own"
    )
    global_top_picks = top_picks.where("chooser IS NULL").select(
        "match_date", "favourite"
    )
    holdout_df = dated_picks.where(f"year(match_date) = {metrics['year']}")
    with_team_pick = lookup_optional(
        holdout_df, hint_shuffle_join(team_top_picks), ["team_name", "match_date"]
    )
    with_fallback = lookup_optional(with_team_pick, global_top_picks, ["match_date"])
    return with_fallback.selectExpr(
        "match_id", "team_name", "map_name", "coalesce(own, favourite) AS predicted_map"
    )


def _prior_top_picks(picks: DataFrame, weight: str) -> DataFrame:
    """Return the map with the highest total weight on earlier days, per chooser and pick date.

    Weights grow with the date instead of decaying with age, which gives the same ranking. A map's
    cumulative score then never decreases, so a running maximum identifies the top pick.
    """
    daily_counts = count_by(picks, ["chooser", "map_name", "match_date"])
    cumulative_window = over(["chooser", "map_name"], ["match_date"], CUMULATIVE_FRAME)
    scores = derive_columns(
        daily_counts, score=f"sum(n_rows * {weight}) {cumulative_window}"
    )
    daily_best = aggregate_by(
        scores, ["chooser", "match_date"], best="max(struct(score, map_name))"
    )
    preceding_window = over(["chooser"], ["match_date"], PRECEDING_ROWS_FRAME)
    return derive_columns(
        daily_best, favourite=f"(max(best) {preceding_window}).map_name"
    ).drop("best")

"""Rating estimation and play style clustering from player statistics."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from matchmart.analytics.players import stat_medians, unpivot_stats
from matchmart.functions.ratios import clamp
from matchmart.models.regression import HOLDOUT_CONDITION, fit_linear
from matchmart.operators.aggregates import drop_non_unique_keys, aggregate_by
from matchmart.operators.ordered import exact_quantiles
from matchmart.operators.reshape import derive_columns, drop_if_any_null
from matchmart.plans.cleaned import player_lines
from matchmart.sources.scratch import (
    materialize,
    materialize_small_files,
    materialize_with_metrics,
)

LINE_KEYS = ("match_id", "map_name", "player_id")
RATING_FEATURES = ("kills", "assists", "deaths", "kast", "adr")
STYLE_STATS = ("kills", "assists", "deaths", "adr")

# Values more than this many interquartile ranges outside the quartiles are treated as data errors.
_OUTLIER_FENCE_FACTOR = 4


def _cast_to_double(lines: DataFrame, stats: Sequence[str]) -> DataFrame:
    return lines.selectExpr(
        *LINE_KEYS, *(f"double({stat}) AS {stat}" for stat in stats)
    )


def estimate_ratings(player_rows: DataFrame) -> DataFrame:
    """Return a rating ``estimate`` for each unrated or holdout stat line, using linear regression.

    Only lines with a unique key and all five feature statistics are used.
    """
    stats = (*RATING_FEATURES, "rating")
    stats_df = _cast_to_double(player_lines(player_rows), stats)
    valid_df = materialize(
        drop_if_any_null(drop_non_unique_keys(stats_df, LINE_KEYS), *RATING_FEATURES)
    )
    is_training = f"rating IS NOT NULL AND NOT {HOLDOUT_CONDITION}"
    train_df = valid_df.where(is_training)

    stat_exprs = _correct_outliers(train_df, stats)
    kills = stat_exprs["kills"]
    deaths = stat_exprs["deaths"]
    features = [
        *(stat_exprs[stat] for stat in RATING_FEATURES),
        f"({kills} - {deaths}) / ({kills} + {deaths} + 1)",
    ]
    estimate = fit_linear(train_df, stat_exprs["rating"], features)
    return valid_df.where(f"NOT ({is_training})").selectExpr(
        *LINE_KEYS, "rating", f"{estimate} estimate"
    )


def _correct_outliers(train_df: DataFrame, stats: Sequence[str]) -> dict[str, str]:
    """Return a SQL expression per statistic that clips it to the training set's IQR fences.

    A dropped decimal point inflates a value tenfold, so high outliers are divided by ten first.
    """
    values = derive_columns(
        unpivot_stats(train_df, stats), stat_value="rint(stat_value * 10) / 10"
    )
    quartiles = exact_quantiles(
        values, ["stat"], "stat_value", q1=0.25, q3=0.75
    ).collect()
    stat_exprs = {stat: stat for stat in stats}
    for stat, q1, q3 in quartiles:
        if q1 < q3:
            low = q1 - _OUTLIER_FENCE_FACTOR * (q3 - q1)
            high = q3 + _OUTLIER_FENCE_FACTOR * (q3 - q1)
            stat_exprs[stat] = clamp(
                f"if({stat} > {high!r}D, {stat} / 10, {stat})", low, high
            )
    return stat_exprs


def cluster_play_styles(
    player_rows: DataFrame, n_styles: int = 4, min_lines: int = 30, seed: int = 1
) -> DataFrame:
    """Return median statistics and a k-means ``cluster`` per player with ``min_lines`` or more.

    The medians are scaled to unit variance, and zero-variance features are ignored.
    """
    lines = _cast_to_double(player_lines(player_rows, *STYLE_STATS), STYLE_STATS)
    stats_df = materialize_small_files(lines.select("player_id", *STYLE_STATS))
    medians = stat_medians(unpivot_stats(stats_df, STYLE_STATS))
    pivot_exprs = {
        f"median_{s}": f"max(if(stat = '{s}', median_value, NULL))" for s in STYLE_STATS
    }
    eligible_players, stddevs = materialize_with_metrics(
        aggregate_by(
            medians, ["player_id"], n_lines="max(n_values)", **pivot_exprs
        ).where(f"n_lines >= {min_lines}"),
        **{c: f"if(min({c}) < max({c}), stddev_pop({c}), NULL)" for c in pivot_exprs},
    )
    scaled_exprs = {
        f"scaled_{c}": f"{c} / {stddev!r}D" for c, stddev in stddevs.items() if stddev
    }
    if not scaled_exprs:
        return derive_columns(eligible_players, cluster="0")
    assembler = VectorAssembler(inputCols=list(scaled_exprs), outputCol="features")
    features_df = assembler.transform(derive_columns(eligible_players, **scaled_exprs))
    model = KMeans(
        k=n_styles, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).select(*eligible_players.columns, "cluster")

"""Round win probability model based on each team's equipment value and side."""

from pyspark.sql import DataFrame

from matchmart.analytics.economy import PISTOL_ROUNDS
from matchmart.models.regression import HOLDOUT_CONDITION, fit_logistic
from matchmart.operators.aggregates import count_by, aggregate_by
from matchmart.operators.constraints import check_unique
from matchmart.operators.joins import keep_without_parent, lookup_optional
from matchmart.operators.reshape import derive_columns
from matchmart.plans import cleaned
from matchmart.plans.cleaned import PLAYED_MAP_KEY
from matchmart.sources.feeds import ROUNDS_PER_HALF
from matchmart.sources.scratch import materialize

# Exceeds what a team can carry. Larger values were exported like 4350.0 and parse 10x too high.
MAX_EQUIPMENT_VALUE = 34_000
_PRIOR_ROUNDS = 200

_FEATURES = (
    "spend_1 - spend_2",
    "ln((spend_1 + 1) / (spend_2 + 1))",
    "(spend_1 - spend_2) * abs(spend_1 - spend_2)",
    "side",
    "side * coalesce(ct_edge, 0)",
    "side * int(opening)",
)


def _equipment_in_thousands(value: str) -> str:
    corrected = f"if({value} > {MAX_EQUIPMENT_VALUE}, {value} div 10, {value})"
    return f"least({corrected}, {MAX_EQUIPMENT_VALUE}) div 1000"


def _build_round_features(maps: DataFrame) -> DataFrame:
    """Build features for decided rounds. ``side`` is 1 if team 1 is CT, -1 if T, 0 if unknown."""
    start_side = "CASE WHEN t1_start = 'ct' OR t2_start = 't' THEN 1"
    start_side += " WHEN t1_start = 't' OR t2_start = 'ct' THEN -1 ELSE 0 END"
    return derive_columns(
        cleaned.decided_rounds(derive_columns(maps, start=start_side)),
        spend_1=_equipment_in_thousands("t1_value"),
        spend_2=_equipment_in_thousands("t2_value"),
        side=f"if(round_number <= {ROUNDS_PER_HALF}, start, -start)",
        opening=f"round_number IN {PISTOL_ROUNDS}",
    )


def forecast_rounds(economy: DataFrame) -> DataFrame:
    """Predict ``p_team1`` for each decided round of the holdout matches with logistic regression.

    Maps with duplicate keys are excluded. Training rounds are pre-aggregated into counts per
    feature and label combination, so the size of the training table doesn't grow with the feed.
    """
    economy_maps = cleaned.economy_maps(economy)
    duplicate_keys = materialize(check_unique(economy_maps, PLAYED_MAP_KEY))
    maps = keep_without_parent(
        economy_maps.where("team_1 <> team_2"), duplicate_keys, PLAYED_MAP_KEY
    )

    group_keys = ["map_name", "spend_1", "spend_2", "side", "opening", "team1_won"]
    train_counts = materialize(
        count_by(
            _build_round_features(maps.where(f"NOT {HOLDOUT_CONDITION}")), group_keys
        )
    )
    ct_net_wins = "sum(side * if(team1_won, n_rows, -n_rows))"
    ct_advantage = aggregate_by(
        train_counts,
        ["map_name"],
        ct_edge=f"{ct_net_wins} / (sum(n_rows) + {_PRIOR_ROUNDS})",
    )
    probability = fit_logistic(
        lookup_optional(train_counts, ct_advantage, ["map_name"]),
        "team1_won",
        _FEATURES,
        weight="n_rows",
    )
    holdout_df = lookup_optional(
        _build_round_features(maps.where(HOLDOUT_CONDITION)), ct_advantage, ["map_name"]
    )
    return holdout_df.selectExpr(
        *PLAYED_MAP_KEY, "round_number", "team1_won", f"{probability} AS p_team1"
    )

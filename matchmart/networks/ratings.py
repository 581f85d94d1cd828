"""Opponent-adjusted team strength ratings.

Scored maps are pre-aggregated by team pairing before iterating, so the cost of an iteration
scales with the number of pairings rather than the number of maps.
"""

import math

from pyspark.sql import DataFrame

from matchmart.functions.dates import month_label
from matchmart.functions.ratios import clamp, logistic
from matchmart.operators.aggregates import aggregate_by
from matchmart.operators.graphs import pagerank
from matchmart.operators.joins import lookup_by_roles
from matchmart.operators.reshape import derive_columns
from matchmart.plans.cleaned import team_maps
from matchmart.sources.scratch import (
    RollingCheckpoint,
    CheckpointHistory,
    materialize,
    materialize_with_metrics,
)

PAIRING_KEYS = ("team_name", "opponent_name")

ELO_INITIAL_RATING = 1500
ELO_SCALE = 400
ELO_K_FACTOR = 32
# If a team plays more maps than this in a month, its rating update is scaled down to this many.
ELO_FULL_MONTH = 10

# Undamped steps would oscillate for two teams that only play each other.
_INITIAL_STEP_SIZE = 0.65
_MAX_STEP = 2


def _decided_pairings(scored_maps: DataFrame) -> DataFrame:
    """Count each team's wins and losses against each opponent, excluding draws."""
    decided_maps = team_maps(scored_maps.where("result_1 <> result_2"))
    return materialize(
        aggregate_by(
            decided_maps, PAIRING_KEYS, wins="count_if(won)", losses="count_if(lost)"
        )
    )


def _join_team_and_opponent(
    pairings: DataFrame, teams: DataFrame, column: str
) -> DataFrame:
    """Add the team's value of the column as ``own`` and the opponent's as ``other``."""
    roles = {"own": "team_name", "other": "opponent_name"}
    return lookup_by_roles(pairings, teams, "team_name", column, **roles)


def team_pagerank(
    scored_maps: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, weighted by the number of maps lost."""
    pairings = _decided_pairings(scored_maps)
    scores = pagerank(
        pairings.where("losses > 0").select(*PAIRING_KEYS, "losses"),
        n_iterations,
        damping,
    )
    team_totals = aggregate_by(
        pairings, ["team_name"], wins="sum(wins)", losses="sum(losses)"
    )
    return team_totals.join(scores.withColumnRenamed("node", "team_name"), "team_name")


def monthly_elo(dated_maps: DataFrame) -> DataFrame:
    """Compute each team's Elo rating after every month it played in. A draw counts as half a win.

    Expected scores use start-of-month ratings, so each month is a single parallel batch update.
    """
    pairings, metrics = materialize_with_metrics(
        aggregate_by(
            derive_columns(team_maps(dated_maps), year_month=month_label("match_date")),
            ["year_month", *PAIRING_KEYS],
            maps="count(*)",
            points="(count(*) + count_if(won) - count_if(lost)) / 2",
        ).orderBy("year_month", *PAIRING_KEYS),
        months="sort_array(collect_set(year_month))",
    )
    history = CheckpointHistory(pairings.sparkSession, "step")
    ratings = pairings.limit(0).selectExpr(
        "team_name", "year_month", "maps", "0D AS rating"
    )
    team_elo, opponent_elo = (
        f"coalesce({role}, {ELO_INITIAL_RATING})" for role in ("own", "other")
    )
    for month in metrics["months"]:
        month_pairings = pairings.where(f"year_month = '{month}'")
        residuals = _join_team_and_opponent(
            month_pairings, ratings, "rating"
        ).selectExpr(
            "team_name",
            "maps",
            f"{team_elo} AS rating",
            f"points - maps / (1 + pow(10, ({opponent_elo} - {team_elo}) / {ELO_SCALE})) AS surprise",
        )
        carried_forward = ratings.selectExpr(
            "team_name", "0L AS maps", "rating", "0D AS surprise"
        )
        k_factor = (
            f"{ELO_K_FACTOR} * {ELO_FULL_MONTH} / greatest(sum(maps), {ELO_FULL_MONTH})"
        )
        updated_ratings = aggregate_by(
            residuals.unionByName(carried_forward),
            ["team_name"],
            year_month=f"'{month}'",
            maps="sum(maps)",
            rating=f"max(rating) + {k_factor} * sum(surprise)",
        )
        ratings = history.add(updated_ratings)
    monthly_ratings = history.read() if metrics["months"] else ratings
    return monthly_ratings.where("maps > 0").select(
        "year_month", "team_name", "maps", "rating"
    )


def fit_strengths(scored_maps: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Fit Bradley-Terry strengths with a standard normal prior.

    Win probability is the logistic function of the difference in strength. All teams are updated
    in parallel by a damped Newton step with Nesterov momentum, which propagates changes quickly
    along chains of opponents. A step that lowers the penalized likelihood is reverted and retried
    without momentum, then at half the step size. Iteration stops when no team's gradient exceeds
    ``tolerance`` times its number of maps, or when the step size falls below machine epsilon.
    """
    pairings = derive_columns(_decided_pairings(scored_maps), maps="wins + losses")
    initial = _solver_state("0D", "0D", "0D")
    state_df = derive_columns(pairings, own=initial, other=initial)
    checkpoint = RollingCheckpoint(scored_maps.sparkSession)
    step_size = _INITIAL_STEP_SIZE
    momentum_steps = 0
    best_objective = -math.inf
    while True:
        teams, metrics = checkpoint.advance(
            _evaluate_strengths(state_df),
            worst="coalesce(max(abs(gradient) / maps), 0)",
            objective="sum(log_likelihood - strength * strength / 2)",
        )
        if metrics["worst"] <= tolerance or step_size < math.ulp(1):
            return teams.select(
                "team_name", "maps", "wins", "strength", "expected_wins"
            )
        if momentum_steps and metrics["objective"] < best_objective:
            step_size = step_size / 2 if momentum_steps == 1 else step_size
            momentum_steps = 0
            next_state = _solver_state("previous", "previous", "previous")
        else:
            step = clamp(
                f"{step_size!r}D * gradient / curvature", -_MAX_STEP, _MAX_STEP
            )
            updated = f"(strength + {step})"
            lookahead = f"{updated} + {momentum_steps / (momentum_steps + 3)!r}D * ({updated} - stepped)"
            next_state = _solver_state(lookahead, updated, "strength")
            best_objective = metrics["objective"]
            momentum_steps = momentum_steps + 1
        state_df = _join_team_and_opponent(
            pairings, derive_columns(teams, guess=next_state), "guess"
        )


def _solver_state(strength: str, updated: str, previous: str) -> str:
    """Build a SQL struct of the trial strength, the pre-momentum update and the previous value."""
    return (
        f"struct({strength} AS strength, {updated} AS stepped, {previous} AS previous)"
    )


def _evaluate_strengths(pairings: DataFrame) -> DataFrame:
    """Compute each team's log-likelihood term, gradient and curvature at the given strengths."""
    teams = aggregate_by(
        derive_columns(pairings, chance=logistic("own.strength - other.strength")),
        ["team_name"],
        maps="sum(maps)",
        wins="sum(wins)",
        **{field: f"max(own.{field})" for field in ("strength", "stepped", "previous")},
        expected_wins="sum(maps * chance)",
        curvature="1 + sum(maps * chance * (1 - chance))",
        log_likelihood="sum(wins * ln(chance))",
    )
    return derive_columns(teams, gradient="wins - expected_wins - strength")

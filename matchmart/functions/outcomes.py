"""SQL expressions that determine the winner from a label or from the scores."""


def resolve_slot(label: str, team_1: str, team_2: str) -> str:
    """Return the slot (1 or 2) of the team whose name exactly matches the label; otherwise null.

    A padded label or a slot code such as ``1`` matches no team name, so it resolves to null.
    """
    return f"CASE {label} WHEN {team_1} THEN 1S WHEN {team_2} THEN 2S END"


def winner_by_name(winner: str, team: str, opponent: str) -> str:
    """Return true if ``winner`` matches ``team``, false if it matches ``opponent``, else null."""
    return f"CASE {winner} WHEN {team} THEN true WHEN {opponent} THEN false END"


def winner_by_score(team_score: str, opponent_score: str) -> str:
    """Return true if the team outscored its opponent. A draw or null score is false for both."""
    return f"coalesce({team_score} > {opponent_score}, false)"

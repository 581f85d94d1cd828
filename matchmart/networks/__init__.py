"""Iterative analyses of the opponent and teammate graphs: reachability, ranking and strength."""

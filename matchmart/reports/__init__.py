"""Standard reports on win rates, ratings and map popularity."""

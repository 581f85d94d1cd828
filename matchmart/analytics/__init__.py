"""Team, map, veto, economy and player analytics built on the cleaned feed views."""

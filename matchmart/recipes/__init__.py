"""Short exploratory queries over the feeds, each demonstrating one building block.

Use them to profile a new delivery or as templates for new queries.
"""

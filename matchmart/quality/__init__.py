"""Data quality: audits of the raw feeds, and the validation that a layer must pass."""

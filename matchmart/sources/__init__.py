"""Data I/O: feed schemas, CSV, stored tables and their published versions."""

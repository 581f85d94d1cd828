"""Tables updated incrementally with Structured Streaming as feed files arrive."""

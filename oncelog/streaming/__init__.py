"""Structured Streaming: the exactly-once sink, the job runner and keyed stream dedup."""

"""Structured Streaming jobs: ingest into the keyed store, denormalize ratings,
running summaries, word counts, rankings and the archive sink."""

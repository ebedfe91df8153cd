"""Rating analytics on Spark: catalog and rating feeds, keyed stores, summaries,
rankings, word counts and ALS recommendations, as DataFrame jobs that run the same
in batch and, where Spark allows, in Structured Streaming."""

__version__ = "0.1.0"

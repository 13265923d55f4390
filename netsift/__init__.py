"""Network intrusion detection analytics on Spark: ingest, profile, train, evaluate, explain and score."""

__version__ = "0.1.0"

"""Movie-rating analytics on Spark: ingest, profile, split, model, recommend and monitor."""

__version__ = "0.1.0"

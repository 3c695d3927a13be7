"""Cost and operations analytics for a data platform, as Spark batch and streaming jobs."""

__version__ = "0.1.0"

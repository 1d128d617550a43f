"""Restaurant inspection analytics on Spark, from raw downloads to reports and models."""

__version__ = "0.1.0"

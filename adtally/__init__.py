"""An advertising warehouse on Spark: dimension merges, an hourly mart, audits and reports."""

__version__ = "0.1.0"

"""Load, repair, summarise and analyse an hourly rain-gauge archive on Spark."""

__version__ = "0.1.0"

"""Feature engineering, model validation and click-log re-ranking on Spark."""

__version__ = "0.1.0"

"""Credit-risk features, scores and reason codes as PySpark jobs."""

__version__ = "0.2.0"

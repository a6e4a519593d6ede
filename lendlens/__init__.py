"""Credit-risk features, models, decisions and explanations as Spark jobs."""

__version__ = "0.1.0"

"""Build and analyse a history of rail fares with Spark."""

__version__ = "0.1.0"

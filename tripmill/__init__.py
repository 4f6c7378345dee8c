"""Load, maintain and analyse city trip records with Apache Spark."""

__version__ = "0.2.0"

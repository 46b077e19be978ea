"""Load, search and analyse search-engine click logs on Apache Spark."""

__version__ = "0.1.0"

"""Turn topics of order events into queryable tables and live revenue metrics on Spark."""

__version__ = "0.1.0"

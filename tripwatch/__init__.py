"""Clean trip feeds, run data quality checks and detect anomalous days with Apache Spark."""

__version__ = "0.1.0"

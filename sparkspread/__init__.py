"""Monthly margins and cost forecasts of power plants, computed with Apache Spark."""

__version__ = "0.1.0"

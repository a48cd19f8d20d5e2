"""Market time-series features, forecasting models and result tables on Spark."""

__version__ = "0.1.0"

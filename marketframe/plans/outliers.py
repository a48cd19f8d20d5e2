"""Outlier detection jobs: exact for daily features, approximate for intraday bars."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import outliers
from marketframe.operators.samples import select_features
from marketframe.presets import SEQUENCE
from marketframe.runs.inputs import MarketData
from marketframe.sources.landed import INTRADAY_VALUES
from marketframe.sources.market import BAR_KEY, INTRADAY_KEY, scan_intraday


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR bounds per symbol and model feature."""
    return outliers.iqr_bounds(_model_features(spark, data_dir), SEQUENCE.fenced)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each row passes the outlier filter and which features are out of bounds."""
    flagged = outliers.explain_outliers(
        _model_features(spark, data_dir), SEQUENCE.fenced
    )
    return flagged.select(*BAR_KEY, "kept", "outside_features")


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and IQR bounds of intraday prices and volume per symbol."""
    return outliers.approx_iqr_bounds(scan_intraday(spark, data_dir), INTRADAY_VALUES)


def approx_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag intraday bars with a price or volume outside the approximate IQR bounds."""
    flagged = outliers.flag_approx_outliers(
        scan_intraday(spark, data_dir), INTRADAY_VALUES
    )
    return flagged.select(*INTRADAY_KEY, "close_price", "is_outlier")


def _model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_features(MarketData(data_dir).features(spark, SEQUENCE), SEQUENCE)

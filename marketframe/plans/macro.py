"""Jobs that load, resample and join macroeconomic series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators.macro import (
    MODEL_SERIES,
    asof_macro,
    published_macro,
    resample_daily,
)
from marketframe.presets import MACRO_CHANGES
from marketframe.sources.market import (
    BAR_KEY,
    scan_bar_dates,
    scan_macro,
    scan_releases,
)


def scan_macro_range(
    spark: SparkSession,
    data_dir: str,
    series_ids: Sequence[str] = tuple(MODEL_SERIES.values()),
    start: date = date(2020, 1, 1),
    end: date = date(2023, 6, 23),
) -> DataFrame:
    """Read the latest revision of each observation from ``start`` to ``end``, both inclusive."""
    return scan_macro(spark, data_dir, series_ids, start, end)


def macro_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to calendar days over its date range, forward-filling observations."""
    daily = resample_daily(scan_macro(spark, data_dir))
    return daily.select("series_id", "calendar_date", "obs_date", "obs_value")


def macro_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the macro features: GDP and unemployment as of each bar, plus bar-to-bar changes."""
    return asof_macro(scan_bar_dates(spark, data_dir), scan_macro(spark, data_dir))


def macro_lagged_levels(
    spark: SparkSession, data_dir: str, lag_days: int = 45
) -> DataFrame:
    """As-of join each bar to the latest periods that began at least ``lag_days`` days earlier."""
    bars = scan_bar_dates(spark, data_dir)
    observations = scan_macro(spark, data_dir)
    return asof_macro(bars, observations, extend=True, release_lag_days=lag_days)


def macro_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDP and unemployment as published before each bar, to avoid look-ahead bias."""
    published = published_macro(
        scan_bar_dates(spark, data_dir), scan_releases(spark, data_dir)
    )
    level_columns = [
        column for name in MODEL_SERIES for column in (f"{name}_period", name)
    ]
    return published.select(*BAR_KEY, *level_columns, *MACRO_CHANGES)

"""Read daily bars, intraday bars and macro observations, deduplicated to their latest versions."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketframe.operators.latest import get_latest_rows
from marketframe.sources.landed import filter_bars, nullify_non_finite, read_table

BAR_KEY = ("symbol", "bar_date")
INTRADAY_KEY = ("symbol", "bar_time")


def get_latest_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each symbol and date."""
    return nullify_non_finite(get_latest_rows(raw_bars, BAR_KEY, ["fetched_at"])).drop(
        "fetched_at"
    )


def get_latest_observations(releases: DataFrame) -> DataFrame:
    """Return the most recently released observation for each series and period."""
    return nullify_non_finite(
        get_latest_rows(releases, ["series_id", "obs_date"], ["released_on"])
    )


def scan_prices(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    fetched_before: datetime | None = None,
) -> DataFrame:
    """Read the latest version of each daily bar in ``[start, end)``. ``None`` disables a filter.

    If ``fetched_before`` is set, return the bars as of that time.
    """
    raw_bars = read_table(spark, data_dir, "price_bars")
    if fetched_before:
        raw_bars = raw_bars.filter(col("fetched_at") < fetched_before)
    return get_latest_bars(filter_bars(raw_bars, symbols, start, end))


def scan_bar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbol and date keys of the daily bars without reading price columns."""
    return read_table(spark, data_dir, "price_bars").select(*BAR_KEY).distinct()


def scan_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the most recently received intraday bar for each symbol and closing time."""
    raw_bars = read_table(spark, data_dir, "intraday_bars")
    bars = get_latest_rows(raw_bars, INTRADAY_KEY, ["received_at"])
    return nullify_non_finite(bars).drop("received_at")


def scan_releases(
    spark: SparkSession,
    data_dir: str,
    series_ids: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read all macro releases, including revisions, for the periods in ``[start, end]``."""
    releases = read_table(spark, data_dir, "macro_observations")
    if series_ids is not None:
        releases = releases.filter(col("series_id").isin(list(series_ids)))
    if start:
        releases = releases.filter(col("obs_date") >= start)
    if end:
        releases = releases.filter(col("obs_date") <= end)
    return releases


def scan_macro(
    spark: SparkSession,
    data_dir: str,
    series_ids: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the latest release of each macro observation from ``start`` to ``end``, inclusive."""
    return get_latest_observations(
        scan_releases(spark, data_dir, series_ids, start, end)
    )

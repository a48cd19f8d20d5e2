"""Jobs that load and profile daily prices."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketframe.operators import profiles
from marketframe.operators.features import drop_last_row, add_lead_target
from marketframe.operators.scaling import minmax_scale
from marketframe.sources.landed import read_table
from marketframe.sources.market import BAR_KEY, scan_prices
from marketframe.sources.price_files import parse_lines, get_rejected_lines
from marketframe.sources.store import Store
from marketframe.tables.prices import (
    FILE_BARS,
    PRICE_HISTORY,
    ingest_files,
    merge_downloads,
)


def scan_price_range(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    start: date = date(2020, 1, 1),
    end: date = date(2023, 6, 23),
) -> DataFrame:
    """Read the latest version of each bar dated in ``[start, end)``, regardless of fetch time."""
    return scan_prices(spark, data_dir, symbols, start, end)


def load_price_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    backfill_cutoff: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert downloads into the price history: first the backfill, then the incremental batch."""
    store = Store(spark, store_dir)
    downloads = read_table(spark, data_dir, "price_bars")
    is_backfill = col("fetched_at") < backfill_cutoff
    merge_downloads(store, downloads.filter(is_backfill))
    merge_downloads(store, downloads.filter(~is_backfill))
    return store.read(PRICE_HISTORY)


def ingest_price_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the raw CSV files into a bar table, quarantine invalid lines and return the bars."""
    store = Store(spark, store_dir)
    ingest_files(store, read_table(spark, data_dir, "price_files"))
    return store.read(FILE_BARS).drop("fetched_at", "line_no")


def price_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid CSV lines with their file ID, line number and rejection reason."""
    return get_rejected_lines(parse_lines(read_table(spark, data_dir, "price_files")))


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each symbol's bar count, date range, incomplete bar count and close price range."""
    return profiles.series_extent(scan_prices(spark, data_dir))


def minmax_scaled_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the close price to [0, 1] per symbol."""
    return minmax_scale(scan_prices(spark, data_dir).select(*BAR_KEY, "close_price"))


def next_open_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the next open as ``target`` to the unfiltered bars and drop each symbol's last bar."""
    bars = scan_prices(spark, data_dir).select(*BAR_KEY, "open_price")
    return drop_last_row(add_lead_target(bars))

"""Micro-batch handlers for intraday bars. Only the days affected by a batch are recomputed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, max_by, min_by, when

from marketframe.functions.dates import utc_date
from marketframe.operators.indicators import (
    BAND_ROWS,
    band_position,
    add_bollinger_bands,
)
from marketframe.operators.series import DAILY, choose_layout, cumulative_window
from marketframe.sources.landed import (
    INTRADAY_VALUES,
    SCHEMAS,
    double_columns_ddl,
    nullify_non_finite,
)
from marketframe.sources.market import BAR_KEY
from marketframe.sources.store import BY_QUARTER, Store, Table
from marketframe.workspace import stage

DAY_KEY = list(BAR_KEY)

INTRADAY_HISTORY = Table(
    "intraday_history",
    f"{SCHEMAS['intraday_bars']}, bar_date date",
    (*DAY_KEY, "bar_time"),
    version=("received_at",),
    cluster=("bar_date",),
)
DAILY_BARS = Table(
    "daily_bars",
    f"symbol string, bar_date date, {double_columns_ddl(*INTRADAY_VALUES)}, n_bars bigint",
    BAR_KEY,
    cluster=BY_QUARTER,
)
BAND_ALERTS = Table(
    "band_alerts",
    "symbol string, bar_date date, bar_time timestamp, close_price double, upper_band double, "
    "lower_band double, band_position string",
    (*DAY_KEY, "bar_time"),
    cluster=("bar_date",),
)


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one OHLCV bar per symbol and ``bar_date``, ignoring null values."""

    def bar_time_if_not_null(column: str) -> Column:
        return when(col(column).isNotNull(), col("bar_time"))

    return bars.groupBy(*DAY_KEY).agg(
        min_by("open_price", bar_time_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", bar_time_if_not_null("close_price")).alias("close_price"),
        F.sum("volume").alias("volume"),
        count("*").alias("n_bars"),
    )


def update_daily_bars(store: Store, batch: DataFrame) -> None:
    """Upsert a batch and fully re-aggregate its days, so corrections can lower daily values."""
    dated_bars = _with_bar_date(batch)
    store.upsert(INTRADAY_HISTORY, nullify_non_finite(dated_bars))
    store.upsert(
        DAILY_BARS,
        aggregate_daily_bars(
            store.matching(INTRADAY_HISTORY, dated_bars.select(*DAY_KEY))
        ),
    )


def update_band_alerts(store: Store, batch: DataFrame) -> None:
    """Store one alert per bar that closed outside its Bollinger bands, deleting obsolete alerts."""
    update_daily_bars(store, batch)
    updated_days = _with_bar_date(batch).select(*DAY_KEY).distinct()
    required_days = stage(
        _days_to_recompute(store.read(DAILY_BARS), updated_days, BAND_ROWS - 1)
    )
    bars = store.matching(INTRADAY_HISTORY, required_days.select(*DAY_KEY))
    closes = bars.select(*DAY_KEY, "bar_time", "close_price")
    bands = add_bollinger_bands(
        closes, series=choose_layout(closes, ["symbol"], ["bar_time"])
    )
    alerts = bands.withColumn("band_position", band_position()).filter(
        "band_position <> 'inside'"
    )
    stale_days = required_days.filter("is_stale").select(*DAY_KEY)
    store.replace(
        BAND_ALERTS, stale_days, alerts.join(stale_days, DAY_KEY, "left_semi")
    )


def _with_bar_date(bars: DataFrame) -> DataFrame:
    return bars.withColumn("bar_date", utc_date("bar_time"))


def _days_to_recompute(
    daily_bars: DataFrame, updated_days: DataFrame, lookback: int
) -> DataFrame:
    """Return the stale days (``is_stale``) and the earlier days needed to recompute them.

    A day is stale if its rolling windows can include a bar from an updated day. Windows cover the
    preceding ``lookback`` bars regardless of date, so distances between days are measured in bars.
    """
    forward_window = cumulative_window(DAILY.window())
    backward_window = cumulative_window(
        Window.partitionBy("symbol").orderBy(desc("bar_date"))
    )
    last_bar = col("last_bar")
    first_bar = col("last_bar") - col("n_bars") + 1
    last_updated_bar = F.max(when(col("is_touched"), last_bar)).over(forward_window)
    next_stale_bar = F.min(when(col("is_stale"), first_bar)).over(backward_window)
    return (
        daily_bars.join(
            updated_days.withColumn("is_touched", lit(True)), DAY_KEY, "left"
        )
        .withColumn("last_bar", F.sum("n_bars").over(forward_window))
        .withColumn("is_stale", first_bar - last_updated_bar <= lookback)
        .withColumn("is_needed", next_stale_bar - last_bar <= lookback)
        .filter("is_needed")
        .select(*DAY_KEY, "is_stale")
    )

"""Jobs that compute technical indicators over weekday or intraday bars."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.functions.numeric import gain_loss
from marketframe.operators import indicators
from marketframe.operators.calendars import filter_weekdays
from marketframe.operators.indicators import CHANGE, CLOSE
from marketframe.operators.series import INTRADAY
from marketframe.sources.market import BAR_KEY, INTRADAY_KEY, scan_intraday, scan_prices


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period and 20-period simple moving averages of the close."""
    sma_df = indicators.sma(_weekday_closes(spark, data_dir))
    return indicators.sma(sma_df, rows=indicators.BAND_ROWS, name="ma20").drop(CLOSE)


def ema_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted EMA of the close over an expanding window, with a span of 14."""
    return indicators.ema_adjusted(_weekday_closes(spark, data_dir)).drop(CLOSE)


def ema_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive EMAs of the close with spans of 12 and 26."""
    spans = (indicators.MACD_FAST, indicators.MACD_SLOW)
    alphas = {f"ema{span}": indicators.span_to_alpha(span) for span in spans}
    return indicators.ema_recursive(_weekday_closes(spark, data_dir), alphas).drop(
        CLOSE
    )


def gains_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gains, losses and the 20-period standard deviation of close-to-close changes."""
    changes, (gain, loss) = indicators.diff(
        _weekday_closes(spark, data_dir)
    ), gain_loss(CHANGE)
    gain_loss_df = changes.withColumns({"gain": gain, "loss": loss})
    return indicators.rolling_std(gain_loss_df, CHANGE, name="change_std20").drop(CLOSE)


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period RSI along with its average gain and average loss."""
    return indicators.rsi(_weekday_closes(spark, data_dir)).drop(CLOSE)


def macd_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD (12, 26, 9) line, signal line and histogram."""
    return indicators.macd(_weekday_closes(spark, data_dir)).drop(CLOSE)


def bollinger_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-period Bollinger bands and classify each close as above, below or inside."""
    bands = indicators.add_bollinger_bands(_weekday_closes(spark, data_dir))
    return bands.withColumn("band_position", indicators.band_position())


def compounded_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their cumulative growth factor."""
    return indicators.cumulative_return(_weekday_closes(spark, data_dir)).drop(CLOSE)


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume-weighted mean close since each symbol's first bar."""
    return indicators.vwap(filter_weekdays(scan_prices(spark, data_dir))).select(
        *BAR_KEY, "vwap"
    )


def intraday_window_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday SMA, bands, returns and VWAP, partitioning each series across tasks."""
    bars = scan_intraday(spark, data_dir).select(*INTRADAY_KEY, CLOSE, "volume")
    indicators_df = indicators.add_window_indicators(bars, INTRADAY)
    return indicators_df.withColumnRenamed("daily_return", "bar_return").select(
        *INTRADAY_KEY,
        "sma",
        "upper_band",
        "lower_band",
        "bar_return",
        "cumulative_return",
        "vwap",
    )


def intraday_smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday EMA, RSI and MACD histogram, partitioning each series across tasks."""
    bars = scan_intraday(spark, data_dir).select(*INTRADAY_KEY, CLOSE)
    return indicators.add_smoothed_indicators(bars, INTRADAY).drop(CLOSE)


def _weekday_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_weekdays(scan_prices(spark, data_dir)).select(*BAR_KEY, CLOSE)

"""Technical indicators. Each adds columns to a DataFrame of bars, with periods measured in rows.

``series`` defines how rows are grouped, ordered and partitioned: ``DAILY`` for daily bars,
``INTRADAY`` for histories too long for one task.
"""

import operator
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, product, try_divide, when

from marketframe.functions.numeric import relative_change
from marketframe.operators.series import (
    DAILY,
    RunningAggregate,
    SeriesLayout,
    select_output_columns,
)
from marketframe.operators.smoothing import (
    ApplyStep,
    ExponentialAverage,
    Difference,
    Recurrence,
)

CLOSE, CHANGE = "close_price", "price_change"

# Standard indicator periods, in rows, and the band width in standard deviations.
SMA_ROWS = 14
EMA_SPAN = 14
RSI_ROWS = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
BAND_ROWS, BAND_WIDTH = 20, 2.0

BAND_COLUMNS = ("ma20", "std20", "upper_band", "lower_band")
WINDOW_INDICATORS = ("sma", *BAND_COLUMNS, "daily_return", "cumulative_return", "vwap")
SMOOTHED_INDICATORS = ("ema", "rsi", "macd_hist")

# Intermediate totals for cumulative return and VWAP. Retained only if already in the input.
RUNNING_TOTALS = ("_growth", "_turnover", "_traded")


def span_to_alpha(span: float) -> float:
    """Convert the span of an exponential moving average to its smoothing factor."""
    return 2 / (span + 1)


def sma(
    bars: DataFrame,
    column: str = CLOSE,
    rows: int = SMA_ROWS,
    name: str = "sma",
    series: SeriesLayout = DAILY,
) -> DataFrame:
    """Add the simple moving average; null unless the window has ``rows`` non-null values."""
    return series.trailing(
        bars, rows - 1, lambda w: {name: _rolling(avg, column, rows, w)}
    )


def rolling_std(
    bars: DataFrame,
    column: str = CLOSE,
    rows: int = BAND_ROWS,
    name: str = "rolling_std",
    series: SeriesLayout = DAILY,
) -> DataFrame:
    """Add the rolling sample standard deviation; null without ``rows`` non-null values."""
    return series.trailing(
        bars, rows - 1, lambda w: {name: _rolling(F.stddev, column, rows, w)}
    )


def add_bollinger_bands(
    bars: DataFrame,
    column: str = CLOSE,
    rows: int = BAND_ROWS,
    width: float = BAND_WIDTH,
    series: SeriesLayout = DAILY,
) -> DataFrame:
    """Add Bollinger band columns: ``ma<rows>``, ``std<rows>``, ``upper_band``, ``lower_band``."""
    stats_df = series.trailing(bars, rows - 1, lambda w: _band_moments(column, rows, w))
    return stats_df.withColumns(_bands(column, rows, width))


def band_position(column: str = CLOSE) -> Column:
    """Classify a value as 'above', 'below' or 'inside' the Bollinger bands; null without bands."""
    value = col(column)
    return (
        when(value > col("upper_band"), "above")
        .when(value < col("lower_band"), "below")
        .when(col("upper_band").isNotNull(), "inside")
    )


def diff(
    bars: DataFrame,
    column: str = CLOSE,
    name: str = CHANGE,
    series: SeriesLayout = DAILY,
) -> DataFrame:
    """Add the difference from the previous row's value."""
    return series.trailing(bars, 1, lambda w: {name: col(column) - lag(column).over(w)})


def daily_return(
    bars: DataFrame, column: str = CLOSE, series: SeriesLayout = DAILY
) -> DataFrame:
    """Add ``daily_return``, the relative change from the previous row. Nulls are not filled."""
    return series.trailing(bars, 1, lambda w: _daily_return(column, w))


def cumulative_return(
    bars: DataFrame, column: str = CLOSE, series: SeriesLayout = DAILY
) -> DataFrame:
    """Add ``daily_return`` and ``cumulative_return``, the compounded growth factor to date."""
    returns_df = daily_return(series.prepare(bars), column, series)
    cumulative_df = series.running(returns_df, _growth_totals()).withColumn(
        "cumulative_return", _growth()
    )
    return select_output_columns(
        cumulative_df, bars, "daily_return", "cumulative_return"
    )


def vwap(
    bars: DataFrame,
    price: str = CLOSE,
    volume: str = "volume",
    series: SeriesLayout = DAILY,
) -> DataFrame:
    """Add ``vwap``, the volume-weighted average price since the first row."""
    totals_df = series.running(bars, _vwap_totals(price, volume))
    return select_output_columns(
        totals_df.withColumn("vwap", _vwap(price, volume)), bars, "vwap"
    )


def ema_adjusted(
    bars: DataFrame,
    column: str = CLOSE,
    span: float = EMA_SPAN,
    name: str = "ema",
    series: SeriesLayout = DAILY,
) -> DataFrame:
    """Add the adjusted EMA over the full history, with weights normalised from the first row."""
    return series.smooth(
        bars,
        _averages(
            column, {name: ExponentialAverage(span_to_alpha(span), adjusted=True)}
        ),
    )


def ema_recursive(
    bars: DataFrame,
    alphas: Mapping[str, float],
    column: str = CLOSE,
    series: SeriesLayout = DAILY,
) -> DataFrame:
    """Add one recursive EMA column for each name and smoothing factor in ``alphas``."""
    return series.smooth(
        bars,
        _averages(
            column, {name: ExponentialAverage(alpha) for name, alpha in alphas.items()}
        ),
    )


def rsi(
    bars: DataFrame,
    column: str = CLOSE,
    rows: int = RSI_ROWS,
    series: SeriesLayout = DAILY,
) -> DataFrame:
    """Add ``price_change``, the smoothed ``avg_gain`` and ``avg_loss``, and ``rsi``."""
    return series.smooth(bars, _rsi(column, rows))


def macd(
    bars: DataFrame,
    column: str = CLOSE,
    fast: float = MACD_FAST,
    slow: float = MACD_SLOW,
    signal: float = MACD_SIGNAL,
    series: SeriesLayout = DAILY,
) -> DataFrame:
    """Add ``macd_line``, its EMA ``macd_signal`` and their difference ``macd_hist``."""
    return series.smooth(bars, _macd(column, fast, slow, signal))


def add_window_indicators(bars: DataFrame, series: SeriesLayout = DAILY) -> DataFrame:
    """Add ``WINDOW_INDICATORS`` with their default periods, sharing passes over the data."""

    def build_trailing_columns(window: WindowSpec) -> dict[str, Column]:
        sma_columns = {"sma": _rolling(avg, CLOSE, SMA_ROWS, window)}
        return (
            sma_columns
            | _band_moments(CLOSE, BAND_ROWS, window)
            | _daily_return(CLOSE, window)
        )

    df = series.trailing(
        series.prepare(bars), max(SMA_ROWS, BAND_ROWS) - 1, build_trailing_columns
    )
    df = series.running(df, _growth_totals() | _vwap_totals(CLOSE, "volume"))
    cumulative_columns = {
        "cumulative_return": _growth(),
        "vwap": _vwap(CLOSE, "volume"),
    }
    df = df.withColumns(_bands(CLOSE, BAND_ROWS, BAND_WIDTH) | cumulative_columns)
    return select_output_columns(df, bars, *WINDOW_INDICATORS)


def add_smoothed_indicators(bars: DataFrame, series: SeriesLayout = DAILY) -> DataFrame:
    """Add ``SMOOTHED_INDICATORS`` with their default periods, sharing passes over the data."""
    recurrences = (
        _averages(
            CLOSE, {"ema": ExponentialAverage(span_to_alpha(EMA_SPAN), adjusted=True)}
        ),
        _rsi(CLOSE, RSI_ROWS),
        _macd(CLOSE, MACD_FAST, MACD_SLOW, MACD_SIGNAL),
    )

    def compute(close: np.ndarray, apply_step: ApplyStep) -> dict[str, np.ndarray]:
        return {
            name: values
            for r in recurrences
            for name, values in r.compute(close, apply_step).items()
        }

    steps = {name: step for r in recurrences for name, step in r.steps.items()}
    depth = max(r.depth for r in recurrences)
    return series.smooth(
        bars, Recurrence(CLOSE, steps, compute, SMOOTHED_INDICATORS, depth)
    )


def add_all_indicators(bars: DataFrame, series: SeriesLayout = DAILY) -> DataFrame:
    """Add every indicator that the models use."""
    return add_smoothed_indicators(add_window_indicators(bars, series), series)


def _rolling(agg_func: Callable, column: str, rows: int, window: WindowSpec) -> Column:
    rolling_window = window.rowsBetween(1 - rows, 0)
    return when(
        count(column).over(rolling_window) == rows,
        agg_func(column).over(rolling_window),
    )


def _band_moments(column: str, rows: int, window: WindowSpec) -> dict[str, Column]:
    return {
        f"ma{rows}": _rolling(avg, column, rows, window),
        f"std{rows}": _rolling(F.stddev, column, rows, window),
    }


def _bands(column: str, rows: int, width: float) -> dict[str, Column]:
    stddev = col(f"std{rows}")
    # Floating-point error in the mean of equal values could put them outside zero-width bands.
    mean = when(stddev == 0, col(column)).otherwise(col(f"ma{rows}"))
    margin = width * stddev
    return {f"ma{rows}": mean, "upper_band": mean + margin, "lower_band": mean - margin}


def _daily_return(column: str, window: WindowSpec) -> dict[str, Column]:
    return {"daily_return": relative_change(column, lag(column).over(window))}


def _growth_totals() -> dict[str, RunningAggregate]:
    return {"_growth": RunningAggregate(1 + col("daily_return"), product, operator.mul)}


def _growth() -> Column:
    return when(col("daily_return").isNotNull(), col("_growth"))


def _vwap_totals(price: str, volume: str) -> dict[str, RunningAggregate]:
    return {
        "_turnover": RunningAggregate(col(price) * col(volume)),
        "_traded": RunningAggregate(col(volume)),
    }


def _vwap(price: str, volume: str) -> Column:
    has_trade = col(price).isNotNull() & col(volume).isNotNull()
    return when(has_trade, try_divide("_turnover", "_traded"))


def _averages(column: str, averages: Mapping[str, ExponentialAverage]) -> Recurrence:
    def compute(values: np.ndarray, apply_step: ApplyStep) -> dict[str, np.ndarray]:
        return {name: apply_step(name, values) for name in averages}

    return Recurrence(column, averages, compute, tuple(averages))


def _rsi(column: str, rows: int) -> Recurrence:
    def compute(values: np.ndarray, apply_step: ApplyStep) -> dict[str, np.ndarray]:
        change = apply_step("change", values)
        avg_gain = apply_step("gain", np.maximum(change, 0))
        avg_loss = apply_step("loss", np.maximum(-change, 0))
        rsi_values = 100 * (avg_gain / (avg_gain + avg_loss))
        return {
            CHANGE: change,
            "avg_gain": avg_gain,
            "avg_loss": avg_loss,
            "rsi": rsi_values,
        }

    steps = {
        "change": Difference(),
        "gain": ExponentialAverage(1 / rows),
        "loss": ExponentialAverage(1 / rows),
    }
    outputs = (CHANGE, "avg_gain", "avg_loss", "rsi")
    return Recurrence(column, steps, compute, outputs, depth=2)


def _macd(column: str, fast: float, slow: float, signal: float) -> Recurrence:
    def compute(values: np.ndarray, apply_step: ApplyStep) -> dict[str, np.ndarray]:
        macd_line = apply_step("fast", values) - apply_step("slow", values)
        signal_line = apply_step("signal", macd_line)
        return {
            "macd_line": macd_line,
            "macd_signal": signal_line,
            "macd_hist": macd_line - signal_line,
        }

    spans = {"fast": fast, "slow": slow, "signal": signal}
    steps = {
        name: ExponentialAverage(span_to_alpha(span)) for name, span in spans.items()
    }
    return Recurrence(
        column, steps, compute, ("macd_line", "macd_signal", "macd_hist"), depth=2
    )

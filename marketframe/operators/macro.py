"""Align macroeconomic series with daily bars.

As-of joins are implemented as date equi-joins against the series resampled to calendar days.
That side has one row per day, so Spark normally auto-broadcasts it and the bars are not shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lag,
    last,
    lead,
    least,
    sequence,
    struct,
    when,
)

from marketframe.functions.numeric import finite_or_null, relative_change
from marketframe.operators.series import DAILY, before, cumulative_window

# The series that the models use: column name -> series id.
MODEL_SERIES = {"gdp": "GDP", "unemployment": "UNRATE"}


def resample_daily(observations: DataFrame) -> DataFrame:
    """Resample each series to one row per ``calendar_date`` from its first to last observation.

    The latest observation is forward-filled, even if its value is null.
    """
    return _forward_fill_daily(observations, col("obs_date"), col("obs_date"))


def join_macro(
    bars: DataFrame, daily_df: DataFrame, series: Mapping[str, str] = MODEL_SERIES
) -> DataFrame:
    """Add one column per series with its value in ``daily_df`` on the bar's date."""
    return _join_on_calendar_date(
        bars, daily_df, col("bar_date"), _level_columns(series)
    )


def asof_macro(
    bars: DataFrame,
    observations: DataFrame,
    series: Mapping[str, str] = MODEL_SERIES,
    extend: bool = False,
    release_lag_days: int = 0,
) -> DataFrame:
    """Add each series' level as of the bar's date, and its bar-to-bar ``<name>_change``.

    Missing levels are forward-filled per symbol. Unless ``extend`` is set, a series ends on its
    last observation date, so a symbol with no bar on that date never matches that observation.
    ``release_lag_days`` delays every observation to approximate the publication lag.
    """
    selected_df = _filter_series(observations, series)
    effective_date = date_add("obs_date", release_lag_days)
    if extend:
        levels_df = _join_open_ended(
            bars, selected_df, effective_date, _level_columns(series)
        )
    else:
        levels_df = join_macro(
            bars,
            resample_daily(selected_df.withColumn("obs_date", effective_date)),
            series,
        )
    return pct_change(levels_df, list(series))


def published_macro(
    bars: DataFrame, releases: DataFrame, series: Mapping[str, str] = MODEL_SERIES
) -> DataFrame:
    """Add each series' point-in-time period, level and change.

    Uses the latest revision of the most recent period with a value, considering only releases
    published strictly before the bar's date.
    """
    valid_df = _filter_series(releases, series).filter(
        finite_or_null("obs_value").isNotNull()
    )
    release = struct("obs_date", "released_on", "obs_value")
    daily_releases_df = valid_df.groupBy("series_id", "released_on").agg(
        F.max(release).alias("known")
    )
    release_window = cumulative_window(
        Window.partitionBy("series_id").orderBy("released_on")
    )
    latest_df = daily_releases_df.withColumn(
        "known", F.max("known").over(release_window)
    )
    latest_df = latest_df.select(
        "series_id", "released_on", "known.obs_date", "known.obs_value"
    )
    periods = {
        f"{name}_period": _series_value(series_id, "obs_date")
        for name, series_id in series.items()
    }
    levels_df = _join_open_ended(
        bars, latest_df, date_add("released_on", 1), periods | _level_columns(series)
    )
    return pct_change(levels_df, list(series), pad=False)


def pct_change(bars: DataFrame, columns: list[str], pad: bool = True) -> DataFrame:
    """Add the bar-to-bar relative ``<column>_change``. With ``pad``, forward-fill nulls first."""
    window, new_columns = DAILY.window(), {}
    for name in columns:
        if pad:
            last_non_null = last(name, ignorenulls=True)
            current = last_non_null.over(cumulative_window(window))
            previous = last_non_null.over(before(window))
        else:
            current = col(name)
            previous = lag(name).over(window)
        new_columns |= {
            name: current,
            f"{name}_change": relative_change(current, previous),
        }
    return bars.withColumns(new_columns)


def _filter_series(observations: DataFrame, series: Mapping[str, str]) -> DataFrame:
    return observations.filter(col("series_id").isin(list(series.values())))


def _series_value(series_id: str, column: str) -> Column:
    return F.max(when(col("series_id") == series_id, col(column)))


def _level_columns(series: Mapping[str, str]) -> dict[str, Column]:
    return {
        name: _series_value(series_id, "obs_value")
        for name, series_id in series.items()
    }


def _forward_fill_daily(
    df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Repeat each row daily from ``start_date`` until its series' next row, or to ``end_date``."""
    next_start = lead(start_date).over(
        Window.partitionBy("series_id").orderBy(start_date)
    )
    intervals_df = df.withColumn(
        "_last_day", coalesce(date_sub(next_start, 1), end_date)
    )
    dates = explode(sequence(start_date, "_last_day"))
    return intervals_df.withColumn("calendar_date", dates).drop("_last_day")


def _join_on_calendar_date(
    bars: DataFrame,
    daily_df: DataFrame,
    join_date: Column,
    columns: Mapping[str, Column],
) -> DataFrame:
    pivoted_df = daily_df.groupBy("calendar_date").agg(
        *[expr.alias(name) for name, expr in columns.items()]
    )
    joined_df = bars.withColumn("calendar_date", join_date).join(
        pivoted_df, "calendar_date", "left"
    )
    return joined_df.drop("calendar_date")


def _join_open_ended(
    bars: DataFrame,
    observations: DataFrame,
    start_date: Column,
    columns: Mapping[str, Column],
) -> DataFrame:
    """As-of join with the join key capped at the latest start date, as no values change after it."""
    end_date = observations.select(F.max(start_date)).scalar()
    observations = observations.withColumn("_final_day", end_date)
    daily_df = _forward_fill_daily(observations, start_date, col("_final_day"))
    return _join_on_calendar_date(bars, daily_df, least("bar_date", end_date), columns)

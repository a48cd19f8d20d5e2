"""Build the feature table: bars with macro changes, calendar fields and all indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketframe.operators.calendars import filter_weekdays, add_calendar_fields
from marketframe.operators.indicators import (
    BAND_COLUMNS,
    SMOOTHED_INDICATORS,
    add_all_indicators,
)
from marketframe.operators.macro import asof_macro, published_macro
from marketframe.operators.series import DAILY
from marketframe.presets import MACRO_CHANGES, SEQUENCE, Preset
from marketframe.sources.landed import BAR_VALUES
from marketframe.sources.market import BAR_KEY, get_latest_observations

CALENDAR_COLUMNS = ("day_of_week", "month_of_year", "is_holiday")
DERIVED_COLUMNS = (
    *MACRO_CHANGES,
    "sma",
    *SMOOTHED_INDICATORS,
    *BAND_COLUMNS,
    "daily_return",
    "cumulative_return",
    "vwap",
)


def add_lead_target(
    bars: DataFrame, column: str = "open_price", lead: int = 1
) -> DataFrame:
    """Add ``target``, the value of ``column`` at ``lead`` bars ahead."""
    return bars.withColumn("target", F.lead(column, lead).over(DAILY.window()))


def drop_last_row(bars: DataFrame, n_rows: int = 1) -> DataFrame:
    """Drop each symbol's last ``n_rows`` bars, which have no later bar to supply a target."""
    with_lead = bars.withColumn(
        "_later", F.lead("bar_date", n_rows).over(DAILY.window())
    )
    return with_lead.filter(col("_later").isNotNull()).drop("_later")


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=columns)


def get_derived_columns(preset: Preset) -> tuple[str, ...]:
    """Return the derived columns of a preset's feature table, excluding calendar fields."""
    return (*DERIVED_COLUMNS, "target") if preset.target_lead else DERIVED_COLUMNS


def with_macro_changes(
    bars: DataFrame, releases: DataFrame, preset: Preset
) -> DataFrame:
    """Add macro changes, point-in-time if the preset requires. ``bars`` only needs key columns."""
    if preset.point_in_time:
        df = published_macro(bars, releases)
    else:
        df = asof_macro(bars, get_latest_observations(releases))
    return df.select(*bars.columns, *MACRO_CHANGES)


def build_feature_rows(
    bars: DataFrame, releases: DataFrame, preset: Preset = SEQUENCE
) -> DataFrame:
    """Return every weekday bar with its derived columns, some of which may be null.

    Order matters: macro changes and the target are computed before weekend bars are filtered out,
    and the indicators after.
    """
    available = BAR_VALUES if preset.target_lead else (*BAR_VALUES, *DERIVED_COLUMNS)
    if preset.target_column not in available:
        raise ValueError(
            f"The target column {preset.target_column!r} is not among {available}"
        )
    df = with_macro_changes(bars.select(*BAR_KEY, *BAR_VALUES), releases, preset)
    if preset.target_lead:
        df = add_lead_target(df, preset.target_column, preset.target_lead)
    return add_all_indicators(filter_weekdays(df))


def build_feature_table(
    bars: DataFrame, releases: DataFrame, preset: Preset = SEQUENCE
) -> DataFrame:
    """Build features from current ``bars`` and all macro ``releases``, dropping incomplete rows."""
    df = add_calendar_fields(
        drop_incomplete(build_feature_rows(bars, releases, preset))
    )
    return df.select(
        *BAR_KEY, *BAR_VALUES, *CALENDAR_COLUMNS, *get_derived_columns(preset)
    )

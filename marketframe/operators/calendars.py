"""Business days, holidays and calendar fields for daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
)

from marketframe.functions import dates
from marketframe.operators.series import DAILY, cumulative_window


def filter_weekdays(bars: DataFrame) -> DataFrame:
    """Keep bars from Monday to Friday, including holidays."""
    return bars.filter(dates.is_weekday("bar_date"))


def flag_holidays(bars: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Add a 0/1 ``is_holiday`` flag from US federal holiday rules or a ``holiday_date`` table."""
    if holidays is None:
        return bars.withColumn(
            "is_holiday", dates.holiday_name("bar_date").isNotNull().cast("int")
        )
    flags = holidays.select(
        col("holiday_date").alias("bar_date"), lit(1).alias("is_holiday")
    )
    return bars.join(flags.distinct(), "bar_date", "left").fillna({"is_holiday": 0})


def add_calendar_fields(bars: DataFrame) -> DataFrame:
    """Add ``day_of_week``, ``month_of_year`` and ``is_holiday``."""
    fields = {
        "day_of_week": dates.day_of_week("bar_date"),
        "month_of_year": dates.month_of_year("bar_date"),
    }
    return flag_holidays(bars.withColumns(fields))


def us_federal_holidays(bars: DataFrame) -> DataFrame:
    """Return the holidays observed between the first and last ``bar_date``, inclusive."""
    date_range = bars.agg(sequence(F.min("bar_date"), F.max("bar_date")).alias("days"))
    days = date_range.select(explode("days").alias("holiday_date"))
    return days.withColumn("holiday_name", dates.holiday_name("holiday_date")).dropna()


def find_business_day_gaps(bars: DataFrame, column: str = "close_price") -> DataFrame:
    """Find consecutive business days with no value in ``column`` within each symbol's history.

    Weekends and holidays neither count toward a gap nor end it.
    """
    window, day = DAILY.window(), col("bar_date")
    flagged = bars.withColumn(
        "_covered", col(column).isNotNull() & dates.is_business_day(day)
    )
    # Each bar spans the days until the next bar. The running count of covered days is the gap ID.
    date_ranges = flagged.select(
        "symbol",
        count_if("_covered").over(cumulative_window(window)).alias("run"),
        date_add(day, col("_covered").cast("int")).alias("first"),
        coalesce(date_sub(lead(day).over(window), 1), day).alias("last"),
    ).filter(col("first") <= col("last"))
    days = date_ranges.withColumn("day", explode(sequence("first", "last")))
    gaps = days.filter(dates.is_business_day("day")).groupBy("symbol", "run")
    return gaps.agg(
        F.min("day").alias("gap_start"),
        F.max("day").alias("gap_end"),
        count("*").alias("missing_days"),
    ).drop("run")

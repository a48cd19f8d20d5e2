"""Trading calendar jobs."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import calendars
from marketframe.sources.landed import read_table
from marketframe.sources.market import scan_bar_dates, scan_prices


def federal_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed US federal holidays within the date range of the price history."""
    return calendars.us_federal_holidays(read_table(spark, data_dir, "price_bars"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of week, month and holiday flag for every weekday bar."""
    return calendars.add_calendar_fields(
        calendars.filter_weekdays(scan_bar_dates(spark, data_dir))
    )


def missing_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business-day gaps in the closing prices, which row-based windows silently span."""
    return calendars.find_business_day_gaps(scan_prices(spark, data_dir))

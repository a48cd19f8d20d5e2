"""DuckDB reference queries for the feature tables."""

from marketframe.plans.calendars_sql import CALENDAR_FEATURES
from marketframe.plans.indicators_sql import ALL_INDICATORS
from marketframe.plans.macro_sql import MACRO_CHANGES, POINT_IN_TIME
from marketframe.plans.prices_sql import NEXT_OPEN_TARGETS
from marketframe.plans.shared_sql import VALUE_LIST


def _features_query(macro_query: str) -> str:
    return f"""
SELECT * FROM (
    SELECT symbol, bar_date, {VALUE_LIST}, day_of_week, month_of_year, is_holiday,
        gdp_change, unemployment_change, sma, ema, rsi, macd_hist, ma20, std20,
        upper_band, lower_band, daily_return, cumulative_return, vwap
    FROM ({ALL_INDICATORS})
    JOIN ({macro_query}) USING (symbol, bar_date)
    JOIN ({CALENDAR_FEATURES}) USING (symbol, bar_date)
)
WHERE COLUMNS(*) IS NOT NULL
"""


SEQUENCE_FEATURES = _features_query(MACRO_CHANGES)
POINT_IN_TIME_FEATURES = _features_query(POINT_IN_TIME)

AUTOML_FEATURES = f"""
SELECT f.*, target
FROM ({SEQUENCE_FEATURES}) f JOIN ({NEXT_OPEN_TARGETS}) USING (symbol, bar_date)
WHERE target IS NOT NULL
"""

REFRESHED_FEATURES = f"""
WITH early_downloads AS (FROM price_bars WHERE fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT f.*, first_build.symbol IS NULL AS is_new
FROM ({SEQUENCE_FEATURES}) f
LEFT JOIN ({SEQUENCE_FEATURES.replace("price_bars", "early_downloads")}) first_build
    ON f.symbol = first_build.symbol AND f.bar_date = first_build.bar_date
"""

REVISED_FEATURES = f"""
WITH early_releases AS (FROM macro_observations WHERE released_on < DATE '2024-05-01')
SELECT f.*,
    CASE WHEN first_build.symbol IS NULL THEN 'inserted'
        WHEN f.gdp_change <> first_build.gdp_change
            OR f.unemployment_change <> first_build.unemployment_change THEN 'updated'
        ELSE 'unchanged' END AS row_state
FROM ({SEQUENCE_FEATURES}) f
LEFT JOIN ({SEQUENCE_FEATURES.replace("macro_observations", "early_releases")}) first_build
    ON f.symbol = first_build.symbol AND f.bar_date = first_build.bar_date
"""

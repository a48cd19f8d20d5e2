"""DuckDB reference queries for the macro jobs."""

from marketframe.plans.shared_sql import OBSERVATIONS

MACRO_RANGE = f"""
WITH {OBSERVATIONS}
SELECT * FROM observations
WHERE series_id IN ('GDP', 'UNRATE') AND obs_date BETWEEN DATE '2020-01-01' AND DATE '2023-06-23'
"""

MACRO_DAILY = f"""
WITH {OBSERVATIONS},
spans AS (SELECT series_id, min(obs_date) AS a, max(obs_date) AS b FROM observations GROUP BY 1),
calendar AS (
    SELECT series_id, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS calendar_date
    FROM spans
)
SELECT c.series_id, calendar_date, obs_date, obs_value
FROM calendar c ASOF JOIN observations o ON c.series_id = o.series_id AND calendar_date >= obs_date
"""

_DAYS = "days AS (SELECT DISTINCT symbol, bar_date FROM price_bars)"

_WITH_CHANGES = """
SELECT *, gdp / nullif(lag(gdp) OVER w, 0) - 1 AS gdp_change,
    unemployment / nullif(lag(unemployment) OVER w, 0) - 1 AS unemployment_change
FROM levels WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
"""

MACRO_CHANGES = f"""
WITH {_DAYS}, daily AS ({MACRO_DAILY}),
levels AS (
    SELECT symbol, bar_date, last_value(g.obs_value IGNORE NULLS) OVER w AS gdp,
        last_value(u.obs_value IGNORE NULLS) OVER w AS unemployment
    FROM days
    LEFT JOIN daily g ON g.series_id = 'GDP' AND g.calendar_date = bar_date
    LEFT JOIN daily u ON u.series_id = 'UNRATE' AND u.calendar_date = bar_date
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
{_WITH_CHANGES}
"""

LAGGED_LEVELS = f"""
WITH {_DAYS}, {OBSERVATIONS},
levels AS (
    SELECT symbol, bar_date, last_value(g.obs_value IGNORE NULLS) OVER w AS gdp,
        last_value(u.obs_value IGNORE NULLS) OVER w AS unemployment
    FROM days
    ASOF LEFT JOIN (FROM observations WHERE series_id = 'GDP') g ON bar_date >= g.obs_date + 45
    ASOF LEFT JOIN (FROM observations WHERE series_id = 'UNRATE') u ON bar_date >= u.obs_date + 45
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
{_WITH_CHANGES}
"""

POINT_IN_TIME = f"""
WITH {_DAYS},
known AS (
    SELECT series_id, bar_date AS known_on, obs_date, obs_value
    FROM (SELECT DISTINCT bar_date FROM days) JOIN macro_observations ON released_on < bar_date
    WHERE series_id IN ('GDP', 'UNRATE') AND isfinite(obs_value)
    QUALIFY row_number() OVER (
        PARTITION BY series_id, bar_date ORDER BY obs_date DESC, released_on DESC) = 1
),
levels AS (
    SELECT symbol, bar_date, g.obs_date AS gdp_period, g.obs_value AS gdp,
        u.obs_date AS unemployment_period, u.obs_value AS unemployment
    FROM days
    LEFT JOIN known g ON g.series_id = 'GDP' AND g.known_on = bar_date
    LEFT JOIN known u ON u.series_id = 'UNRATE' AND u.known_on = bar_date
)
{_WITH_CHANGES}
"""

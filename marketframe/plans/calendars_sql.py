"""DuckDB reference queries for the calendar jobs."""

from marketframe.plans.shared_sql import BARS

FEDERAL_HOLIDAYS = """
WITH span AS (SELECT min(bar_date) AS a, max(bar_date) AS b FROM price_bars),
calendar AS (
    SELECT a, b, unnest(generate_series(a - 1, b + 1, INTERVAL 1 DAY))::DATE AS d FROM span
),
named AS (
    SELECT a, b, d + CASE isodow(d) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS holiday_date,
        strftime(d, '%b %d') AS fixed, strftime(d, '%b %a ') || ((day(d) + 6) // 7) AS floating,
        CASE
            WHEN fixed = 'Jan 01' THEN 'new_year'
            WHEN floating = 'Jan Mon 3' AND year(d) >= 1986 THEN 'civil_rights'
            WHEN floating = 'Feb Mon 3' THEN 'presidents'
            WHEN floating LIKE 'May Mon%' AND month(d + 7) = 6 THEN 'memorial'
            WHEN fixed = 'Jun 19' AND year(d) >= 2021 THEN 'juneteenth'
            WHEN fixed = 'Jul 04' THEN 'independence'
            WHEN floating = 'Sep Mon 1' THEN 'labor'
            WHEN floating = 'Oct Mon 2' THEN 'columbus'
            WHEN fixed = 'Nov 11' THEN 'veterans'
            WHEN floating = 'Nov Thu 4' THEN 'thanksgiving'
            WHEN fixed = 'Dec 25' THEN 'christmas'
        END AS holiday_name
    FROM calendar
)
SELECT holiday_date, holiday_name FROM named
WHERE holiday_name IS NOT NULL AND holiday_date BETWEEN a AND b
"""

CALENDAR_FEATURES = f"""
WITH holidays AS ({FEDERAL_HOLIDAYS})
SELECT DISTINCT symbol, bar_date, (isodow(bar_date) - 1)::INTEGER AS day_of_week,
    month(bar_date)::INTEGER AS month_of_year, (holiday_name IS NOT NULL)::INTEGER AS is_holiday
FROM price_bars LEFT JOIN holidays ON bar_date = holiday_date
WHERE isodow(bar_date) <= 5
"""

MISSING_BUSINESS_DAYS = f"""
WITH {BARS}, holidays AS ({FEDERAL_HOLIDAYS}),
spans AS (SELECT symbol, min(bar_date) AS a, max(bar_date) AS b FROM bars GROUP BY symbol),
calendar AS (
    SELECT symbol, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS bar_date FROM spans
),
business AS (
    SELECT symbol, bar_date, close_price,
        count(close_price) OVER (PARTITION BY symbol ORDER BY bar_date) AS closes_so_far
    FROM calendar LEFT JOIN bars USING (symbol, bar_date)
    WHERE isodow(bar_date) <= 5 AND bar_date NOT IN (SELECT holiday_date FROM holidays)
)
SELECT symbol, min(bar_date) AS gap_start, max(bar_date) AS gap_end, count(*) AS missing_days
FROM business WHERE close_price IS NULL GROUP BY symbol, closes_so_far
"""

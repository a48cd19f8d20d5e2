"""DuckDB reference queries for the indicator jobs. Recurrences are evaluated row by row."""

from marketframe.plans.shared_sql import BARS, INTRADAY

_WEEKDAY_SERIES = f"""{BARS},
series AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS n
    FROM bars WHERE isodow(bar_date) <= 5
)"""

_INTRADAY_SERIES = f"""{INTRADAY},
series AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS n FROM intraday
)"""

_WINDOWED = """
recent AS (
    SELECT *,
        CASE WHEN count(close_price) OVER w14 = 14 THEN avg(close_price) OVER w14 END AS sma,
        CASE WHEN count(close_price) OVER w20 = 20 THEN stddev_samp(close_price) OVER w20 END
            AS std20,
        CASE WHEN std20 = 0 THEN close_price WHEN std20 > 0 THEN avg(close_price) OVER w20 END
            AS ma20,
        close_price / nullif(lag(close_price) OVER w, 0) - 1 AS daily_return
    FROM series
    WINDOW w AS (PARTITION BY symbol ORDER BY n),
        w14 AS (PARTITION BY symbol ORDER BY n ROWS 13 PRECEDING),
        w20 AS (PARTITION BY symbol ORDER BY n ROWS 19 PRECEDING)
),
windowed AS (
    SELECT *, ma20 + 2 * std20 AS upper_band, ma20 - 2 * std20 AS lower_band,
        CASE WHEN close_price > upper_band THEN 'above' WHEN close_price < lower_band THEN 'below'
            WHEN ma20 IS NOT NULL THEN 'inside' END AS band_position,
        CASE WHEN daily_return IS NOT NULL THEN product(1 + daily_return) OVER w END
            AS cumulative_return,
        CASE WHEN close_price * volume IS NOT NULL
            THEN sum(close_price * volume) OVER w / nullif(sum(volume) OVER w, 0) END AS vwap
    FROM recent WINDOW w AS (PARTITION BY symbol ORDER BY n)
)"""


def _next_level(level: str, value: str, gap: str, alpha: str) -> str:
    decay = f"(1 - {alpha}) ** {gap}"
    weighted_avg = f"({decay} * {level} + {alpha} * {value}) / ({decay} + {alpha})"
    return f"coalesce({weighted_avg}, {level}, {value})"


_SMOOTHED = f"""
changes AS (
    SELECT symbol, n, close_price AS x,
        close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY n) AS price_change
    FROM series
),
steps AS MATERIALIZED (
    SELECT *, (abs(price_change) + price_change) / 2 AS up,
        (abs(price_change) - price_change) / 2 AS down,
        n - max(n) FILTER (x IS NOT NULL) OVER earlier AS gap,
        n - max(n) FILTER (price_change IS NOT NULL) OVER earlier AS change_gap
    FROM changes
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
states (symbol, n, total, weight, avg_gain, avg_loss, ema12, ema26, macd_signal) AS (
    SELECT DISTINCT symbol, 0::BIGINT, 0::DOUBLE, 0::DOUBLE,
        NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
    FROM steps
    UNION ALL
    SELECT s.symbol, s.n,
        coalesce(total * (13 / 15) ** coalesce(gap, 1) + x, total),
        coalesce(weight * (13 / 15) ** coalesce(gap, 1) + 1 + 0 * x, weight),
        {_next_level("avg_gain", "up", "change_gap", "(1 / 14)")},
        {_next_level("avg_loss", "down", "change_gap", "(1 / 14)")},
        {_next_level("ema12", "x", "gap", "(2 / 13)")} AS fast,
        {_next_level("ema26", "x", "gap", "(2 / 27)")} AS slow,
        {_next_level("macd_signal", "(fast - slow)", "1", "(2 / 10)")}
    FROM states p JOIN steps s ON s.symbol = p.symbol AND s.n = p.n + 1
),
smoothed AS (
    SELECT states.*, price_change, total / nullif(weight, 0) AS ema,
        100 * (avg_gain / nullif(avg_gain + avg_loss, 0)) AS rsi,
        ema12 - ema26 AS macd_line, macd_line - macd_signal AS macd_hist
    FROM states JOIN steps USING (symbol, n)
)"""


def _windowed_query(series_ctes: str, columns: str) -> str:
    return f"WITH {series_ctes}, {_WINDOWED} SELECT symbol, {columns} FROM windowed"


def _smoothed_query(series_ctes: str, columns: str) -> str:
    return f"""
WITH RECURSIVE {series_ctes}, {_SMOOTHED}
SELECT symbol, {columns} FROM series JOIN smoothed USING (symbol, n)"""


ALL_INDICATORS = f"""
WITH RECURSIVE {_WEEKDAY_SERIES}, {_WINDOWED}, {_SMOOTHED}
SELECT * FROM windowed JOIN smoothed USING (symbol, n)
"""

GAINS_AND_LOSSES = f"""
WITH {_WEEKDAY_SERIES}
SELECT symbol, bar_date, price_change, (abs(price_change) + price_change) / 2 AS gain,
    (abs(price_change) - price_change) / 2 AS loss,
    CASE WHEN count(price_change) OVER w = 20 THEN stddev(price_change) OVER w END AS change_std20
FROM (
    SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY n) AS price_change
    FROM series
)
WINDOW w AS (PARTITION BY symbol ORDER BY n ROWS 19 PRECEDING)
"""

MOVING_AVERAGES = _windowed_query(_WEEKDAY_SERIES, "bar_date, sma, ma20")
BOLLINGER_BANDS = _windowed_query(
    _WEEKDAY_SERIES,
    "bar_date, close_price, ma20, std20, upper_band, lower_band, band_position",
)
COMPOUNDED_RETURNS = _windowed_query(
    _WEEKDAY_SERIES, "bar_date, daily_return, cumulative_return"
)
RUNNING_VWAP = _windowed_query(_WEEKDAY_SERIES, "bar_date, vwap")
EMA_ADJUSTED = _smoothed_query(_WEEKDAY_SERIES, "bar_date, ema")
EMA_RECURSIVE = _smoothed_query(_WEEKDAY_SERIES, "bar_date, ema12, ema26")
RELATIVE_STRENGTH = _smoothed_query(
    _WEEKDAY_SERIES, "bar_date, price_change, avg_gain, avg_loss, rsi"
)
MACD = _smoothed_query(_WEEKDAY_SERIES, "bar_date, macd_line, macd_signal, macd_hist")

INTRADAY_WINDOWED = _windowed_query(
    _INTRADAY_SERIES,
    "bar_time, sma, upper_band, lower_band, daily_return AS bar_return, cumulative_return, vwap",
)
INTRADAY_BANDS = _windowed_query(
    _INTRADAY_SERIES, "bar_time, close_price, upper_band, lower_band, band_position"
)
INTRADAY_SMOOTHED = _smoothed_query(_INTRADAY_SERIES, "bar_time, ema, rsi, macd_hist")

"""DuckDB SQL batch reference queries for the final output of the streaming jobs."""

from marketframe.plans.indicators_sql import ALL_INDICATORS, INTRADAY_BANDS
from marketframe.plans.shared_sql import INTRADAY, RUN_PRICES, errors

LATEST_INDICATORS = f"""
SELECT symbol, n AS n_bars, bar_date, close_price, sma, ema, rsi, macd_hist, upper_band, lower_band,
    cumulative_return, vwap
FROM ({ALL_INDICATORS}) QUALIFY n = max(n) OVER (PARTITION BY symbol)
"""

DAILY_BARS = f"""
WITH {INTRADAY}
SELECT symbol, make_timestamp(epoch_us(bar_time))::DATE AS bar_date,
    first(open_price ORDER BY bar_time) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY bar_time) FILTER (close_price IS NOT NULL) AS close_price,
    sum(volume) AS volume, count(*) AS n_bars
FROM intraday GROUP BY symbol, bar_date
"""

BAND_ALERTS = f"SELECT * FROM ({INTRADAY_BANDS}) WHERE band_position <> 'inside'"

RUN_METRICS = f"""
WITH {RUN_PRICES}, {errors("predictions", "execution_id, split_name", "label", "prediction")}
SELECT execution_id, split_name, symbol, n_rows, rmse, mae, r2,
    rmse * abs(target_scale) AS price_rmse
FROM errors LEFT JOIN runs USING (execution_id)
"""

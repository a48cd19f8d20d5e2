"""DuckDB reference queries for the reports on logged runs."""

from marketframe.plans.results_sql import RUN_FORECASTS
from marketframe.plans.shared_sql import BARS, RUN_PRICES, errors

RUN_VALIDITY = f"""
WITH {RUN_PRICES},
ids AS (SELECT execution_id FROM runs UNION SELECT execution_id FROM predictions),
logged AS (
    SELECT execution_id, count(*) AS n_logged,
        max(bar_date) FILTER (split_name = 'train') AS train_end
    FROM run_predictions GROUP BY execution_id
)
SELECT execution_id, bool_or(preset IS NOT NULL) AS finished, count(bar_date) AS n_samples,
    coalesce(max(n_logged), 0) - n_samples AS repeated_rows,
    n_samples - count(label) AS missing_labels,
    n_samples - count(prediction) AS missing_predictions,
    count(*) FILTER (split_name = 'test' AND bar_date < train_end) AS misplaced_test_rows,
    finished AND n_samples > 0
        AND missing_labels + missing_predictions + misplaced_test_rows = 0 AS is_valid
FROM ids
LEFT JOIN runs USING (execution_id)
LEFT JOIN logged USING (execution_id)
LEFT JOIN predictions USING (execution_id)
GROUP BY execution_id
"""

ALIGNED_PREDICTIONS = f"""
WITH {RUN_PRICES}, {BARS},
opens AS (
    SELECT symbol, bar_date, open_price,
        lead(bar_date) OVER w AS next_date, lead(open_price) OVER w AS next_open
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
SELECT execution_id, bar_date, symbol, split_name,
    if(preset = 'auto', next_date, bar_date) AS target_date,
    if(preset = 'auto', next_open, open_price) AS market_open,
    actual_price AS label_price, predicted_price, abs(label_price - market_open) > 0.005 AS restated
FROM prices JOIN opens USING (symbol, bar_date)
"""

NAIVE_BASELINE = f"""
WITH {BARS},
pairs AS (
    SELECT symbol, bar_date, open_price AS y,
        lag(open_price) OVER (PARTITION BY symbol ORDER BY bar_date) AS p
    FROM bars QUALIFY y + p IS NOT NULL
),
split AS (
    SELECT *, if(row_number() OVER (PARTITION BY symbol ORDER BY bar_date)
        <= count(*) OVER (PARTITION BY symbol) * 4 // 5, 'train', 'test') AS split_name
    FROM pairs
),
{errors("split", "symbol, split_name", "y", "p")}
SELECT * FROM errors
"""

ERRORS_BY_HORIZON = f"""
WITH {BARS}
SELECT f.symbol, (forecast_date - run_date)::INTEGER AS horizon_days, count(*) AS n_forecasts,
    count(open_price) AS n_settled, sqrt(avg((forecasted_price - open_price) ** 2)) AS rmse,
    avg(abs(forecasted_price - open_price)) AS mae
FROM ({RUN_FORECASTS}) f
JOIN model_runs USING (execution_id)
LEFT JOIN bars ON bars.symbol = f.symbol AND bar_date = forecast_date
GROUP BY ALL
"""

FORECAST_SKILL = f"""
WITH {RUN_PRICES}, {BARS},
closes AS (FROM bars WHERE close_price IS NOT NULL),
tests AS (
    SELECT execution_id, actual_price AS y, predicted_price AS p, close_price AS b
    FROM prices
    ASOF JOIN closes ON prices.symbol = closes.symbol AND prices.bar_date > closes.bar_date
    WHERE split_name = 'test' AND isfinite(actual_price) AND isfinite(predicted_price)
)
SELECT execution_id, symbol, preset, count(y) AS n_test,
    sqrt(avg((p - y) ** 2)) AS model_rmse, sqrt(avg((b - y) ** 2)) AS baseline_rmse,
    1 - model_rmse / nullif(baseline_rmse, 0) AS skill,
    count(*) FILTER (abs(y - b) > 0.005) AS n_moves,
    count(*) FILTER (abs(y - b) > 0.005 AND if(y > b, p > b, p < b)) / nullif(n_moves, 0)
        AS hit_rate
FROM runs LEFT JOIN tests USING (execution_id)
GROUP BY execution_id, symbol, preset
"""

BEST_RUNS = f"""
WITH {RUN_PRICES},
rivals AS (
    SELECT symbol, execution_id, preset,
        sqrt(list_avg(list((predicted_price - actual_price) ** 2 ORDER BY bar_date))) AS test_rmse,
        count(*) AS n_test
    FROM prices WHERE split_name = 'test' GROUP BY symbol, execution_id, preset
    HAVING count(predicted_price - actual_price) = n_test
)
SELECT *, count(*) OVER (PARTITION BY symbol) AS n_runs FROM rivals
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY test_rmse, execution_id DESC) = 1
"""

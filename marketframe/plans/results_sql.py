"""DuckDB reference queries for the result tables after all logged runs have been loaded."""

from marketframe.plans.shared_sql import RUN_PRICES, format_each, errors

_BY_SPLIT = (
    "max({x}) FILTER (split_name = 'train') AS train_{x}, "
    "max({x}) FILTER (split_name = 'test') AS test_{x}"
)
_RECORDED_AT = "TIMESTAMPTZ '2024-08-01 00:00:00+00' AS recorded_at"


def _backdated_query(preset: str) -> str:
    return f"""
WITH {RUN_PRICES}
SELECT execution_id,
    run_date + 1 - (row_number() OVER (PARTITION BY execution_id ORDER BY bar_date DESC))::INTEGER
        AS stored_date,
    symbol, bar_date AS source_date, actual_price, predicted_price
FROM prices WHERE preset = '{preset}' AND split_name = 'train'
QUALIFY bool_and(actual_price + predicted_price IS NOT NULL) OVER (PARTITION BY execution_id)
"""


def extract_json_field(json_column: str, field: str, sql_type: str) -> str:
    """Build SQL to extract a top-level JSON field as ``sql_type``, or null on a type mismatch."""
    json_types = {
        "INTEGER": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "VARCHAR": "'VARCHAR'",
    }
    return (
        f"CASE WHEN json_type({json_column}, '$.{field}') IN ({json_types[sql_type]}) "
        f"THEN try_cast({json_column} ->> '$.{field}' AS {sql_type}) END AS {field}"
    )


FORECAST_DATA = f"""
WITH {RUN_PRICES},
batches AS (
    SELECT symbol,
        run_date - 1 + (row_number() OVER (PARTITION BY execution_id ORDER BY bar_date))::INTEGER
            AS forecast_date,
        predicted_price AS forecast, bar_date AS source_date, execution_id
    FROM prices WHERE preset = 'seq' AND split_name = 'test'
    QUALIFY forecast IS NOT NULL
)
SELECT * FROM (FROM batches UNION ALL BY NAME FROM stored_forecasts)
QUALIFY row_number() OVER (
    PARTITION BY symbol, forecast_date ORDER BY execution_id DESC NULLS LAST) = 1
"""

LOSS_DATA = """
SELECT symbol, epoch, loss, execution_id
FROM epoch_losses JOIN model_runs USING (execution_id)
WHERE preset = 'seq' AND isfinite(loss)
QUALIFY row_number() OVER (PARTITION BY symbol, epoch ORDER BY execution_id DESC) = 1
"""

LATEST_ACTUAL_VS_PREDICTED = f"""
SELECT symbol, stored_date, source_date, actual_price, predicted_price, execution_id
FROM ({_backdated_query("seq")})
QUALIFY row_number() OVER (PARTITION BY symbol, stored_date ORDER BY execution_id DESC) = 1
"""

PRICE_EVALUATION = f"""
WITH {RUN_PRICES}, {errors("prices", "execution_id, split_name", "actual_price", "predicted_price")}
SELECT execution_id, row_number() OVER (ORDER BY execution_id) AS evaluation_id, symbol,
    {format_each(_BY_SPLIT, ("rmse", "mae"))}, {_RECORDED_AT}
FROM runs LEFT JOIN errors USING (execution_id)
WHERE preset = 'seq' GROUP BY execution_id, symbol
"""

RUN_ACTUAL_VS_PREDICTED = _backdated_query("auto")

RUN_FORECASTS = f"""
WITH {RUN_PRICES},
newest AS (
    FROM prices WHERE preset = 'auto' AND split_name = 'test'
    QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY bar_date DESC) <= 21
)
SELECT execution_id,
    run_date + (row_number() OVER (PARTITION BY execution_id ORDER BY bar_date))::INTEGER
        AS forecast_date,
    symbol, bar_date AS source_date, predicted_price AS forecasted_price
FROM newest QUALIFY forecasted_price IS NOT NULL
"""

RUN_EVALUATION = f"""
WITH {RUN_PRICES}, {errors("prices", "execution_id, split_name", "label", "prediction")}
SELECT execution_id, symbol, {format_each(_BY_SPLIT, ("rmse", "mae", "rae", "rse", "r2"))}, {_RECORDED_AT}
FROM runs LEFT JOIN errors USING (execution_id)
WHERE preset = 'auto' GROUP BY execution_id, symbol
"""

RUN_SETTINGS = f"""
SELECT execution_id,
    {extract_json_field("config", "forecast_steps", "INTEGER")},
    {extract_json_field("config", "max_models", "INTEGER")},
    {extract_json_field("config", "target_column", "VARCHAR")},
    {extract_json_field("config", "tuner", "VARCHAR")},
    model_parameters,
    json_merge_patch('{{}}', json_object('forecast_steps', forecast_steps, 'max_models', max_models,
        'target_column', target_column, 'tuner', tuner))::VARCHAR AS stored_settings
FROM (SELECT *, try_cast(config_settings AS JSON) AS config FROM model_runs)
"""

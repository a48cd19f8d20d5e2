"""Shared CTEs and helpers for the DuckDB reference queries."""

VALUE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close_price",
    "volume",
)
VALUE_LIST = ", ".join(VALUE_COLUMNS)


def format_each(template: str, names: tuple[str, ...], separator: str = ", ") -> str:
    """Substitute each name for ``{x}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(x=name) for name in names)


def nullify_non_finite_sql(*columns: str) -> str:
    """Build a select list that replaces NaN and infinite values in the columns with null."""
    return format_each("CASE WHEN isfinite({x}) THEN {x} END AS {x}", columns)


BARS = f"""
bars AS (
    SELECT symbol, bar_date, {nullify_non_finite_sql(*VALUE_COLUMNS)}, fetched_at
    FROM price_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1
)"""

INTRADAY = f"""
intraday AS (
    SELECT symbol, bar_time, {nullify_non_finite_sql("open_price", "high_price", "low_price", "close_price")},
        {nullify_non_finite_sql("volume")}
    FROM intraday_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY received_at DESC) = 1
)"""

OBSERVATIONS = f"""
observations AS (
    SELECT series_id, obs_date, {nullify_non_finite_sql("obs_value")}, released_on
    FROM macro_observations
    QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY released_on DESC) = 1
)"""

RUN_PRICES = f"""
runs AS (SELECT * REPLACE ({nullify_non_finite_sql("target_mean", "target_scale")}) FROM model_runs),
predictions AS (
    SELECT DISTINCT execution_id, bar_date, split_name, {nullify_non_finite_sql("label", "prediction")}
    FROM run_predictions
),
prices AS (
    SELECT predictions.*, symbol, preset, run_date,
        label * target_scale + target_mean AS actual_price,
        prediction * target_scale + target_mean AS predicted_price
    FROM predictions JOIN runs USING (execution_id)
)"""


def errors(source: str, group_keys: str, y_true: str, y_pred: str) -> str:
    """Build an ``errors`` CTE that computes RMSE, MAE, RAE, RSE and R-squared per group."""
    return f"""
errors AS (
    SELECT {group_keys}, count(*) AS n_rows,
        sqrt(avg(({y_pred} - {y_true}) ** 2)) AS rmse,
        avg(abs({y_pred} - {y_true})) AS mae,
        CASE WHEN min({y_true}) < max({y_true}) THEN sum(abs({y_pred} - {y_true})) / sum(abs({y_true} - m)) END AS rae,
        CASE WHEN min({y_true}) < max({y_true}) THEN sum(({y_pred} - {y_true}) ** 2) / sum(({y_true} - m) ** 2) END AS rse,
        1 - rse AS r2
    FROM (
        SELECT *, avg({y_true}) OVER (PARTITION BY {group_keys}) AS m
        FROM {source} WHERE {y_true} IS NOT NULL AND {y_pred} IS NOT NULL
    )
    GROUP BY {group_keys}
)"""

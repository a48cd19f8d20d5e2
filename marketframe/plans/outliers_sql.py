"""DuckDB reference queries for the exact outlier jobs."""

from marketframe.plans.features_sql import SEQUENCE_FEATURES
from marketframe.plans.shared_sql import format_each
from marketframe.presets import MODEL_FEATURES

_OUTLIER_CASE = (
    "CASE WHEN {x} < q_{x}[1] - 1.5 * (q_{x}[2] - q_{x}[1]) "
    "OR {x} > q_{x}[2] + 1.5 * (q_{x}[2] - q_{x}[1]) THEN '{x}' END"
)


def outlier_features_query(table: str, columns: tuple[str, ...]) -> str:
    """Build a query that annotates each row with the names of columns outside the IQR bounds."""
    return f"""
SELECT {table}.*, concat_ws(',', {format_each(_OUTLIER_CASE, columns)}) AS outside_features
FROM {table} JOIN (
    SELECT symbol, {format_each("quantile_cont({x}, [0.25, 0.75]) AS q_{x}", columns)}
    FROM {table} GROUP BY symbol
) USING (symbol)"""


OUTLIER_FENCES = f"""
WITH features AS ({SEQUENCE_FEATURES}),
long AS (
    UNPIVOT (SELECT symbol, {", ".join(MODEL_FEATURES)} FROM features)
    ON COLUMNS(* EXCLUDE symbol) INTO NAME feature_name VALUE x
),
fences AS (
    SELECT symbol, feature_name, count(*) AS n_rows,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM long GROUP BY symbol, feature_name
)
SELECT fences.*, count(*) FILTER (x < lower_fence OR x > upper_fence) AS n_outside
FROM fences JOIN long USING (symbol, feature_name) GROUP BY ALL
"""

OUTLIER_ROWS = f"""
WITH features AS ({SEQUENCE_FEATURES})
SELECT symbol, bar_date, outside_features = '' AS kept, outside_features
FROM ({outlier_features_query("features", MODEL_FEATURES)})
"""

"""DuckDB reference queries for the sample jobs."""

from marketframe.plans.features_sql import (
    AUTOML_FEATURES,
    POINT_IN_TIME_FEATURES,
    SEQUENCE_FEATURES,
)
from marketframe.plans.outliers_sql import outlier_features_query
from marketframe.plans.shared_sql import format_each
from marketframe.presets import MODEL_FEATURES

_TABULAR_FEATURES = MODEL_FEATURES[1:]

_SPLIT_NAME = """
CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY bar_date)
    <= count(*) OVER (PARTITION BY symbol) * 4 // 5 THEN 'train' ELSE 'test' END AS split_name"""

_SCALE = "CASE WHEN min({x}) = max({x}) THEN 1 ELSE stddev_pop({x}) END"


def _filter_and_split_ctes(features_query: str, columns: tuple[str, ...]) -> str:
    return f"""
features AS ({features_query}),
split AS (
    SELECT *, {_SPLIT_NAME}
    FROM ({outlier_features_query("features", columns)}) WHERE outside_features = ''
)"""


_SEQUENCE_SPLIT = _filter_and_split_ctes(SEQUENCE_FEATURES, MODEL_FEATURES)
_AUTOML_SPLIT = _filter_and_split_ctes(AUTOML_FEATURES, (*_TABULAR_FEATURES, "target"))
_LEAK_FREE_SPLIT = f"""
features AS (SELECT *, {_SPLIT_NAME} FROM ({POINT_IN_TIME_FEATURES})),
train AS (FROM features WHERE split_name = 'train'),
split AS (
    FROM ({outlier_features_query("train", MODEL_FEATURES[:-2])}) WHERE outside_features = ''
    UNION ALL BY NAME
    FROM features WHERE split_name = 'test'
)"""


def _scaling_ctes(columns: tuple[str, ...]) -> str:
    return f"""
scalers AS (
    SELECT symbol, {format_each("avg({x}) AS mean_{x}, " + _SCALE + " AS scale_{x}", columns)}
    FROM split WHERE split_name = 'train' GROUP BY symbol
),
scaled AS (
    SELECT symbol, bar_date, split_name, {format_each("({x} - mean_{x}) / scale_{x} AS {x}", columns)},
        split.open_price AS restored_open
    FROM split JOIN scalers USING (symbol)
)"""


def _samples_query(split_ctes: str, features: tuple[str, ...], label: str) -> str:
    return f"""
WITH {split_ctes}, {_scaling_ctes(tuple(dict.fromkeys([*features, label])))}
SELECT symbol, bar_date, split_name,
    list([{", ".join(features)}]) OVER (
        PARTITION BY symbol, split_name ORDER BY bar_date
        ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) AS lookback,
    {label} AS label
FROM scaled QUALIFY len(lookback) = 21
"""


SCALER_STATISTICS = f"""
WITH {_SEQUENCE_SPLIT}
SELECT symbol, feature_name, count(*) AS train_rows, max(bar_date) AS train_end,
    avg(x) AS mean_value, {_SCALE.format(x="x")} AS scale_value
FROM (
    UNPIVOT (FROM split WHERE split_name = 'train')
    ON {", ".join(MODEL_FEATURES)} INTO NAME feature_name VALUE x
)
GROUP BY symbol, feature_name
"""

STANDARDIZED_FEATURES = (
    f"WITH {_SEQUENCE_SPLIT}, {_scaling_ctes(MODEL_FEATURES)} SELECT * FROM scaled"
)

SEQUENCE_SAMPLES = _samples_query(_SEQUENCE_SPLIT, MODEL_FEATURES, "open_price")
LEAK_FREE_SAMPLES = _samples_query(_LEAK_FREE_SPLIT, MODEL_FEATURES, "open_price")
AUTOML_SAMPLES = f"""
SELECT symbol, bar_date, split_name, flatten(lookback) AS lag_values, label
FROM ({_samples_query(_AUTOML_SPLIT, _TABULAR_FEATURES, "target")})
"""


def _attrition_query(preset: str, split_ctes: str, bar_predicate: str) -> str:
    return f"""
WITH {split_ctes},
days AS (
    SELECT DISTINCT symbol, bar_date, bar_date = max(bar_date) OVER (PARTITION BY symbol) AS is_last
    FROM price_bars
)
SELECT symbol, '{preset}' AS preset, count(*) AS n_bars,
    count(*) FILTER (isodow(bar_date) <= 5 AND {bar_predicate}) AS weekday_bars,
    count(features.close_price) AS complete_rows, count(split_name) AS kept_rows,
    count(*) FILTER (split_name = 'train') AS train_rows,
    count(*) FILTER (split_name = 'test') AS test_rows,
    greatest(train_rows - 21, 0) AS train_samples, greatest(test_rows - 21, 0) AS test_samples
FROM days LEFT JOIN features USING (symbol, bar_date) LEFT JOIN split USING (symbol, bar_date)
GROUP BY symbol
"""


SAMPLE_ATTRITION = f"""
({_attrition_query("seq", _SEQUENCE_SPLIT, "true")})
UNION ALL
({_attrition_query("auto", _AUTOML_SPLIT, "NOT is_last")})
"""

EXPANDING_FOLDS = """
WITH numbered AS (
    SELECT symbol, bar_date, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS i,
        count(*) OVER (PARTITION BY symbol) AS n
    FROM (SELECT DISTINCT symbol, bar_date FROM price_bars)
)
SELECT symbol, fold::INTEGER AS fold, bar_date,
    CASE WHEN i < n - (10 - fold) * m THEN 'train' ELSE 'validate' END AS fold_role
FROM (SELECT *, n // 11 AS m, unnest(range(10)) AS fold FROM numbered)
WHERE m > 0 AND i < n - (9 - fold) * m
"""

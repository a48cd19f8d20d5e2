"""Outlier detection using interquartile range (IQR) bounds per symbol and column.

Exact quartiles hold a symbol's values in memory, which for daily data is at most one row per day.
Longer series use approximate quartiles from mergeable sketches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from marketframe.operators.skew import salted_join
from marketframe.workspace import stage

# Distance from each quartile to its bound, as a multiple of the IQR.
IQR_MULTIPLIER = 1.5

# Maximum rank error of approximate quartiles, as a fraction of a series' rows.
RANK_ERROR = 0.0005

# Holds one struct of quartiles and bounds per column, in column order.
BOUNDS = "_fences"


def iqr_bounds(
    rows: DataFrame, columns: Sequence[str], width: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute exact quartiles, IQR bounds and outlier counts per symbol and ``feature_name``."""
    values_df = (
        rows.repartition("symbol").groupBy("symbol").agg(_sorted_values(columns))
    )
    feature_entries = explode(map_from_arrays(lit(list(columns)), "_values"))
    per_feature_df = values_df.select(
        "symbol", feature_entries.alias("feature_name", "values")
    )
    bounds_df = per_feature_df.withColumn(BOUNDS, _exact_bounds(col("values"), width))
    lower = col(f"{BOUNDS}.lower_fence")
    upper = col(f"{BOUNDS}.upper_fence")
    outliers = F.filter("values", lambda value: (value < lower) | (value > upper))
    return bounds_df.select(
        "symbol",
        "feature_name",
        size("values").cast("long").alias("n_rows"),
        f"{BOUNDS}.*",
        size(outliers).cast("long").alias("n_outside"),
    )


def explain_outliers(
    rows: DataFrame, columns: Sequence[str], width: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``outside_features``, the comma-separated out-of-bounds columns, and a ``kept`` flag."""
    outlier_names = [
        when(expr(condition), name)
        for name, condition in zip(columns, _outlier_conditions(columns))
    ]
    outlier_features = concat_ws(",", *outlier_names).alias("outside_features")
    flagged_df = _with_bounds(rows, columns, width).select(
        *rows.columns, outlier_features
    )
    return flagged_df.withColumn("kept", col("outside_features") == "")


def iqr_filter(
    rows: DataFrame,
    columns: Sequence[str],
    width: float = IQR_MULTIPLIER,
    among: Column | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Drop rows where any column is strictly outside its IQR bounds. Nulls are never outliers.

    With ``among``, only rows matching that condition contribute to the bounds or can be dropped.
    If the input is ``bucketed`` by symbol, the bounds are staged and the rows are not shuffled.
    """
    if not columns:
        return rows
    should_drop = (
        _is_outlier(columns) if among is None else among & _is_outlier(columns)
    )
    join_bounds = _with_staged_bounds if bucketed else _with_bounds
    return (
        join_bounds(rows, columns, width, among)
        .filter(~should_drop)
        .select(*rows.columns)
    )


def approx_iqr_bounds(
    rows: DataFrame, columns: Sequence[str], width: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute approximate quartiles and bounds per symbol and ``column_name``, unless all null."""
    column_stats = arrays_zip(
        lit(list(columns)).alias("column_name"), "n_values", BOUNDS
    )
    bounds_df = _approx_bounds(rows, columns, width).select(
        "symbol", inline(column_stats)
    )
    bounds_df = bounds_df.select("symbol", "column_name", "n_values", f"{BOUNDS}.*")
    return bounds_df.filter(col("n_values") > 0)


def flag_approx_outliers(
    rows: DataFrame,
    columns: Sequence[str],
    width: float = IQR_MULTIPLIER,
    salt_column: str = "bar_time",
) -> DataFrame:
    """Add ``is_outlier`` using approximate IQR bounds, for series of any length."""
    # Sketches depend on merge order. Staging ensures that retried tasks read the same bounds.
    bounds_df = _approx_bounds(rows, columns, width)
    bounds_df = stage(bounds_df.selectExpr("symbol", "_rows", *_bound_columns(columns)))
    joined_df = salted_join(rows, bounds_df, "symbol", "_rows", spread_by=salt_column)
    return joined_df.select(*rows.columns, _is_outlier(columns).alias("is_outlier"))


def _sorted_values(columns: Sequence[str], among: Column | None = None) -> Column:
    """Collect and sort each column's values, which is several times faster than `percentile`."""
    inputs = columns if among is None else [when(among, col(name)) for name in columns]
    return array(*[sort_array(collect_list(column)) for column in inputs]).alias(
        "_values"
    )


def _with_bounds(
    rows: DataFrame, columns: Sequence[str], width: float, among: Column | None = None
) -> DataFrame:
    partitioned_df = rows.repartition("symbol")
    # This always-true predicate prevents column pruning. Both sides of the join then have the same
    # input, so Spark reuses the exchange instead of computing and shuffling the rows twice.
    pruning_guard = (
        F.max(F.hash(*rows.drop(*columns).columns)).isNotNull().alias("_reads_all")
    )
    values_df = partitioned_df.groupBy("symbol").agg(
        _sorted_values(columns, among), pruning_guard
    )
    return partitioned_df.join(
        _build_bounds_table(values_df.filter("_reads_all"), columns, width), "symbol"
    )


def _with_staged_bounds(
    rows: DataFrame, columns: Sequence[str], width: float, among: Column | None
) -> DataFrame:
    values_df = rows.groupBy("symbol").agg(_sorted_values(columns, among))
    return rows.join(
        stage(_build_bounds_table(values_df, columns, width)).hint("shuffle_hash"),
        "symbol",
    )


def _build_bounds_table(
    values_df: DataFrame, columns: Sequence[str], width: float
) -> DataFrame:
    bounds = transform(
        "_values", lambda sorted_values: _exact_bounds(sorted_values, width)
    )
    return values_df.withColumn(BOUNDS, bounds).selectExpr(
        "symbol", *_bound_columns(columns)
    )


def _exact_bounds(sorted_values: Column, width: float) -> Column:
    def quantile(probability: float) -> Column:
        position = probability * (size(sorted_values) - 1)
        low_index = floor(position).cast("int")
        high_index = ceil(position).cast("int")
        low = get(sorted_values, low_index)
        high = get(sorted_values, high_index)
        return low + (position - low_index) * (high - low)

    return _fences(quantile(0.25), quantile(0.75), width)


def _approx_bounds(rows: DataFrame, columns: Sequence[str], width: float) -> DataFrame:
    probabilities = lit([0.25, 0.75])
    accuracy = int(1 / RANK_ERROR)
    quartiles_df = rows.groupBy("symbol").agg(
        count("*").alias("_rows"),
        array(*[count(name) for name in columns]).alias("n_values"),
        array(
            *[percentile_approx(name, probabilities, accuracy) for name in columns]
        ).alias(BOUNDS),
    )
    return quartiles_df.withColumn(
        BOUNDS, transform(BOUNDS, lambda q: _fences(q[0], q[1], width))
    )


def _fences(q1: Column, q3: Column, width: float) -> Column:
    margin = width * (q3 - q1)
    return struct(
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - margin).alias("lower_fence"),
        (q3 + margin).alias("upper_fence"),
    )


def _bound_columns(columns: Sequence[str]) -> list[str]:
    """Flatten the bounds to keep the generated predicate code small enough for the JVM to compile."""
    return [
        f"{BOUNDS}[{index}].{side}_fence AS _{side}_{index}"
        for index in range(len(columns))
        for side in ("lower", "upper")
    ]


def _outlier_conditions(columns: Sequence[str]) -> list[str]:
    return [
        f"`{name}` < _lower_{i} OR `{name}` > _upper_{i}"
        for i, name in enumerate(columns)
    ]


def _is_outlier(columns: Sequence[str]) -> Column:
    return expr(f"({' OR '.join(_outlier_conditions(columns))}) IS TRUE")

"""Per-symbol scaling. A fitted scaler is a table with one row per symbol, applied with a join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, posexplode, try_divide

from marketframe.functions.numeric import unscale


def fit_scaler(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``train_rows``, ``train_end`` and the ``means`` and ``scales`` structs per symbol.

    The scale is the population standard deviation. A constant column gets a scale of 1 and its
    exact value as the mean, so it scales to exactly 0.
    """

    def pivot_to_struct(statistic: str) -> Column:
        fields = (
            f"max(if(pos = {i}, {statistic}, null)) `{name}`"
            for i, name in enumerate(columns)
        )
        return expr(f"struct({', '.join(fields)})")

    # Unpivot first, as one aggregate over all columns would be too wide for Spark's codegen.
    unpivoted_df = train_df.select(
        "symbol", "bar_date", posexplode(array(*columns)).alias("pos", "x")
    )
    stats_df = unpivoted_df.groupBy("symbol", "pos").agg(
        count("*").alias("train_rows"),
        F.max("bar_date").alias("train_end"),
        # Merging partial aggregates introduces rounding error even when all values are equal.
        expr("if(min(x) = max(x), min(x), avg(x))").alias("mean"),
        expr("if(min(x) = max(x) OR stddev_pop(x) = 0, 1D, stddev_pop(x))").alias(
            "scale"
        ),
    )
    return stats_df.groupBy("symbol").agg(
        F.max("train_rows").alias("train_rows"),
        F.max("train_end").alias("train_end"),
        pivot_to_struct("mean").alias("means"),
        pivot_to_struct("scale").alias("scales"),
    )


def scaler_statistics(scalers: DataFrame) -> DataFrame:
    """Unpivot fitted scalers to one row per symbol and ``feature_name``."""
    feature_names = scalers.schema["means"].dataType.names
    stack_args = ", ".join(
        f"'{name}', means.`{name}`, scales.`{name}`" for name in feature_names
    )
    stack_expr = f"stack({len(feature_names)}, {stack_args}) AS (feature_name, mean_value, scale_value)"
    return scalers.selectExpr("*", stack_expr).select(
        "symbol", "feature_name", "train_rows", "train_end", "mean_value", "scale_value"
    )


def standardize(df: DataFrame, scalers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with ``(x - mean) / scale``. Symbols without a scaler are dropped."""
    scaled_columns = {
        name: expr(f"(`{name}` - means.`{name}`) / scales.`{name}`") for name in columns
    }
    return (
        _with_scalers(df, scalers).withColumns(scaled_columns).drop("means", "scales")
    )


def unstandardize(
    df: DataFrame, scalers: DataFrame, feature: str, columns: Mapping[str, str]
) -> DataFrame:
    """Add columns in the units of ``feature``; ``columns`` maps new names to scaled columns."""
    mean = col("means")[feature]
    scale = col("scales")[feature]
    unscaled_columns = {
        name: unscale(scaled, mean, scale) for name, scaled in columns.items()
    }
    return (
        _with_scalers(df, scalers).withColumns(unscaled_columns).drop("means", "scales")
    )


def minmax_scale(
    bars: DataFrame, column: str = "close_price", name: str = "scaled_close"
) -> DataFrame:
    """Add the column min-max scaled to [0, 1] over each symbol's daily bars; null if constant."""
    symbol_window = Window.partitionBy("symbol")
    min_value = F.min(column).over(symbol_window)
    max_value = F.max(column).over(symbol_window)
    return bars.withColumn(
        name, try_divide(col(column) - min_value, max_value - min_value)
    )


def _with_scalers(df: DataFrame, scalers: DataFrame) -> DataFrame:
    return df.join(scalers.select("symbol", "means", "scales"), "symbol")

"""Train/test splits and cross-validation folds within each symbol's daily rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    ntile,
    row_number,
    sequence,
    when,
    xxhash64,
)

from marketframe.functions.numeric import integer_divide
from marketframe.operators.series import DAILY, SinglePartitionSeries, unbounded_window

TRAIN, TEST = "train", "test"
SHUFFLE_SEED = 42


def in_split(name: str) -> Column:
    """Return a predicate that matches rows in the named split."""
    return col("split_name") == name


def position(series: SinglePartitionSeries = DAILY) -> Column:
    """Return the row's zero-based index within its series."""
    return row_number().over(series.window()) - 1


def length(series: SinglePartitionSeries = DAILY) -> Column:
    """Return the number of rows in the row's series."""
    return F.count("*").over(unbounded_window(series.window()))


def chronological_split(df: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Add ``split_name``: 'train' for the earliest fraction of rows (rounded down), else 'test'."""
    is_train = position() < floor(train_fraction * length())
    return df.withColumn("split_name", when(is_train, TRAIN).otherwise(TEST))


def tail_rows(
    df: DataFrame, count: int, series: SinglePartitionSeries = DAILY
) -> DataFrame:
    """Return the last ``count`` rows of each series, or all rows if it has fewer."""
    descending_window = Window.partitionBy(*series.keys).orderBy(
        *map(desc, series.order)
    )
    ranked_df = df.withColumn("_age", row_number().over(descending_window))
    return ranked_df.filter(col("_age") <= count).drop("_age")


def expanding_fold(folds: int, series: SinglePartitionSeries = DAILY) -> Column:
    """Return the row's expanding-window validation fold, or -1 for training-only rows.

    The last ``folds`` blocks of ``n // (folds + 1)`` rows are the validation sets, and each fold
    trains on all rows with a lower fold number. The result is null if the series is too short.
    """
    _validate_fold_count(folds)
    fold_size = integer_divide(length(series), folds + 1)
    fold = folds - 1 - integer_divide(length(series) - 1 - position(series), fold_size)
    return when(fold < 0, -1).otherwise(fold).cast("int")


def shuffled_fold(
    folds: int, seed: int = SHUFFLE_SEED, series: SinglePartitionSeries = DAILY
) -> Column:
    """Return the row's fold in an even, shuffled split of its series, deterministic per seed."""
    _validate_fold_count(folds)
    sort_key = xxhash64(lit(seed).cast("long"), *series.keys, *series.order)
    return (
        ntile(folds).over(
            Window.partitionBy(*series.keys).orderBy(sort_key, *series.order)
        )
        - 1
    )


def time_series_folds(df: DataFrame, folds: int = 10) -> DataFrame:
    """Explode each row into one per expanding ``fold`` that uses it, with its ``fold_role``."""
    validation_fold = col("_validated_in")
    assigned_df = df.withColumn("_validated_in", expanding_fold(folds)).filter(
        validation_fold.isNotNull()
    )
    fold_ids = sequence(greatest(validation_fold, lit(0)), lit(folds - 1))
    role = when(col("fold") == validation_fold, "validate").otherwise(TRAIN)
    return (
        assigned_df.withColumn("fold", explode(fold_ids))
        .withColumn("fold_role", role)
        .drop(validation_fold)
    )


def shuffled_folds(
    df: DataFrame, folds: int = 2, seed: int = SHUFFLE_SEED
) -> DataFrame:
    """Add each row's :func:`shuffled_fold` as ``fold``. Remainder rows go to the first folds."""
    return df.withColumn("fold", shuffled_fold(folds, seed))


def _validate_fold_count(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")

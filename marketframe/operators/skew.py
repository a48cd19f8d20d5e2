"""Salted join for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)

# Maximum number of keys to salt, largest first. Any key beyond these has under 0.1% of all rows.
MAX_HOT_KEYS = 1000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    count_column: str,
    spread_by: Column | str,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the hot keys.

    ``count_column`` in ``lookup_df`` holds each key's row count in ``df``, and ``spread_by``
    should vary within a key. ``lookup_df`` is read twice, so pass a staged DataFrame.
    Only the salt counts of the ``MAX_HOT_KEYS`` largest keys are broadcast.
    """
    required_salts = ceil(col(count_column) / rows_per_task).cast("int").alias("_salts")
    hot_keys_df = lookup_df.select(join_key, required_salts).filter(col("_salts") > 1)
    hot_keys_df = broadcast(
        hot_keys_df.orderBy(desc("_salts"), join_key).limit(MAX_HOT_KEYS)
    )
    salt_count = coalesce("_salts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(hot_keys_df, join_key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, pmod(F.hash(spread_by), salt_count))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), salt_count - 1)))
    return salted_df.join(replicated_df, [join_key, "_salt"]).drop("_salt")

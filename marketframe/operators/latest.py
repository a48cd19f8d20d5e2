"""Deduplicate repeated, revised and late-arriving records to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_rows(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest version for each key, preserving its nulls.

    Rows with the same key and version must be exact duplicates. This uses an aggregate rather than
    a ranking window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key_columns]
    grouped = df.groupBy(*key_columns)
    if len(version_columns) == 1:
        # Without a struct, Spark can use its fast hash aggregate on fixed-width columns.
        latest_df = grouped.agg(
            *[max_by(name, version_columns[0]).alias(name) for name in value_columns]
        )
    else:
        latest_row = max_by(struct(*value_columns), struct(*version_columns))
        latest_df = grouped.agg(latest_row.alias("_row")).select(*key_columns, "_row.*")
    return latest_df.select(*df.columns)

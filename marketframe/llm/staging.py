"""Temporary staging tables for multi-step operators, stored in the shared folder.

Once a step's output is written, its shuffle files are no longer needed: recovery from executor loss
restarts from the table. Deleting them limits a job's peak disk usage to that of its largest step.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from marketframe import workspace
from marketframe.sources import files

STAGING_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

SaveFn = Callable[[DataFrame], DataFrame]


def stage(df: DataFrame) -> DataFrame:
    """Write a staging table for an operator's lazily evaluated result, and read it back."""
    with _use_staging_conf(df.sparkSession):
        return workspace.stage(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like :func:`stage`, but preserve the partitioning and the row order within partitions."""
    with _use_staging_conf(df.sparkSession):
        # A DataFrame reads the shuffle cleanup setting on creation, so create a new one.
        return workspace.checkpoint(df.select("*"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function like :func:`stage` whose tables are deleted when the context exits."""
    folder = workspace.new_folder(spark, "scratch")
    table_ids = count()

    def save(df: DataFrame) -> DataFrame:
        with _use_staging_conf(spark):
            return workspace.write_table(df, f"{folder}/{next(table_ids)}")

    try:
        yield save
    finally:
        fs, path = files.resolve(spark, folder)
        fs.delete(path, True)


@contextmanager
def _use_staging_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in STAGING_SPARK_CONF}
    try:
        for key, value in STAGING_SPARK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)

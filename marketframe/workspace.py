"""Working directories and staging tables under the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit, octet_length, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
DICTIONARY = "parquet.enable.dictionary"
CONCURRENT_JOBS = 6

# Target source file bytes per bucket of a staged table, once there is one bucket per core.
BUCKET_SOURCE_BYTES = 2**22

# Maximum in-memory size of a lookup table that is broadcast.
BROADCAST_BYTES = 2**26

# Spark ships this format, but registers its short name only with the spark-avro package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
AVRO_BLOCK_BYTES = 2**19

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, where Spark's own checkpoints then go too.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="marketframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_table(
    frame: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``folder`` must not already exist."""
    _parquet_writer(frame).parquet(folder, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def write_avro_table(frame: DataFrame, folder: str) -> DataFrame:
    """Like :func:`write_table`, but write Avro, which suits values repeated across adjacent rows.

    Parquet compresses each column separately, so it cannot exploit repetition across columns.
    """
    writer = frame.write.option("avro.mapred.sync.interval", AVRO_BLOCK_BYTES)
    writer.save(folder, AVRO, compression="zstandard")
    return frame.sparkSession.read.load(folder, AVRO, frame.schema)


def stage(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared directory and read it back.

    This truncates the lineage, so the rows are not recomputed downstream and survive executor loss.
    """
    return write_table(frame, _stage_folder(frame.sparkSession))


def stage_bucketed(frame: DataFrame, key: str) -> DataFrame:
    """Like :func:`stage`, but bucket by ``key`` to avoid shuffles in windows, groupings and joins.

    The input should already be partitioned by ``key``, or every task writes to every bucket.
    Spark tracks bucketing only in its catalog, so the table is registered, read and then dropped.
    """
    spark = frame.sparkSession
    table_name = f"stage_{uuid.uuid4().hex}"
    fs, path = files.resolve(spark, _stage_folder(spark))
    folder = fs.makeQualified(path).toString()
    writer = _parquet_writer(frame).bucketBy(_bucket_count(frame), key)
    try:
        writer.saveAsTable(table_name, "parquet", path=folder, compression="zstd")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def stage_lookup(frame: DataFrame) -> DataFrame:
    """Stage a lookup table, hinting a broadcast join if it fits and a sort-merge join otherwise.

    Columns may contain arrays of numbers or dates. These compress too well for Spark to estimate
    their in-memory size from the files, so the size is computed from the data.
    """
    staged = stage(frame)
    size_exprs = [lit(32 + 8 * len(frame.columns))]
    for name, dtype in frame.dtypes:
        if dtype == "string":
            size_exprs.append(zeroifnull(octet_length(name)))
        elif dtype.startswith("array"):
            size_exprs.append(8 * zeroifnull(array_size(name)))
    total_bytes = staged.agg(F.sum(sum(size_exprs))).first()[0] or 0
    return staged.hint("broadcast" if total_bytes <= BROADCAST_BYTES else "merge")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Like :func:`stage`, but preserve partitioning and row order within partitions."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that :func:`stage` created inside the block."""
    staging_folders: list[str] = []
    token = _temporary_folders.set(staging_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in staging_folders:
            fs, path = files.resolve(spark, folder)
            fs.delete(path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    # Serialised blocks are compressed, which offsets most of the overhead of overlapping windows.
    frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = CONCURRENT_JOBS,
) -> list[T]:
    """Run independent sequences of short Spark jobs concurrently to keep the executors busy."""
    with ThreadPoolExecutor(min(at_once, CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of scores) via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)


def _parquet_writer(frame: DataFrame) -> DataFrameWriter:
    # Computed doubles rarely repeat, so enable dictionary encoding only for string columns.
    string_options = {
        f"{DICTIONARY}#{name}": True
        for name, dtype in frame.dtypes
        if dtype == "string"
    }
    return frame.write.option(DICTIONARY, False).options(**string_options)


def _stage_folder(spark: SparkSession) -> str:
    folder = new_folder(spark, "stage")
    if (staging_folders := _temporary_folders.get()) is not None:
        staging_folders.append(folder)
    return folder


def _bucket_count(frame: DataFrame) -> int:
    """Choose a divisor of the shuffle partition count, so each partition maps to one bucket."""
    spark = frame.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_buckets = 0
    for path in frame.inputFiles():
        target_buckets += (
            files.get_file_status(spark, unquote(path)).getLen() / BUCKET_SOURCE_BYTES
        )
        if target_buckets >= num_partitions:
            break
    min_buckets = min(
        num_partitions, max(spark.sparkContext.defaultParallelism, int(target_buckets))
    )
    return next(
        n for n in range(min_buckets, num_partitions + 1) if num_partitions % n == 0
    )

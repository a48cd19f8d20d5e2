"""Keyed result tables on plain Parquet, with atomic multi-table commits.

Spark cannot merge into a Parquet directory or safely overwrite one that it is reading, so updates
are copy-on-write: they write new data files, then a small numbered commit file that lists every
table's current files. A job that fails partway commits nothing. Files are never modified or
deleted, so previously read DataFrames stay valid.

Threads that share a ``Store`` are serialised by a lock. Any other concurrent writer fails with a
conflict on its commit number.
"""

import copy
import threading
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit
from pyspark.sql.types import StructType

from marketframe.operators.latest import get_latest_rows
from marketframe.sources import files
from marketframe.sources.landed import SchemaMismatchError, validate_schema
from marketframe.workspace import new_folder, stage, temporary_stages

# Clustering for history tables, where most updates affect recent dates.
BY_QUARTER = ("trunc(bar_date, 'quarter')",)

ROWS_PER_FILE = 2_000_000

# In a grouped table, each task has rows from every cluster, so separating them needs smaller files.
ROWS_PER_GROUPED_FILE = 2**17

# Once more than MAX_SMALL_WRITES writes have left small files, the next rewrite compacts them.
SMALL_FILE_BYTES, MAX_SMALL_WRITES = 8 * 2**20, 64


class DuplicateKeyError(ValueError):
    """Raised when appended rows contain a key that already exists in the table."""


@dataclass(frozen=True)
class Table:
    """Definition of a stored table, including its DDL ``schema`` and non-null primary key."""

    name: str
    schema: str
    key: tuple[str, ...]
    # An upsert keeps the row with the higher version, or the incoming row on a tie.
    version: tuple[str, ...] = ()
    file_format: str = "parquet"
    # Files are clustered by these SQL expressions, then by the key. Updates rewrite whole files, so
    # rows updated together should be co-located. The values must be determined by the key.
    cluster: tuple[str, ...] = ()
    # For input that is already grouped, e.g. by symbol: sort within partitions to avoid a shuffle.
    grouped: bool = False

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns in schema order. Raise if any is missing or mistyped."""
        expected_schema = StructType.fromDDL(self.schema)
        validate_schema(rows.schema, expected_schema, self.name)
        return rows.select(*expected_schema.names)

    def with_layout(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add any missing clustering columns and return the rows with the sort column names."""
        validate_schema(rows.schema, StructType.fromDDL(self.schema), self.name)
        # Project the expressions so they are evaluated once per row, not in every comparison.
        cluster_cols = {
            f"_cluster_{i}": F.expr(expr) for i, expr in enumerate(self.cluster)
        }
        missing_cols = {
            name: col for name, col in cluster_cols.items() if name not in rows.columns
        }
        return rows.withColumns(missing_cols), [*cluster_cols, *self.key]


class Store:
    """Transactional table store under ``root``, by default a new directory in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or new_folder(spark, "store")).rstrip("/")
        commits = files.list_files(spark, f"{self.root}/commits")
        self._commit = (
            max((int(name.removesuffix(".json")) for name in commits), default=1) - 1
        )
        self._committed: dict = {"schemas": {}, "files": {}, "notes": {}}
        self._draft: dict | None = None
        self._turn = threading.RLock()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically. Reads inside it see uncommitted changes."""
        with self._turn:
            if self._draft is not None:
                yield
                return
            self._draft = copy.deepcopy(self._state())
            try:
                yield
                if self._draft != self._committed:
                    files.create_json(
                        self.spark, self._commit_path(self._commit + 1), self._draft
                    )
            finally:
                self._draft = None

    def create(self, *tables: Table) -> None:
        """Create the tables if they do not exist. An existing table must have the same schema."""
        with self.transaction():
            for table in tables:
                if (
                    self._draft["schemas"].setdefault(table.name, table.schema)
                    != table.schema
                ):
                    raise SchemaMismatchError(
                        f"{table.name} is stored with another schema"
                    )
                self._draft["files"].setdefault(table.name, {})

    def create_from(self, table: Table, rows: DataFrame) -> None:
        """Create a table populated with ``rows``. Do nothing if it already exists."""
        with self.transaction():
            if table.name not in self._draft["schemas"]:
                self.create(table)
                self._write(table, rows)

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot of the table."""
        if (paths := self._state()["files"].get(table.name)) is None:
            raise LookupError(f"The store has no table {table.name}")
        return self._load(table, paths)

    def matching(self, table: Table, scope: DataFrame) -> DataFrame:
        """Semi-join the table with ``scope``, using all columns of ``scope`` as join keys."""
        return _semi_join_scope(self.read(table), scope)

    def append(
        self, table: Table, rows: DataFrame, unique: Sequence[str] | None = None
    ) -> None:
        """Append rows. Raise if a stored row matches one on ``unique``, by default the key."""
        key_cols = list(unique or table.key)
        with self.transaction(), temporary_stages(self.spark):
            self.create(table)
            rows = table.conform(rows)
            if self._draft["files"][table.name]:
                rows = stage(rows)
                if (
                    duplicate := self.matching(table, rows.select(*key_cols))
                    .select(*key_cols)
                    .first()
                ):
                    raise DuplicateKeyError(
                        f"{table.name} already holds {duplicate.asDict()}"
                    )
            self._write(table, rows)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert or update rows by key, keeping any stored row that has a higher version."""
        order_cols = [*table.version, "_incoming"]
        rows = table.conform(rows).withColumn("_incoming", lit(True))
        if table.version:
            # Deduplicate first to reduce skew from hot keys before merging with the stored rows.
            rows = get_latest_rows(rows, table.key, order_cols)
        with self._rewriting(table, rows, table.key) as (paths, rows):
            if paths:
                existing_rows = self._load(table, paths).withColumn(
                    "_incoming", lit(False)
                )
                rows = existing_rows.unionByName(rows)
            rows, sort_cols = table.with_layout(rows)
            if paths or not table.grouped:
                # One shuffle both clusters the files and co-locates equal keys for deduplication.
                rows = rows.repartitionByRange(*sort_cols)
            if paths or not table.version:
                rows = get_latest_rows(rows, sort_cols, order_cols)
            self._write(table, rows)

    def replace(
        self,
        table: Table,
        scope: DataFrame,
        rows: DataFrame | None = None,
        where: Column | None = None,
    ) -> None:
        """Delete the rows that match a row of ``scope`` on its columns, then insert ``rows``.

        If ``where`` is given, rows are matched as in :func:`filter_by_scope`. ``scope`` is then
        used unchanged, including its join hints, and evaluated twice, so it should be staged.
        """
        scope = scope.distinct() if where is None else scope
        with self._rewriting(table, scope, scope.columns, where) as (
            paths,
            delete_scope,
        ):
            # Write separately: a union with the retained rows gives the new rows too few tasks.
            if paths:
                self._write(
                    table,
                    filter_by_scope(
                        self._load(table, paths), delete_scope, where, "anti"
                    ),
                )
            if rows is not None:
                self._write(table, rows)

    def note(self, name: str, default=None):
        """Return a small JSON metadata value that is committed along with the tables."""
        return self._state()["notes"].get(name, default)

    def set_note(self, name: str, value) -> None:
        """Set a metadata value that can be read with :meth:`note`."""
        with self.transaction():
            self._draft["notes"][name] = value

    def current_files(self) -> list[str]:
        """List the active data files. A retention job may delete the others under ``tables/``."""
        table_files = self._state()["files"].values()
        return [f"{self.root}/{path}" for paths in table_files for path in paths]

    @contextmanager
    def _rewriting(
        self,
        table: Table,
        changes: DataFrame,
        join_keys: Sequence[str],
        where: Column | None = None,
    ) -> Iterator[tuple[list[str], DataFrame]]:
        """Yield the files to rewrite and the changes, then drop those files from the manifest."""
        with self.transaction(), temporary_stages(self.spark):
            self.create(table)
            file_sizes = self._draft["files"][table.name]
            rewrite_paths = []
            if file_sizes:
                rows_with_file = self.read(table).withColumn(
                    "_file", F.col("_metadata.file_name")
                )
                if where is None:
                    # Staging grouped rows would lose the partitioning that avoids a shuffle.
                    changes = changes if table.grouped else stage(changes)
                    matches = _semi_join_scope(
                        rows_with_file, changes.select(*join_keys)
                    )
                else:
                    matches = filter_by_scope(rows_with_file, changes, where)
                rewrite_paths = self._files_to_rewrite(table, matches)
            yield rewrite_paths, changes
            for path in rewrite_paths:
                del file_sizes[path]

    def _files_to_rewrite(self, table: Table, matches: DataFrame) -> list[str]:
        file_sizes = self._state()["files"][table.name]
        file_names = {name for (name,) in matches.select("_file").distinct().collect()}
        matched_files = {
            path for path in file_sizes if path.rpartition("/")[2] in file_names
        }
        small_files = {
            path for path, size in file_sizes.items() if size < SMALL_FILE_BYTES
        }
        small_writes = {path.rpartition("/")[0] for path in small_files}
        return sorted(
            matched_files | small_files
            if len(small_writes) > MAX_SMALL_WRITES
            else matched_files
        )

    def _write(self, table: Table, rows: DataFrame) -> None:
        folder = f"tables/{table.name}/{uuid.uuid4().hex}"
        rows, sort_cols = table.with_layout(rows)
        sort = rows.sortWithinPartitions if table.grouped else rows.orderBy
        max_records = (
            ROWS_PER_GROUPED_FILE if table.grouped and table.cluster else ROWS_PER_FILE
        )
        writer = table.conform(sort(*sort_cols)).write.option(
            "maxRecordsPerFile", max_records
        )
        writer = writer.option("parquet.compression", "zstd")
        writer.save(f"{self.root}/{folder}", table.file_format)
        new_files = files.list_files(self.spark, f"{self.root}/{folder}")
        self._draft["files"][table.name] |= {
            f"{folder}/{name}": size for name, size in new_files.items()
        }

    def _load(self, table: Table, paths: Collection[str]) -> DataFrame:
        if not paths:
            null_struct = lit(None).cast(StructType.fromDDL(table.schema)).alias("row")
            return self.spark.range(0).limit(0).select(null_struct).select("row.*")
        reader = self.spark.read.schema(table.schema).format(table.file_format)
        return reader.load([f"{self.root}/{path}" for path in paths])

    def _state(self) -> dict:
        with self._turn:
            if self._draft is not None:
                return self._draft
            latest_commit = self._commit
            while files.exists(self.spark, self._commit_path(latest_commit + 1)):
                latest_commit += 1
            if latest_commit != self._commit:
                self._committed = files.read_json(
                    self.spark, self._commit_path(latest_commit)
                )
                self._commit = latest_commit
            return self._committed

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.root}/commits/{commit_number:012d}.json"


def filter_by_scope(
    rows: DataFrame, scope: DataFrame, where: Column | None, how: str = "semi"
) -> DataFrame:
    """Semi-join ``rows`` with ``scope``, or return the unmatched rows if ``how`` is 'anti'.

    The join condition is equality on all shared columns, combined with ``where`` if given.
    """
    aliases = {name: f"_scope_{name}" for name in scope.columns if name in rows.columns}
    conditions = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(scope.withColumnsRenamed(aliases), conditions, how)


def _semi_join_scope(rows: DataFrame, scope: DataFrame) -> DataFrame:
    # Unlike the join, range filters are pushed down to the scan, which skips old dates and runs.
    bounds = scope.agg(
        *[array(F.min(name), F.max(name)).alias(name) for name in scope.columns]
    )
    for name, (low, high) in bounds.toArrow().to_pylist()[0].items():
        rows = rows.filter(F.col(name).between(low, high))
    return rows.join(scope.distinct(), scope.columns, "left_semi").select(*rows.columns)

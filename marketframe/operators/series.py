"""Partitioning strategies for ordered series.

Indicators rely on three operations: trailing windows (``trailing``), running aggregates
(``running``) and exponential averages (``smooth``). Operators are written once against this
interface, and the layout determines how the work is distributed:

* :class:`SinglePartitionSeries` processes each series in one task. It suits bounded series, such as
  daily bars: however often a symbol is downloaded, it has one current bar per calendar day.
* :class:`ChunkedSeries` splits each series into chunks distributed across tasks, so it handles
  arbitrary skew between symbols. Only a summary of each chunk is passed to later chunks.

Both give the same results. So does :class:`IncrementalSeries`, which resumes a single-partition
series from the last few rows of an earlier computation.
"""

import math
import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    monotonically_increasing_id,
    sequence,
    shiftright,
    when,
)

from marketframe.functions.numeric import integer_divide
from marketframe.operators.smoothing import (
    IS_NEW,
    Recurrence,
    smooth_incremental,
    smooth_partitions,
    smooth_ranges,
)
from marketframe.workspace import checkpoint, stage

CHUNK = "_chunk"
ROWS_LEFT = "_rows_left_in_chunk"

# Maximum series length that `choose_layout` assigns to a single task.
WHOLE_SERIES_ROWS = 50_000

# `monotonically_increasing_id` stores the row number in the low 33 bits, below the partition ID.
ROW_NUMBER_BITS = 33

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


class RunningAggregate(NamedTuple):
    """A cumulative ``aggregate`` of ``values``; ``add`` merges two partial results."""

    values: Column
    aggregate: Callable[[Column], Column] = F.sum
    add: Callable[[Column, Column], Column] = operator.add


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row to the previous row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return the window frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def select_output_columns(
    result_df: DataFrame, source: DataFrame, *new_columns: str
) -> DataFrame:
    """Select the columns of ``source`` plus ``new_columns``, dropping any helper columns."""
    return result_df.select(*dict.fromkeys([*source.columns, *new_columns]))


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row number in a total ``order``; return the DataFrame and its row count.

    To avoid moving all rows to one task, they are range-sorted and staged, which fixes each row's
    partition. Only one count per partition is collected, to offset the local row numbers.
    """
    numbered_df = stage(
        df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, ROW_NUMBER_BITS).cast("int")
    sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    row_number = partition_offset + col(name).bitwiseAND(2**ROW_NUMBER_BITS - 1)
    return numbered_df.withColumn(name, row_number), sum(sizes.values())


@dataclass(frozen=True, eq=False)
class SeriesLayout(ABC):
    """Base class for series partitioning strategies.

    Rows with equal ``keys`` form a series. Keys must be non-null, and ``order`` must be unique
    within each series.
    """

    keys: Sequence[str] = ("symbol",)
    order: Sequence[Column | str] = ("bar_date",)

    @abstractmethod
    def trailing(
        self, df: DataFrame, rows: int, build_columns: WindowColumns
    ) -> DataFrame:
        """Add window columns with a lookback of at most ``rows`` rows."""

    @abstractmethod
    def running(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Add running aggregates, ignoring nulls."""

    @abstractmethod
    def smooth(self, df: DataFrame, recurrence: Recurrence) -> DataFrame:
        """Add the outputs of a recurrence over each series' full history."""

    def prepare(self, df: DataFrame) -> DataFrame:
        """Run the setup shared by multiple ``trailing`` and ``running`` calls on the same rows.

        May add helper columns, which :func:`select_output_columns` drops.
        """
        return df


class SinglePartitionSeries(SeriesLayout):
    """Layout that processes each series in one task, with one shuffle and sort for all operators."""

    def window(self) -> WindowSpec:
        """Return a window partitioned by ``keys`` and sorted by ``order``."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def ordered(self, df: DataFrame) -> DataFrame:
        """Colocate each series in one partition and sort its rows."""
        # A `repartition` would shuffle already bucketed rows, and Spark may optimise it away after
        # a join. A window always enforces the partitioning, and shuffles only when needed.
        numbered_df = df.withColumn("_row_number", F.row_number().over(self.window()))
        partitioned_df = numbered_df.filter(col("_row_number") > 0).drop("_row_number")
        return partitioned_df.sortWithinPartitions(*self.keys, *self.order)

    def trailing(
        self, df: DataFrame, rows: int, build_columns: WindowColumns
    ) -> DataFrame:
        return df.withColumns(build_columns(self.window()))

    def running(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        window = cumulative_window(self.window())
        return df.withColumns(
            {
                name: agg.aggregate(agg.values).over(window)
                for name, agg in aggregates.items()
            }
        )

    def smooth(self, df: DataFrame, recurrence: Recurrence) -> DataFrame:
        return smooth_partitions(self.ordered(df), self.keys, recurrence)


class IncrementalSeries(SinglePartitionSeries):
    """Layout for the last rows of an earlier computation followed by rows flagged ``IS_NEW``.

    The old rows must still contain each running aggregate's column and the smoothing ``SUMMARY``.
    Results are valid only for the new rows, and ``smooth`` returns only those.
    """

    def running(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        is_new = col(IS_NEW)
        precedes_new = col("_precedes_new")
        seeded_aggregates = {
            name: agg._replace(
                values=when(is_new, agg.values).when(precedes_new, col(name))
            )
            for name, agg in aggregates.items()
        }
        flagged_df = df.withColumn("_precedes_new", lead(is_new).over(self.window()))
        return super().running(flagged_df, seeded_aggregates).drop("_precedes_new")

    def smooth(self, df: DataFrame, recurrence: Recurrence) -> DataFrame:
        return smooth_incremental(self.ordered(df), self.keys, recurrence)


@dataclass(frozen=True, eq=False)
class ChunkedSeries(SeriesLayout):
    """Layout that splits each series into chunks distributed across the cluster.

    The chunk size for windows is the larger of ``chunk_rows`` and the square root of the table's
    row count, so both a chunk and a series' list of chunk totals fit in one task.
    """

    chunk_rows: int = 2048

    def prepare(self, df: DataFrame) -> DataFrame:
        if CHUNK in df.columns:
            return df
        numbered_df, row_count = add_global_row_number(
            df, [*self.keys, *self.order], "_position"
        )
        chunk_size = max(self.chunk_rows, math.isqrt(row_count))
        position = col("_position")
        chunk_columns = {
            CHUNK: integer_divide(position, chunk_size),
            ROWS_LEFT: chunk_size - 1 - position % chunk_size,
        }
        return numbered_df.withColumns(chunk_columns).drop("_position")

    def trailing(
        self, df: DataFrame, rows: int, build_columns: WindowColumns
    ) -> DataFrame:
        if rows > self.chunk_rows:
            raise ValueError(
                f"Looking {rows} rows back needs a series with chunk_rows >= {rows}"
            )
        # Replicate the last rows of each chunk into the next one to cover the lookback.
        source_chunk = col(CHUNK)
        target_chunks = sequence(
            source_chunk,
            when(col(ROWS_LEFT) < rows, source_chunk + 1).otherwise(source_chunk),
        )
        overlapping_df = self.prepare(df).withColumn("_host", explode(target_chunks))
        new_columns = build_columns(
            Window.partitionBy(*self.keys, "_host").orderBy(*self.order)
        )
        deduplicated_df = overlapping_df.withColumns(new_columns).filter(
            source_chunk == col("_host")
        )
        # `CHUNK` and `_host` are now equal, and the rows are already partitioned by `_host`.
        return select_output_columns(
            deduplicated_df.withColumn(CHUNK, col("_host")), df, *new_columns
        )

    def running(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        chunked_df = self.prepare(df)
        chunk_key = [*self.keys, CHUNK]
        prior_chunks_window = before(Window.partitionBy(*self.keys).orderBy(CHUNK))
        chunk_window = cumulative_window(
            Window.partitionBy(*chunk_key).orderBy(*self.order)
        )
        subtotals, prefix_totals, results = [], {}, {}
        for name, (values, agg_func, merge) in aggregates.items():
            prefix_total = col(f"_{name}_carry")
            local_total = agg_func(values).over(chunk_window)
            subtotals.append(agg_func(values).alias(f"_{name}_carry"))
            prefix_totals[f"_{name}_carry"] = agg_func(prefix_total).over(
                prior_chunks_window
            )
            results[name] = coalesce(
                merge(prefix_total, local_total), local_total, prefix_total
            )
        prefix_df = (
            chunked_df.groupBy(*chunk_key).agg(*subtotals).withColumns(prefix_totals)
        )
        return select_output_columns(
            chunked_df.join(prefix_df, chunk_key).withColumns(results), df, *aggregates
        )

    def smooth(self, df: DataFrame, recurrence: Recurrence) -> DataFrame:
        sorted_df = checkpoint(df.orderBy(*self.keys, *self.order))
        return smooth_ranges(sorted_df, self.keys, recurrence)


DAILY = SinglePartitionSeries()
INTRADAY = ChunkedSeries(order=("bar_time",))


def choose_layout(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> SeriesLayout:
    """Choose a layout for series of unknown length by counting the rows per key."""
    oversized_keys_df = (
        df.groupBy(*keys).count().filter(col("count") > WHOLE_SERIES_ROWS)
    )
    return (SinglePartitionSeries if oversized_keys_df.isEmpty() else ChunkedSeries)(
        keys, order
    )

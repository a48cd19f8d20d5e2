"""Distributed histogram aggregation for training tree ensembles.

A block holds consecutive rows, with each value quantized to a two-byte *level* on a fine grid.
Tasks read windows as views into a block, so windows are never shuffled or cached. In each pass,
every task builds partial histograms by node, window column and bin, and Spark sums them. Histogram
size depends on the trees, not on the data volume.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from marketframe.models.shards import SUMS_SCHEMA, add_up, build_partial_sum_row
from marketframe.models.windowing import with_history
from marketframe.operators.windows import VALUES, Samples, WindowShape
from marketframe.shipping import register_module_by_value
from marketframe.workspace import cached

register_module_by_value(__name__)

# Nodes are batched into one pass up to this total bin count, to bound memory use and result size.
BINS_PER_PASS = 2**20

# Keep tasks small enough that retries are cheap.
MAX_TASK_SAMPLES = 2**20

# The number of window values accumulated at a time, and the number of sums per output row.
CHUNK_SIZE = 2**15

# Residuals are rounded to multiples of this so that their sums are exact in any order. This makes
# the trained trees independent of cluster size.
RESIDUAL_UNIT = 2.0**-20


class Block(NamedTuple):
    """Quantized rows (``levels``) in row-major order, with each sample's window start offset."""

    levels: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    draws: np.ndarray


BLOCK_DTYPES = (np.uint16, np.int64, np.float64, np.int32, np.uint64)


@dataclass(frozen=True)
class Ensemble:
    """An additive ensemble of ``trees`` trees. The nodes are stored separately.

    Each node is a row of (window column, threshold, left child, value), with the roots first. A
    right child directly follows its sibling. A leaf is its own left child and has an infinite
    threshold.
    """

    trees: int
    depth: int

    def prediction_shape(self, samples: int) -> tuple[int, ...]:
        """Return the shape of the predictions for ``samples`` windows."""
        return (samples,)

    def predict(self, nodes: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return one prediction per window."""
        roots = np.arange(self.trees)[:, None]
        starts = np.arange(len(windows)) * windows[0].size
        return sum(
            nodes[_traverse_trees(nodes, roots, self.depth, windows.ravel(), starts), 3]
        )

    def prediction_function(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return :meth:`predict`, which has no buffers to reuse between batches."""
        return self.predict


class HistogramRequest(NamedTuple):
    """The nodes of one tree that need histograms, each with its candidate split ``columns``."""

    tree: int
    depth: int
    columns: dict[int, np.ndarray]


class EnsembleState(NamedTuple):
    """The training state of an ensemble, as sent to the tasks."""

    nodes: np.ndarray
    # The completed trees, whose residuals are being fitted.
    finished: Ensemble
    probes: list[HistogramRequest]
    train_folds: tuple[int, ...]
    # Per feature, the highest level of each bin except the last.
    edges: list[np.ndarray]
    bins: int
    # Cumulative probabilities that a sample is drawn at most 0, 1, 2, ... times for a tree.
    repeat_chances: np.ndarray
    seed: int


@dataclass(frozen=True)
class BlockDataset:
    """Packed samples in at most ``tasks`` partitions, with level counts per fold and feature."""

    packed: DataFrame
    tasks: int
    level_counts: dict[int, np.ndarray]
    shape: WindowShape

    def tally(self, states: Sequence[EnsembleState]) -> list[np.ndarray]:
        """Return sample counts and residual sums by column and bin per requested node, in order."""
        steps = self.shape.steps
        num_features = len(self.shape.features)
        shapes = [
            (len(columns), state.bins, 2)
            for state in states
            for request in state.probes
            for columns in request.columns.values()
        ]
        size = sum(map(math.prod, shapes))

        def build_partial_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums, thresholds = np.zeros(size), grid()
            histograms = _split_and_reshape(sums, shapes)
            bin_tables = [_build_bin_table(s) for s in states]
            for block in _unpack(batches):
                values = thresholds.take(block.levels)
                histogram_iter = iter(histograms)
                indices = block.levels.reshape(-1, num_features) + len(
                    thresholds
                ) * np.arange(num_features)
                for state, bin_table in zip(states, bin_tables):
                    windows = sliding_window_view(
                        bin_table.take(indices.ravel()), steps * num_features
                    )
                    _accumulate_block_histograms(
                        state, block, values, windows, histogram_iter
                    )
            partition_id = TaskContext.get().partitionId()
            for chunk_id, start in enumerate(range(0, size, CHUNK_SIZE)):
                yield from build_partial_sum_row(
                    chunk_id, partition_id, sums[start : start + CHUNK_SIZE]
                ).to_batches()

        partial_sums_df = self.packed.mapInArrow(build_partial_histograms, SUMS_SCHEMA)
        fan_in = max(1, 4 * BINS_PER_PASS // size)
        totals = add_up(
            partial_sums_df, math.ceil(size / CHUNK_SIZE), self.tasks, fan_in
        )
        return [
            np.moveaxis(histogram, -1, 0)
            for histogram in _split_and_reshape(np.concatenate(totals), shapes)
        ]


def grid() -> np.ndarray:
    """Return the candidate split thresholds, 256 per power of two.

    A value's level is the index of the first threshold greater than or equal to it.
    """
    positive = np.ldexp(1 + np.arange(256) / 256, np.arange(-16, 48)[:, None]).ravel()
    return np.concatenate([-positive[::-1], [0], positive, [np.inf]])


@contextmanager
def in_blocks(samples: Samples, folds: Sequence[int]) -> Iterator[BlockDataset]:
    """Pack the samples of the given folds into blocks, cached until the context exits."""
    with cached(_pack(samples, folds)) as packed_df:
        # Each task emits a full set of histograms, so use only enough tasks to keep the cores busy.
        label_bytes = packed_df.agg(F.sum(length("labels"))).first()[0]
        if not label_bytes:
            raise ValueError("There are no samples to train on")
        num_cores = packed_df.sparkSession.sparkContext.defaultParallelism
        num_tasks = num_cores * math.ceil(
            label_bytes / 8 / MAX_TASK_SAMPLES / num_cores
        )
        coalesced_df = packed_df.coalesce(num_tasks)
        yield BlockDataset(
            coalesced_df,
            num_tasks,
            _count_levels(coalesced_df, samples.shape, folds),
            samples.shape,
        )


def _pack(samples: Samples, folds: Sequence[int]) -> DataFrame:
    steps = samples.shape.steps
    num_features = len(samples.shape.features)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thresholds = grid()[:-1]
        for batch, values in with_history(batches, steps):
            rows = np.flatnonzero(np.isin(batch["fold"], folds))
            if not len(rows):
                continue
            labels, *metadata = (
                np.asarray(batch[name])[rows] for name in ("label", "fold", "draw")
            )
            missing_mask = sliding_window_view(np.isnan(values).any(axis=1), steps)
            if missing_mask[rows].any() or not np.isfinite(labels).all():
                raise ValueError(
                    "A malformed window: it lacks rows, values or its label"
                )
            arrays = (
                np.searchsorted(thresholds, values.T).T,
                rows * num_features,
                labels,
                *metadata,
            )
            packed = [
                [array.astype(dtype).tobytes()]
                for array, dtype in zip(arrays, BLOCK_DTYPES)
            ]
            yield pa.record_batch(packed, names=list(Block._fields))

    sample_hash = xxhash64("symbol", "bar_date").alias("draw")
    ordered_df = samples.ordered().select(VALUES, "label", "fold", sample_hash)
    return ordered_df.mapInArrow(
        pack_partition, ", ".join(f"{name} binary" for name in Block._fields)
    )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield Block(
                *map(np.frombuffer, (scalar.as_py() for scalar in row), BLOCK_DTYPES)
            )


def _count_levels(
    packed_df: DataFrame, shape: WindowShape, folds: Sequence[int]
) -> dict[int, np.ndarray]:
    """Count the levels in each window's last row, returning a features x levels array per fold."""
    steps = shape.steps
    num_features = len(shape.features)
    num_levels = len(grid())

    def count_partition_levels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(num_features * num_levels, np.int64))
        for block in _unpack(batches):
            last_rows = block.levels.reshape(-1, num_features)[
                block.starts // num_features + steps - 1
            ]
            flat_indices = last_rows + num_levels * np.arange(num_features)
            for fold in np.unique(block.folds).tolist():
                np.add.at(counts[fold], flat_indices[block.folds == fold].ravel(), 1)
        for fold, fold_counts in counts.items():
            nonzero = np.flatnonzero(fold_counts)
            yield pa.record_batch(
                {
                    "fold": np.full(len(nonzero), fold),
                    "cell": nonzero,
                    "n": fold_counts[nonzero],
                }
            )

    partial_counts_df = packed_df.mapInArrow(
        count_partition_levels, "fold long, cell long, n long"
    )
    totals = partial_counts_df.groupBy("fold", "cell").agg(F.sum("n")).toArrow()
    fold_ids, flat_indices, counts = map(np.asarray, totals.columns)
    return {
        fold: np.bincount(
            flat_indices, counts * (fold_ids == fold), num_features * num_levels
        ).reshape(-1, num_levels)
        for fold in folds
    }


def _accumulate_block_histograms(
    state: EnsembleState,
    block: Block,
    values: np.ndarray,
    windows: np.ndarray,
    histograms: Iterator[np.ndarray],
) -> None:
    """Accumulate a block's samples, consuming one item of ``histograms`` per requested node."""
    nodes = state.nodes
    is_train = np.isin(block.folds, state.train_folds)
    starts = block.starts[is_train]
    residuals = block.labels[is_train]
    hashes = block.draws[is_train]
    for tree in range(state.finished.trees):
        residuals -= nodes[
            _traverse_trees(nodes, tree, state.finished.depth, values, starts), 3
        ]
    # Pack each sample's count and residual into a complex number so one addition updates both.
    stats = 1 + 1j * (np.rint(residuals / RESIDUAL_UNIT) * RESIDUAL_UNIT)
    for tree, depth, columns_by_node in state.probes:
        repeats = state.repeat_chances.searchsorted(
            _uniform(hashes, state.seed, tree), "right"
        )
        sampled_rows = np.repeat(np.arange(len(starts)), repeats)
        node_ids = _traverse_trees(nodes, tree, depth, values, starts[sampled_rows])
        for (node, columns), histogram in zip(columns_by_node.items(), histograms):
            node_rows = sampled_rows[node_ids == node]
            _accumulate_node_histogram(
                histogram, windows, starts[node_rows], columns, stats[node_rows]
            )


def _accumulate_node_histogram(
    histogram: np.ndarray,
    windows: np.ndarray,
    starts: np.ndarray,
    columns: np.ndarray,
    stats: np.ndarray,
) -> None:
    """Add each window's count and residual to a columns x bins x 2 histogram, in place."""
    totals = histogram.ravel().view(complex)
    stride = math.ceil(CHUNK_SIZE / len(columns))
    offsets = np.arange(
        0, totals.size, histogram.shape[1], np.min_scalar_type(totals.size)
    )
    for chunk_start in range(0, len(starts), stride):
        chunk = slice(chunk_start, chunk_start + stride)
        bins = windows[starts[chunk]]
        if len(columns) < bins.shape[1]:
            bins = bins.take(columns, axis=1)
        flat_indices = (bins + offsets).ravel().astype(np.intp)
        np.add.at(totals, flat_indices, stats[chunk].repeat(len(columns)))


def _traverse_trees(
    nodes, roots, depth: int, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the index of the node each window reaches after ``depth`` steps from each root."""
    node_ids = roots + np.zeros_like(starts)
    for _ in range(depth):
        column, threshold, left, _ = np.moveaxis(nodes.take(node_ids, axis=0), -1, 0)
        node_ids = left.astype(np.int64) + (
            values.take(starts + column.astype(np.int64)) > threshold
        )
    return node_ids


def _uniform(hashes: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return a deterministic uniform value in [0, 1) per sample for the given tree.

    Uses SplitMix64 (Steele, Lea and Flood, 2014).
    """
    mixed = hashes + np.random.SeedSequence([seed, tree]).generate_state(1, np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return (mixed >> 11) * 2.0**-53


def _build_bin_table(state: EnsembleState) -> np.ndarray:
    """Build a lookup table from (feature, level) to bin index."""
    num_levels = len(grid())
    dtype = np.min_scalar_type(state.bins - 1)
    bin_widths = [
        np.diff(edges, prepend=-1, append=num_levels - 1) for edges in state.edges
    ]
    return np.stack(
        [np.arange(len(widths)).astype(dtype).repeat(widths) for widths in bin_widths]
    )


def _split_and_reshape(
    vector: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    parts = np.split(
        vector, np.cumsum([math.prod(shape) for shape in shapes[:-1]], dtype=int)
    )
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]

"""Distributed training and validation of neural networks over sharded samples.

A shard holds chunks (the ``strip`` column): a few months of one symbol's rows, prefixed with the
lookback rows for the first window. Tasks read windows as views into the chunks, so windows are
never shuffled or cached. In each pass, every task reduces its shard to one vector of partial sums
per network, and Spark combines them by tree aggregation. The amount of data broadcast or collected
depends on the size of the networks, never on the size of the dataset.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, unix_date, xxhash64

from marketframe.models.networks import Network, adam_step, mini_batches
from marketframe.models.windowing import forward, window_views, with_history
from marketframe.operators.windows import VALUES, Samples, WindowShape
from marketframe.shipping import register_module_by_value
from marketframe.workspace import cached

register_module_by_value(__name__)

# Keep shards small enough to recompute quickly.
MAX_SHARD_SAMPLES = 2**20

# Beyond this many shards, increase the shard size before adding more shards.
LARGE_SHARD_COUNT = 1024

# Calendar days per chunk. Chunks are the unit of shuffling between shards.
CHUNK_DAYS = 128

# Approximate samples per slice: the part of a shard that a task holds in memory and trains on
# before the weights are averaged across shards.
SLICE_SAMPLES = 65_536

# Number of partial sums merged at each node of the tree aggregation.
FAN_IN = 16

# Size limit for the states of completed epochs that are cached for reuse by later fits.
KEPT_STATE_BYTES = 2**26

SUMS_SCHEMA = "vector long, source long, sums binary, means binary"


class Slice(NamedTuple):
    """The rows of one slice of a shard. The fold is NaN for rows that are not samples."""

    folds: np.ndarray
    windows: np.ndarray
    labels: np.ndarray


@dataclass
class Learner:
    """A network with its hyperparameters and training state, as broadcast to tasks."""

    network: Network
    # Rows: the weights and Adam's first and second moments.
    state: np.ndarray
    batch_size: int
    learning_rate: float
    seed: int
    train_folds: tuple[int, ...]
    valid_fold: int | None
    syncs: int = 0
    steps_taken: float = 0

    def starting_point(self) -> tuple:
        """Return a cache key that fully determines the next epoch's result on given shards."""
        config = (
            self.network,
            self.batch_size,
            self.learning_rate,
            self.seed,
            *self.train_folds,
        )
        return (
            config,
            self.syncs,
            self.steps_taken,
            hashlib.sha256(self.state.tobytes()).digest(),
        )


class EpochResult(NamedTuple):
    """A learner after an epoch, with that epoch's sample count and mean loss."""

    learner: Learner
    samples: int
    loss: float


class ValidationResult(NamedTuple):
    """A network's metrics on held-out samples. ``r2`` is None if their labels are all equal."""

    samples: int
    loss: float | None
    r2: float | None


@dataclass(frozen=True)
class ShardedDataset:
    """Samples in ``count`` equal, shuffled partitions, each split into ``slices`` equal parts."""

    strips: DataFrame
    count: int
    slices: int
    shape: WindowShape
    # Cache of epoch results, keyed by Learner.starting_point().
    outcomes: dict[tuple, EpochResult] = field(
        default_factory=dict, compare=False, repr=False
    )

    def train_epoch(self, learners: Sequence[Learner]) -> list[tuple[int, float]]:
        """Train the learners for one epoch and return the sample count and mean loss of each.

        Settings that differ only in epoch count have identical initial epochs. These are trained
        only once, as long as the cached results fit within ``KEPT_STATE_BYTES``.
        """
        keys = [learner.starting_point() for learner in learners]
        pending = {
            key: replace(x)
            for key, x in zip(keys, learners)
            if key not in self.outcomes
        }
        new_results = (
            dict(zip(pending, self._run_epoch(list(pending.values()))))
            if pending
            else {}
        )
        results = self.outcomes | new_results
        if (
            sum(result.learner.state.nbytes for result in results.values())
            <= KEPT_STATE_BYTES
        ):
            self.outcomes.update(new_results)
        for key, learner in zip(keys, learners):
            trained = results[key].learner
            learner.state, learner.syncs = trained.state.copy(), trained.syncs
            learner.steps_taken = trained.steps_taken
        return [(results[key].samples, results[key].loss) for key in keys]

    def _run_epoch(self, learners: Sequence[Learner]) -> list[EpochResult]:
        """Train the learners in place, one slice at a time.

        For each slice, every shard runs Adam from the same weights, and the results are averaged by
        sample count (McMahan et al., "Communication-Efficient Learning of Deep Networks", 2017).
        """
        totals = np.zeros((len(learners), 2))
        for slice_id in range(self.slices):
            for learner, total, sums in zip(
                learners, totals, self._sum(slice_id, learners, _train)
            ):
                learner.syncs += 1
                if count := sums[0]:
                    total += sums[:2]
                    learner.steps_taken = float(sums[2] / count)
                    learner.state = (sums[3:] / count).astype(np.float32).reshape(3, -1)
        if not totals[:, 0].all():
            raise ValueError("There are no samples to train on")
        return [
            EpochResult(learner, int(count), float(loss / count))
            for learner, (count, loss) in zip(learners, totals)
        ]

    def validate(self, learners: Sequence[Learner]) -> list[ValidationResult]:
        """Score each learner on its validation fold."""
        totals, results = np.zeros((len(learners), 4)), []
        for slice_id in range(self.slices):
            totals += self._sum(slice_id, learners, _validate)
        for learner, (count, ss_res, label_sum, label_sq_sum) in zip(
            learners, totals.tolist()
        ):
            ss_tot = label_sq_sum - label_sum**2 / max(count, 1)
            loss = (
                ss_res / count + learner.network.penalty(learner.state[0])
                if count
                else None
            )
            r2 = 1 - ss_res / ss_tot if ss_tot > 1e-12 * label_sq_sum else None
            results.append(ValidationResult(int(count), loss, r2))
        return results

    def _sum(
        self, slice_id: int, learners: Sequence[Learner], func: Callable
    ) -> list[np.ndarray]:
        """Run ``func`` on the given slice of every shard and sum its vectors per learner."""
        learners_bc = self.strips.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(learners)
        )
        dims = self.shape.steps, len(self.shape.features), self.shape.horizons

        def process_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if chunks := [
                chunk for batch in batches for chunk in batch["strip"].to_pylist()
            ]:
                data = _unpack(chunks, *dims)
                shard = TaskContext.get().partitionId()
                for index, learner in enumerate(cloudpickle.loads(learners_bc.value)):
                    yield from build_partial_sum_row(
                        index, shard, *func(learner, data, shard)
                    ).to_batches()

        try:
            partial = self.strips.filter(col("slice") == slice_id).mapInArrow(
                process_shard, SUMS_SCHEMA
            )
            return add_up(partial, len(learners), self.count, FAN_IN)
        finally:
            learners_bc.destroy()


def add_up(
    partial: DataFrame, vectors: int, sources: int, at_once: int
) -> list[np.ndarray]:
    """Tree-aggregate partial sums by vector ID, collecting at most ``at_once`` rows per vector."""
    while sources > at_once:
        groups = partial.groupBy("vector", floor(col("source") / FAN_IN))
        partial = groups.applyInArrow(_merge_partial_sums, SUMS_SCHEMA)
        sources = math.ceil(sources / FAN_IN)
    totals = [np.zeros(1) for _ in range(vectors)]
    for vector, _, sums, means in sorted(partial.collect()):
        totals[vector] = totals[vector] + _as_vector(sums, means)
    return totals


def build_partial_sum_row(
    vector: int, source: int, sums: np.ndarray, means: ArrayLike = ()
) -> pa.Table:
    """Build a row with one source's partial sum of a vector, as input to :func:`add_up`.

    The vector is ``sums`` followed by the single-precision ``means``, each weighted by ``sums[0]``.
    The weighting is deferred until aggregation because the products take twice the space.
    """
    payload = {
        "sums": [sums.tobytes()],
        "means": [np.asarray(means, np.float32).tobytes()],
    }
    return pa.table({"vector": [vector], "source": [source], **payload})


@contextmanager
def sharded(samples: Samples, shard_samples: int) -> Iterator[ShardedDataset]:
    """Partition the samples that have a ``fold`` into shards, cached until the context exits.

    Shard contents and order depend only on the samples and ``shard_samples``, so a lost shard is
    recomputed identically and the trained weights are independent of the cluster size.
    """
    with ExitStack() as stack:
        # Count from the packed rows to avoid filtering, splitting and scaling a second time.
        with cached(_pack_chunks(samples)) as packed:
            total = packed.agg(F.sum("samples")).first()[0]
            if not total:
                raise ValueError("There are no samples to train on")
            preferred_shards = min(LARGE_SHARD_COUNT, total // shard_samples)
            n_shards = max(preferred_shards, math.ceil(total / MAX_SHARD_SAMPLES))
            n_slices = math.ceil(total / n_shards / SLICE_SAMPLES)
            chunks = packed.withColumn("slice", pmod("draw", lit(n_slices)))
            partitioned = chunks.repartition(n_shards, "draw")
            partitioned = partitioned.sortWithinPartitions("slice", "draw", "bar_date")
            # Materialize the shards now so the packed rows can be unpersisted before training.
            stack.enter_context(cached(partitioned)).count()
        yield ShardedDataset(partitioned, n_shards, n_slices, samples.shape)


def _pack_chunks(samples: Samples) -> DataFrame:
    steps = samples.shape.steps

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in with_history(batches, steps, "label", "fold"):
            chunk_hashes = batch["draw"].to_numpy()
            starts = np.flatnonzero(
                np.append(True, chunk_hashes[1:] != chunk_hashes[:-1])
            )
            spans = zip(starts, np.append(starts[1:], len(batch)) + steps)
            packed = [
                values[start:end].astype(np.float32).tobytes() for start, end in spans
            ]
            keys = batch.select(["draw", "bar_date"]).take(starts)
            counts = np.add.reduceat(
                ~np.isnan(values[steps:, -1]), starts, dtype=np.int64
            )
            with_counts = keys.append_column("samples", pa.array(counts))
            yield with_counts.append_column("strip", pa.array(packed, pa.binary()))

    chunk_hash = xxhash64("symbol", floor(unix_date("bar_date") / CHUNK_DAYS)).alias(
        "draw"
    )
    df = samples.ordered().select(chunk_hash, "bar_date", VALUES, "label", "fold")
    return df.mapInArrow(
        pack_partition, "draw long, bar_date date, samples long, strip binary"
    )


def _unpack(packed: Sequence[bytes], steps: int, features: int, horizons: int) -> Slice:
    width = features + horizons + 1
    chunks = [
        np.frombuffer(chunk, np.float32).reshape(-1, width).copy() for chunk in packed
    ]
    for chunk in chunks:
        # Clear the fold of the lookback rows: any samples among them belong to another chunk.
        chunk[:steps, -1] = np.nan
    rows = np.concatenate(chunks)
    labels = rows[steps:, features] if horizons == 1 else rows[steps:, features:-1]
    return Slice(rows[steps:, -1], window_views(rows[:, :features], steps), labels)


def _train(learner: Learner, data: Slice, shard: int) -> tuple[np.ndarray, ...]:
    """Train on a slice. Return [count, count * loss, count * Adam steps] and the new state."""
    state = learner.state.copy()
    step = learner.steps_taken
    total_loss = 0.0
    rng = np.random.default_rng([learner.seed, learner.syncs, shard])
    train_indices = np.flatnonzero(np.isin(data.folds, learner.train_folds))
    gradient_fn = learner.network.gradient_function()
    for batch_indices in mini_batches(train_indices, learner.batch_size, rng):
        windows = data.windows[batch_indices]
        labels = data.labels[batch_indices]
        loss, gradient = gradient_fn(state[0], windows, labels, rng)
        step = step + 1
        total_loss = total_loss + loss * len(batch_indices)
        adam_step(state, gradient, step, learner.learning_rate)
    return (
        np.array([len(train_indices), total_loss, len(train_indices) * float(step)]),
        state,
    )


def _validate(learner: Learner, data: Slice, _shard: int) -> tuple[np.ndarray, ...]:
    """Return the non-NaN label count and the sums of squared errors, labels and squared labels."""
    indices = np.flatnonzero(data.folds == learner.valid_fold)
    has_label = ~np.isnan(data.labels[indices])
    actual = data.labels[indices][has_label].astype(np.float64)
    errors = (
        forward(learner.network, learner.state[0], data.windows, indices)[has_label]
        - actual
    )
    return (np.array([len(actual), errors @ errors, actual.sum(), actual @ actual]),)


def _as_vector(sums: bytes, means: bytes) -> np.ndarray:
    totals = np.frombuffer(sums)
    return np.append(
        totals, totals[0] * np.frombuffer(means, np.float32).astype(np.float64)
    )


def _merge_partial_sums(group: pa.Table) -> pa.Table:
    rows = group.sort_by("source").to_pylist()
    total = sum(_as_vector(row["sums"], row["means"]) for row in rows)
    return build_partial_sum_row(rows[0]["vector"], rows[0]["source"] // FAN_IN, total)

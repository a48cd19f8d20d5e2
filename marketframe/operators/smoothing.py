"""Exact exponential averages over sorted partitions, including series that span partitions.

Spark has no window function for a recurrence, so Spark partitions and sorts the rows and pandas
smooths them one bounded block at a time. A series that spans blocks is first smoothed independently
in each. An average is linear in its initial level, so a small state summarising the earlier rows
is enough to correct the result exactly. States merge associatively, so all partitions of one long
series can be processed in parallel (Blelloch, "Prefix Sums and Their Applications", 1990).
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

# Approximate number of rows a task buffers at a time. Shorter series are never split across blocks.
BLOCK_ROWS = 65_536
PARTITION = "_partition"

# Columns for incremental smoothing: a flag for rows not yet computed, and the serialized state
# needed to resume the series after a row.
IS_NEW, SUMMARY = "_is_new", "_summary"


class SegmentState(NamedTuple):
    """Mergeable smoothing state for a segment of consecutive rows in one series."""

    rows: int
    # Zero-based indices of the first and last non-null rows.
    first: int = 0
    last: int = 0
    # The first value, and the final result when the segment is smoothed independently.
    seed: float = np.nan
    level: float = np.nan
    # The sum of the weights for an adjusted average, otherwise the seed's weight in the level.
    weight: float = np.nan


@dataclass(frozen=True)
class ExponentialAverage:
    """An exponential moving average with decay ``1 - alpha`` per row, forward-filled over nulls.

    If ``adjusted``, it is the weighted mean of all values so far. Otherwise it follows the
    recurrence ``y = (1 - alpha) * y + alpha * x``, seeded with the first value.
    """

    alpha: float
    adjusted: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.alpha <= 1:
            raise ValueError(f"alpha must be above 0 and at most 1, not {self.alpha}")

    def local(self, values: np.ndarray, series: np.ndarray) -> np.ndarray:
        """Compute the average within one block. ``series`` holds each row's ascending series ID."""
        observations = pd.Series(values)
        # Skip the groupby for a single series, as it costs far more than the smoothing itself.
        groups = (
            observations.groupby(series)
            if np.any(series != series[:1])
            else observations
        )
        return (
            groups.ewm(alpha=self.alpha, adjust=self.adjusted)
            .mean()
            .to_numpy(copy=True)
        )

    def summary(self, values: np.ndarray, results: np.ndarray) -> SegmentState:
        """Build the segment state from one series' values and their block-local results."""
        valid_indices = np.flatnonzero(np.isfinite(values))
        if not valid_indices.size:
            return SegmentState(len(values))
        first = int(valid_indices[0])
        last = int(valid_indices[-1])
        weight = self._weights(valid_indices)[-1]
        return SegmentState(
            len(values), first, last, values[first], results[last], weight
        )

    def resume(
        self, state: SegmentState, values: np.ndarray, results: np.ndarray
    ) -> np.ndarray:
        """Correct one series' block-local results using the state of the preceding rows."""
        if np.isnan(state.level):
            return results
        is_valid = np.isfinite(values)
        indices, levels = np.flatnonzero(is_valid), []
        if indices.size:
            prefixes = SegmentState(
                indices + 1,
                indices[0],
                indices,
                values[indices[0]],
                results[indices],
                self._weights(indices),
            )
            levels, _ = self._join(state, prefixes)
        return np.append(state.level, levels)[np.cumsum(is_valid)]

    def merge(self, left: SegmentState, right: SegmentState) -> SegmentState:
        """Merge the states of two adjacent segments, where ``left`` precedes ``right``."""
        row_count = left.rows + right.rows
        last = left.rows + right.last
        if np.isnan(right.level):
            return left._replace(rows=row_count)
        if np.isnan(left.level):
            return right._replace(
                rows=row_count, first=left.rows + right.first, last=last
            )
        return SegmentState(
            row_count, left.first, last, left.seed, *self._join(left, right)
        )

    def _weights(self, valid_indices: np.ndarray) -> np.ndarray:
        """Compute the cumulative ``SegmentState.weight`` at each non-null row."""
        if self.adjusted:
            return (
                pd.Series(np.bincount(valid_indices))
                .ewm(alpha=self.alpha)
                .sum()
                .to_numpy()[valid_indices]
            )
        decay = (1 - self.alpha) ** np.diff(valid_indices)
        return np.append(1.0, np.cumprod(decay / (decay + self.alpha)))

    def _join(self, left: SegmentState, right: SegmentState) -> tuple:
        """Return the combined level and weight of two adjacent segments that both have values."""
        gap = left.rows - left.last
        if self.adjusted:
            decayed_weight = left.weight * (1 - self.alpha) ** (gap + right.last)
            weight = decayed_weight + right.weight
            return (
                right.level + decayed_weight / weight * (left.level - right.level),
                weight,
            )
        decay = (1 - self.alpha) ** (gap + right.first)
        carry_weight = right.weight * decay / (decay + self.alpha)
        return (
            right.level + carry_weight * (left.level - right.seed),
            carry_weight * left.weight,
        )


class Difference:
    """A first-difference step whose output can feed an :class:`ExponentialAverage`."""

    def local(self, values: np.ndarray, series: np.ndarray) -> np.ndarray:
        is_same_series = np.diff(series, prepend=-1) == 0
        return np.where(is_same_series, np.diff(values, prepend=np.nan), np.nan)

    def summary(self, values: np.ndarray, results: np.ndarray) -> SegmentState:
        return SegmentState(len(values), level=values[-1])

    def resume(
        self, state: SegmentState, values: np.ndarray, results: np.ndarray
    ) -> np.ndarray:
        return np.append(values[0] - state.level, results[1:])

    def merge(self, left: SegmentState, right: SegmentState) -> SegmentState:
        return right


ApplyStep = Callable[[str, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Recurrence:
    """A definition of output columns that depend on the full history of one input ``column``.

    ``compute(values, step)`` returns one array per name in ``outputs``. It may use row-wise
    arithmetic and call ``step(name, array)`` once for each of the ``steps``. ``depth`` is the
    length of the longest chain of dependent steps.
    """

    column: str
    steps: Mapping[str, ExponentialAverage | Difference]
    compute: Callable[[np.ndarray, ApplyStep], Mapping[str, np.ndarray]]
    outputs: Sequence[str]
    depth: int = 1


class _TailState(NamedTuple):
    """The key and per-step segment states of the last series in a range of rows."""

    key: str
    stretches: dict[str, SegmentState]


def smooth_partitions(
    sorted_df: DataFrame,
    keys: Sequence[str],
    recurrence: Recurrence,
    initial_states: Mapping[int, _TailState | None] | None = None,
) -> DataFrame:
    """Add the recurrence outputs to a DataFrame sorted by series and time within partitions."""
    passthrough_fields = [
        field
        for field in sorted_df.schema
        if field.name not in (*recurrence.outputs, PARTITION)
    ]
    passthrough_columns = [field.name for field in passthrough_fields]

    def add_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, outputs, _ in _smooth_blocks(
            batches, keys, recurrence, initial_states
        ):
            result = block.select(passthrough_columns)
            for name in recurrence.outputs:
                result = result.append_column(
                    name, pa.array(outputs[name], from_pandas=True)
                )
            yield from result.to_batches()

    output_fields = [StructField(name, DoubleType()) for name in recurrence.outputs]
    return sorted_df.mapInArrow(
        add_outputs, StructType(passthrough_fields + output_fields)
    )


def smooth_ranges(
    sorted_df: DataFrame, keys: Sequence[str], recurrence: Recurrence
) -> DataFrame:
    """Add the outputs to a checkpointed, globally sorted DataFrame whose series span partitions.

    Each pass collects one state per partition and resolves one more level of step dependencies.
    """
    partitioned_df = sorted_df.withColumn(PARTITION, spark_partition_id())
    initial_states = None
    for _ in range(recurrence.depth):
        projected_df = partitioned_df.select(PARTITION, *keys, recurrence.column)
        tail_states = _collect_tail_states(
            projected_df, keys, recurrence, initial_states
        )
        initial_states = {}
        state = None
        for partition_id in sorted(tail_states):
            initial_states[partition_id] = state
            state = _merge_tail_states(state, tail_states[partition_id], recurrence)
    return smooth_partitions(partitioned_df, keys, recurrence, initial_states)


def smooth_incremental(
    sorted_df: DataFrame, keys: Sequence[str], recurrence: Recurrence
) -> DataFrame:
    """Return the ``IS_NEW`` rows with their outputs, resuming each series from its saved state.

    Each series must be sorted within a single partition. Its last row stores the ``SUMMARY`` that
    the next call resumes from, so only the last previously processed row is needed as input.
    """
    passthrough_fields = [
        field
        for field in sorted_df.schema
        if field.name not in (*recurrence.outputs, SUMMARY)
    ]
    passthrough_columns = [field.name for field in passthrough_fields]

    def add_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, outputs, summaries in _smooth_incremental_blocks(
            batches, keys, recurrence
        ):
            result = block.select(passthrough_columns)
            for name in recurrence.outputs:
                result = result.append_column(
                    name, pa.array(outputs[name], from_pandas=True)
                )
            result = result.append_column(SUMMARY, pa.array(summaries, pa.string()))
            yield from result.filter(block[IS_NEW]).to_batches()

    output_fields = [StructField(name, DoubleType()) for name in recurrence.outputs]
    schema = StructType(
        [*passthrough_fields, *output_fields, StructField(SUMMARY, StringType())]
    )
    return sorted_df.mapInArrow(add_outputs, schema)


def _smooth_incremental_blocks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], recurrence: Recurrence
) -> Iterator[tuple[pa.Table, Mapping[str, np.ndarray], list[str | None]]]:
    key, state = None, None
    for block, series in _iter_blocks(batches, keys):
        values = block[recurrence.column].cast(pa.float64()).to_numpy()
        is_new = block[IS_NEW].to_numpy()
        summaries = [None] * len(block)
        outputs = {name: np.full(len(block), np.nan) for name in recurrence.outputs}
        for start, end in pairwise(
            np.flatnonzero(np.diff(series, prepend=-1, append=-1))
        ):
            previous_key = key
            key = [block[name][start].as_py() for name in keys]
            new_slice = slice(end - is_new[start:end].sum(), end)
            if new_slice.start > start:
                state_json = block[SUMMARY][new_slice.start - 1].as_py()
                state = _parse_tail_state(state_json) if state_json else None
            elif key != previous_key:
                state = None
            if new_slice.start < end:
                previous_states = state.stretches if state else None
                results, step_states = _smooth_block(
                    values[new_slice], series[new_slice], recurrence, previous_states
                )
                for name, output in outputs.items():
                    output[new_slice] = results[name]
                state = _merge_tail_states(
                    state, _TailState("", step_states), recurrence
                )
                summaries[end - 1] = json.dumps(state)
        yield block, outputs, summaries


def _collect_tail_states(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    recurrence: Recurrence,
    initial_states: Mapping | None,
) -> dict[int, _TailState]:
    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = None
        for block, _, tail_state in _smooth_blocks(
            batches, keys, recurrence, initial_states
        ):
            partition_id = block[PARTITION][0].as_py()
            state = _merge_tail_states(state, tail_state, recurrence)
        if state:
            yield pa.record_batch(
                {"partition": [partition_id], "tail": [json.dumps(state)]}
            )

    state_rows = partitioned_df.mapInArrow(
        summarise_partition, "partition long, tail string"
    ).collect()
    return {
        partition_id: _parse_tail_state(state_json)
        for partition_id, state_json in state_rows
    }


def _parse_tail_state(text: str) -> _TailState:
    key, step_states = json.loads(text)
    return _TailState(
        key, {name: SegmentState(*fields) for name, fields in step_states.items()}
    )


def _merge_tail_states(
    left: _TailState | None, right: _TailState, recurrence: Recurrence
) -> _TailState:
    if left is None or left.key != right.key:
        return right
    merged = {
        name: step.merge(left.stretches[name], right.stretches[name])
        for name, step in recurrence.steps.items()
    }
    return _TailState(right.key, merged)


def _smooth_blocks(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    recurrence: Recurrence,
    initial_states: Mapping | None,
) -> Iterator[tuple[pa.Table, Mapping[str, np.ndarray], _TailState]]:
    state = None
    for block, series in _iter_blocks(batches, keys):
        if state is None and initial_states:
            state = initial_states[block[PARTITION][0].as_py()]
        first_key, last_key = (
            repr([block[key][index].as_py() for key in keys]) for index in (0, -1)
        )
        previous_states = state.stretches if state and state.key == first_key else None
        values = block[recurrence.column].cast(pa.float64()).to_numpy()
        outputs, step_states = _smooth_block(
            values, series, recurrence, previous_states
        )
        tail_state = _TailState(last_key, step_states)
        state = _merge_tail_states(state, tail_state, recurrence)
        yield block, outputs, tail_state


def _smooth_block(
    values: np.ndarray,
    series: np.ndarray,
    recurrence: Recurrence,
    previous_states: Mapping | None,
) -> tuple[Mapping[str, np.ndarray], dict[str, SegmentState]]:
    head_mask = series == series[0]
    tail_mask = series == series[-1]
    step_states = {}

    def apply_step(name: str, inputs: np.ndarray) -> np.ndarray:
        step = recurrence.steps[name]
        results = step.local(inputs, series)
        step_states[name] = step.summary(inputs[tail_mask], results[tail_mask])
        if previous_states:
            results[head_mask] = step.resume(
                previous_states[name], inputs[head_mask], results[head_mask]
            )
        return results

    with np.errstate(invalid="ignore"):
        return recurrence.compute(values, apply_step), step_states


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield blocks of rows with their series IDs, splitting at series boundaries where possible."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            table = pa.Table.from_batches(buffer)
            series = _series_numbers(table, keys)
            split_index = int(np.searchsorted(series, series[-1])) or len(table)
            yield table[:split_index], series[:split_index]
            buffer = table[split_index:].to_batches()
    if any(map(len, buffer)):
        table = pa.Table.from_batches(buffer)
        yield table, _series_numbers(table, keys)


def _series_numbers(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    is_series_start = np.zeros(len(rows), dtype=bool)
    for key in keys:
        is_series_start[1:] |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy()
    return np.cumsum(is_series_start)

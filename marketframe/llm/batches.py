"""Executor-side Arrow utilities: batch slicing, raw buffer access and state reused across tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

PACKED_ID = np.dtype("<u4")

# Input bytes processed at a time, so task memory usage does not grow with the batch size.
SLICE_BYTES = 2**22


def unpack(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the n + 1 offsets and flat data of a string or binary array, in ``dtype`` units."""
    item_size = np.dtype(dtype).itemsize
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // item_size, items


def pack(offsets: np.ndarray, items: np.ndarray) -> pa.BinaryArray:
    """Build a binary array with one value per adjacent offset pair. Inverse of :func:`unpack`."""
    offset_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * items.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slices(values: pa.Array, nbytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``nbytes`` bytes each, without splitting any value."""
    offsets, _ = unpack(values)
    starts = np.flatnonzero(np.diff(offsets[:-1] // nbytes, prepend=-1))
    for start, stop in pairwise([*starts.tolist(), len(values)]):
        yield slice(start, stop)
        # Arrow's pool would otherwise retain freed memory, which NumPy and Python cannot reuse.
        pa.default_memory_pool().release_unused()


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    nbytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of about ``nbytes`` bytes of a non-null string or binary column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slices(batch, nbytes):
                yield func(batch[batch_slice])

    return arrow_udf(apply, return_type)(column)


class WorkerSingleton:
    """An object lazily initialized once per Python worker from broadcast arguments.

    A worker caches a broadcast value for as long as its tasks use it, so the instance and any
    internal cache are reused across the tasks of a stage and released afterwards.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        """Return this worker's instance, creating it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]

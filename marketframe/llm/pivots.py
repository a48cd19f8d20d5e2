"""Link fingerprints within a Hamming distance threshold using pivot-based pruning.

By the triangle inequality, ``|d(x, p) - d(y, p)| <= d(x, y)`` for any pivot p. A pair is therefore
pruned if its distances to any pivot differ by more than the threshold, and the exact distance is
computed only for the remaining candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

# Number of pivots compared at a time. The first batch prunes most candidate pairs.
PIVOT_BATCH_SIZE = 8


def choose_pivots(count: int, seed: int = 0) -> np.ndarray:
    """Generate random pivot fingerprints, which lie far apart and so prune different pairs."""
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def link_buckets(
    pivots: np.ndarray, max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest over the linked ``fingerprint`` values in each bucket.

    Input rows must be sorted by ``bucket``.
    """
    for batch in _align_batches_to_buckets(batches):
        fingerprints = batch["fingerprint"].to_numpy()
        roots = find_component_roots(
            batch["bucket"].to_numpy(), fingerprints.view(np.uint64), pivots, max_bits
        )
        non_root = fingerprints[roots] != fingerprints
        yield pa.record_batch(
            {"first": fingerprints[non_root], "second": fingerprints[roots[non_root]]}
        )


def find_component_roots(
    buckets: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, max_bits: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component within its bucket."""
    distance_table = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    distance_batches = np.split(
        distance_table, range(PIVOT_BATCH_SIZE, len(pivots), PIVOT_BATCH_SIZE), axis=1
    )
    roots = np.arange(len(fingerprints))
    for left, right in _iter_candidate_pairs(buckets, distance_table[:, 0], max_bits):
        disconnected = roots[left] != roots[right]
        left = left[disconnected]
        right = right[disconnected]
        for distances in distance_batches:
            is_candidate = (
                np.abs(distances[left] - distances[right]).max(axis=1) <= max_bits
            )
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_bits
        )
        _union_components(roots, left[is_match], right[is_match])
    return roots


def _iter_candidate_pairs(
    buckets: np.ndarray, distances: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs not pruned by the first pivot, found by sorting on bucket and distance.

    Each yielded batch has at most one pair per left row.
    """
    keys = np.unique(buckets, return_inverse=True)[1] * 256 + distances
    order = np.argsort(keys)
    window_ends = np.searchsorted(keys[order], keys[order] + max_bits, side="right")
    rows, offset = np.arange(len(keys)), 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        yield order[rows], order[rows + offset]
        offset += 1


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (roots[left] != roots[right]).any():
        low, high = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Carry each batch's last bucket over to the next batch so that no bucket is split."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        pending = [combined[last_bucket_start:]]
        yield combined[:last_bucket_start]
    yield from pending

"""LSH with 2-stable projections (Datar et al., 2004) and multi-probe search (Lv et al., 2007).

These hashes are sensitive to Euclidean distance. For maximum inner product search, stored vectors
are scaled into the unit ball and mapped onto the unit sphere with an extra coordinate, and queries
are normalised (Neyshabur and Srebro, 2015). The nearest point then has the largest inner product.
"""

from collections.abc import Iterator

import numpy as np

from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

# Maximum number of probes and scores that a task holds in memory at once.
PROBE_BATCH_SIZE = 2**19
SCORE_BATCH_SIZE = 2**18


def map_to_unit_sphere(
    vectors: np.ndarray, max_norm: float | None = None
) -> np.ndarray:
    """Map stored vectors onto the unit sphere, or query vectors if ``max_norm`` is omitted."""
    if max_norm is None:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def probe_order(hashes: int, probes: int) -> np.ndarray:
    """Return the perturbation vectors most likely to find a neighbour, best (all zeros) first.

    Column j is the hash in which the query is j-th closest to a slot boundary. An entry is 1 to
    cross that boundary, -1 to cross the far one, or 0. The success probability decreases with the
    sum of the squared distances crossed, whose expected values follow from the order statistics.
    """
    deltas = np.zeros((1, 0), np.int64)
    costs = np.zeros(1)
    for rank in range(1, hashes + 1):
        near_cost = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
        far_cost = 1 - rank / (hashes + 1) + near_cost
        costs = np.concatenate([costs, costs + near_cost, costs + far_cost])
        deltas = np.column_stack(
            [np.tile(deltas, (3, 1)), np.repeat([0, 1, -1], len(deltas))]
        )
        best = np.argsort(costs, kind="stable")[:probes]
        deltas, costs = deltas[best], costs[best]
    return deltas


class HashFamily:
    """LSH family of ``tables`` tables, keyed by ``hashes`` values ``floor((a . x + b) / width)``.

    A query probes ``probes`` buckets per table. Buckets that share their first ``cell_hashes``
    values form a *cell*, the unit of distribution in Spark: most of a query's probes fall within a
    few cells. With zero hashes there is a single bucket, so the search is exact.
    """

    def __init__(
        self,
        dimensions: int,
        largest_norm: float,
        tables: int = 1,
        hashes: int = 0,
        width: float = 1.0,
        probes: int = 1,
        cell_hashes: int = 0,
    ):
        self.dimensions = dimensions
        self.largest_norm = largest_norm
        self.tables = tables
        self.hashes = hashes
        self.cell_hashes = cell_hashes
        self.moves = probe_order(hashes, probes)
        rng = np.random.default_rng(0)
        self._directions = rng.normal(size=(tables, hashes, dimensions + 1)) / width
        self._shifts = rng.random((tables, hashes))
        self._multipliers = rng.integers(-(2**63), 2**63, hashes, np.int64) | 1

    def keys(
        self, vectors: np.ndarray, table: int, hashes: int | None = None
    ) -> np.ndarray:
        """Return each stored vector's bucket key, optionally from its first ``hashes`` values."""
        slots = np.floor(
            self._project(map_to_unit_sphere(vectors, self.largest_norm), table)
        ).astype(np.int64)
        return slots @ self._weights(hashes)

    def probe_keys(
        self, queries: np.ndarray, table: int, hashes: int | None = None
    ) -> np.ndarray:
        """Like :meth:`keys`, but return one row of bucket keys per query, in probe order."""
        projections = self._project(map_to_unit_sphere(queries), table)
        weights = self._weights(hashes)
        slots = np.floor(projections)
        centre_offsets = projections - slots - 0.5
        key_deltas = np.where(centre_offsets > 0, weights, -weights)
        sorted_deltas = np.take_along_axis(
            key_deltas, np.argsort(-np.abs(centre_offsets)), axis=1
        )
        return (slots.astype(np.int64) @ weights)[
            :, None
        ] + sorted_deltas @ self.moves.T

    def search(
        self, queries: np.ndarray, vectors: np.ndarray, table: int, count: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find each query's top ``count`` rows in the buckets it probes.

        Yields batches of query indices, row indices and exact scores, sorted by query and then by
        descending score. Ties are broken by the lower row index.
        """
        keys = self.keys(vectors, table)
        order = np.argsort(keys, kind="stable")
        buckets, offsets = np.unique(keys[order], return_index=True)
        bucket_rows = np.split(order, offsets[1:])
        batch_size = max(1, PROBE_BATCH_SIZE // len(self.moves))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            top_k = TopKRows(len(batch), count)
            for bucket, query_indices in _iter_probed_buckets(
                self.probe_keys(batch, table), buckets
            ):
                rows = bucket_rows[bucket]
                candidates = vectors[rows]
                chunk_size = max(1, SCORE_BATCH_SIZE // len(rows))
                for chunk_start in range(0, len(query_indices), chunk_size):
                    chunk = query_indices[chunk_start : chunk_start + chunk_size]
                    # Unlike matmul, einsum gives identical vectors exactly equal scores.
                    top_k.offer(
                        chunk, rows, np.einsum("qd,rd->qr", batch[chunk], candidates)
                    )
            query, row, score = top_k.settle()
            yield start + query, row, score

    def _project(self, points: np.ndarray, table: int) -> np.ndarray:
        return (
            np.einsum("pd,hd->ph", points, self._directions[table])
            + self._shifts[table]
        )

    def _weights(self, hashes: int | None) -> np.ndarray:
        mask = np.arange(self.hashes) < (self.hashes if hashes is None else hashes)
        return self._multipliers * mask


class TopKRows:
    """Tracks the top ``count`` rows by score for each query, in bounded memory."""

    def __init__(self, n_queries: int, count: int):
        self._count, self._waiting = count, 0
        self._least = np.full(n_queries, -np.inf)
        self._found = [(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))]

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Add candidates from a score matrix of shape ``(len(queries), len(rows))``."""
        query, row = np.nonzero(scores >= self._least[queries, None])
        self._found.append((queries[query], rows[row], scores[query, row]))
        self._waiting += len(query)
        if self._waiting > 3 * self._count * len(self._least):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune to the top rows per query and return query indices, row indices and scores."""
        query, row, score = map(np.concatenate, zip(*self._found, strict=True))
        order = np.lexsort((row, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kth = order[rank == self._count - 1]
        top_k = order[rank < self._count]
        self._least[query[kth]] = score[kth]
        self._found, self._waiting = [(query[top_k], row[top_k], score[top_k])], 0
        return self._found[0]


def _iter_probed_buckets(
    probe_keys: np.ndarray, buckets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each probed bucket's index in the sorted ``buckets`` with the queries that probe it."""
    positions = np.minimum(np.searchsorted(buckets, probe_keys), len(buckets) - 1)
    query_indices, probe_indices = np.nonzero(buckets[positions] == probe_keys)
    positions = positions[query_indices, probe_indices]
    order = np.argsort(positions, kind="stable")
    bucket_indices, offsets = np.unique(positions[order], return_index=True)
    return zip(
        bucket_indices, np.split(query_indices[order], offsets[1:]), strict=False
    )

"""Nearest neighbour search by inner product, using multiprobe p-stable LSH.

Each vector is assigned to one cell per hash table, and each query to the cells it probes. A task
scores the candidates in a cell's probed buckets exactly, and Spark merges the top k across tables.
Skewed cells are salted on both sides, so a task never holds more than a fixed number of rows.

Both input DataFrames need the columns ``vec_id`` and ``embedding``; other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    exists,
    explode,
    flatten,
    forall,
    get,
    hypot,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from marketframe.llm.batches import lengths_to_offsets
from marketframe.llm.stable_hashing import (
    PROBE_BATCH_SIZE,
    HashFamily,
    map_to_unit_sphere,
)
from marketframe.llm.staging import SaveFn, scratch_tables, stage
from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

# Approximate number of vector components per task, for indexed rows and for queries.
ROW_VALUES_PER_TASK = 2**21
QUERY_VALUES_PER_TASK = 2**18

# Bucket width as a multiple of the distance from a query to its farthest true neighbour.
BUCKET_WIDTH_FACTOR = 2.5
HASH_COUNTS = (2, 4, 6, 8, 10, 12, 16, 20, 24)
MAX_PROBES = 512
# Looking up a bucket costs about as much as scoring this many candidates.
PROBE_COST = 8


@dataclass(frozen=True)
class TuningConfig:
    """Settings for tuning the hash family to the data.

    An exact search is run for ``sample_queries`` queries, and the cheapest family that reaches the
    target ``recall`` on them is chosen. Its cost is estimated on ``sample_rows`` rows.
    Only these samples and the exact neighbours are collected to the driver.
    """

    recall: float = 0.95
    tables: int = 16
    sample_queries: int = 200
    sample_rows: int = 4000


class VectorStats(NamedTuple):
    """Row count, maximum dimensionality and maximum norm of the vectors."""

    rows: int
    dimensions: int
    largest_norm: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    tuning: TuningConfig | None = TuningConfig(),
) -> DataFrame:
    """Find the top ``count`` neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. The score is the exact inner
    product in double precision, and ties are broken by ascending id. A query never matches its own
    id. Queries with too few results fall back to exact search, which is also used for all queries
    if ``tuning`` is None.

    A row is dropped if its id or vector is null, or if the vector is zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. The result is empty if either input is empty.
    """
    with scratch_tables(vectors.sparkSession) as save:
        vectors, queries = save(_clean_vectors(vectors)), save(_clean_vectors(queries))
        stats = _compute_vector_stats(vectors, queries)
        exact_family = HashFamily(stats.dimensions, stats.largest_norm)
        search = partial(_search, vectors, count=count, save=save)
        if tuning is None:
            return stage(search(queries, exact_family))
        sample = save(_sample(queries, tuning.sample_queries))
        family = (
            _tune_hash_family(
                vectors, sample, search(sample, exact_family), stats, tuning
            )
            or exact_family
        )
        results = save(search(queries, family))
        complete_ids = results.filter(col("rank") == count).select("query_id")
        fallback_queries = save(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if not fallback_queries.isEmpty():
            results = results.join(complete_ids, "query_id", "left_semi").union(
                search(fallback_queries, exact_family)
            )
        return stage(results)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``results``, or 1 if there are none."""
    hits = results.select("query_id", "vec_id", lit(1.0).alias("hit"))
    hit_rate = coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))
    return (
        ground_truth.join(hits, ["query_id", "vec_id"], "left").agg(hit_rate).first()[0]
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    rows = df.select(col("vec_id").cast("long"), "embedding")
    rows = rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _compute_vector_stats(vectors: DataFrame, queries: DataFrame) -> VectorStats:
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    max_length = F.max(size("embedding"))
    num_rows, dimensions, max_norm = vectors.agg(
        F.count("*"), max_length, F.max(norm)
    ).first()
    return VectorStats(
        num_rows,
        max(dimensions or 1, queries.agg(max_length).first()[0] or 1),
        max_norm or 1.0,
    )


def _sample(df: DataFrame, rows: int) -> DataFrame:
    return df.orderBy(xxhash64("vec_id"), "vec_id").limit(rows)


def _to_matrix(vectors: pa.ChunkedArray | pa.Array, dimensions: int) -> np.ndarray:
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(lists), dimensions))
    matrix[np.arange(dimensions) < np.asarray(lists.value_lengths())[:, None]] = (
        lists.flatten()
    )
    return matrix


def _tune_hash_family(
    vectors: DataFrame,
    sample: DataFrame,
    ground_truth: DataFrame,
    stats: VectorStats,
    tuning: TuningConfig,
) -> HashFamily | None:
    """Return the cheapest hash family that reaches the target recall on ``ground_truth``.

    Returns None if ``ground_truth`` is empty or no family qualifies.
    """
    pairs = ground_truth.join(sample.toDF("query_id", "query"), "query_id").join(
        vectors, "vec_id"
    )
    pairs = pairs.toArrow().sort_by([("query_id", "ascending"), ("rank", "descending")])
    if not len(pairs):
        return None
    _, farthest, query_idx = np.unique(
        pairs["query_id"], return_index=True, return_inverse=True
    )
    queries = _to_matrix(pairs["query"].take(farthest), stats.dimensions)
    neighbours = _to_matrix(pairs["embedding"], stats.dimensions)
    rows = _to_matrix(
        _sample(vectors, tuning.sample_rows).toArrow()["embedding"], stats.dimensions
    )
    distances = np.linalg.norm(
        map_to_unit_sphere(queries)
        - map_to_unit_sphere(neighbours[farthest], stats.largest_norm),
        axis=1,
    )
    width = BUCKET_WIDTH_FACTOR * max(np.quantile(distances, tuning.recall), 1e-3)
    build_family = partial(
        HashFamily, stats.dimensions, stats.largest_norm, tuning.tables, width=width
    )

    options = []
    for hashes in HASH_COUNTS:
        required_probes = _count_required_probes(
            build_family(hashes, probes=MAX_PROBES), queries, neighbours, query_idx
        )
        probes = int(np.quantile(required_probes, tuning.recall, method="higher"))
        if probes > MAX_PROBES:
            break
        num_candidates = stats.rows * _estimate_probed_fraction(
            build_family(hashes, probes=probes), queries, rows
        )
        options.append((num_candidates + PROBE_COST * probes, hashes, probes))
    if not options:
        return None
    _, hashes, probes = min(options)

    def fits_in_task(cell_hashes: int) -> bool:
        fraction = _estimate_probed_fraction(
            build_family(hashes), queries, rows, cell_hashes
        )
        return fraction * stats.rows * stats.dimensions <= 2 * ROW_VALUES_PER_TASK

    cell_hashes = next(filter(fits_in_task, range(hashes)), hashes)
    return build_family(hashes, probes=probes, cell_hashes=cell_hashes)


def _count_required_probes(
    family: HashFamily,
    queries: np.ndarray,
    neighbours: np.ndarray,
    query_idx: np.ndarray,
) -> np.ndarray:
    """Return the number of probes per table needed to retrieve each neighbour for its query."""
    min_probes = np.full(len(neighbours), MAX_PROBES + 1)
    for table in range(family.tables):
        hits = (
            family.probe_keys(queries, table)[query_idx]
            == family.keys(neighbours, table)[:, None]
        )
        min_probes = np.where(
            hits.any(axis=1),
            np.minimum(min_probes, hits.argmax(axis=1) + 1),
            min_probes,
        )
    return min_probes


def _estimate_probed_fraction(
    family: HashFamily, queries: np.ndarray, rows: np.ndarray, hashes: int | None = None
) -> float:
    """Estimate the mean fraction of rows that a query retrieves from one hash table."""
    num_candidates = 0
    for table in range(family.tables):
        keys = np.sort(family.keys(rows, table, hashes))
        probe_keys = family.probe_keys(queries, table, hashes)
        num_candidates += (
            np.searchsorted(keys, probe_keys, "right")
            - np.searchsorted(keys, probe_keys)
        ).sum()
    return num_candidates / (family.tables * len(queries) * len(rows))


def _search(
    vectors: DataFrame, queries: DataFrame, family: HashFamily, count: int, save: SaveFn
) -> DataFrame:
    """Return each query's top ``count`` rows from the buckets it probes."""
    row_cells = _assign_cells(vectors, family, False)
    query_cells = _assign_cells(queries, family, True)
    cell_keys = ["table", "cell"]

    def count_partitions(df: DataFrame, values_per_task: int, name: str) -> DataFrame:
        num_partitions = ceil(F.count("*") * family.dimensions / values_per_task)
        return df.groupBy(cell_keys).agg(num_partitions.alias(name))

    row_partitions = count_partitions(row_cells, ROW_VALUES_PER_TASK, "row_part")
    grid = save(
        row_partitions.join(
            count_partitions(query_cells, QUERY_VALUES_PER_TASK, "query_part"),
            cell_keys,
        )
    )

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
        salted = df.join(grid, cell_keys).withColumn(
            salt_col, pmod(xxhash64("vec_id"), salt_col)
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return replicated.groupBy(*cell_keys, "row_part", "query_part")

    def search_cell(query_batch: pa.Table, vector_batch: pa.Table) -> pa.Table:
        return _search_cell(family, count, query_batch, vector_batch)

    cogrouped = salt_and_group(query_cells, "query_part", "row_part").cogroup(
        salt_and_group(row_cells, "row_part", "query_part")
    )
    schema = "query_id bigint, row_part bigint, best array<struct<cost: double, vec_id: bigint>>"
    return _merge_top_k(cogrouped.applyInArrow(search_cell, schema), count)


def _assign_cells(df: DataFrame, family: HashFamily, is_query: bool) -> DataFrame:
    """Explode each row into one row per ``table`` and ``cell`` that it hashes to or probes."""
    key_fn = family.probe_keys if is_query else family.keys
    chunk_size = max(
        1, PROBE_BATCH_SIZE // (family.tables * (len(family.moves) if is_query else 1))
    )

    def compute_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                points = _to_matrix(
                    batch[start : start + chunk_size], family.dimensions
                )
                keys = [
                    key_fn(points, table, family.cell_hashes)
                    for table in range(family.tables)
                ]
                keys = np.sort(
                    np.stack(keys, axis=1).reshape(len(points), family.tables, -1)
                )
                is_distinct = np.diff(keys, prepend=~keys[..., :1]) != 0
                fields = [np.nonzero(is_distinct)[1], keys[is_distinct]]
                entries = pa.StructArray.from_arrays(fields, ["table", "cell"])
                yield pa.ListArray.from_arrays(
                    lengths_to_offsets(is_distinct.sum(axis=(1, 2))), entries
                )

    cells = arrow_udf(compute_cells, "array<struct<table: bigint, cell: bigint>>")(
        "embedding"
    )
    return df.select("vec_id", "embedding", inline(cells))


def _search_cell(
    family: HashFamily, count: int, query_batch: pa.Table, vector_batch: pa.Table
) -> pa.Table:
    """Return each query's top ``count + 1`` rows in one task, allowing for a self-match."""
    vector_batch = vector_batch.sort_by("vec_id")
    queries, vectors = (
        _to_matrix(batch["embedding"], family.dimensions)
        for batch in (query_batch, vector_batch)
    )
    results = family.search(
        queries, vectors, vector_batch["table"][0].as_py(), count + 1
    )
    query_idx, row_idx, scores = map(np.concatenate, zip(*results, strict=True))
    fields = [0.0 - scores, vector_batch["vec_id"].to_numpy()[row_idx]]
    top_k = pa.ListArray.from_arrays(
        np.searchsorted(query_idx, np.arange(len(query_batch) + 1)),
        pa.StructArray.from_arrays(fields, ["cost", "vec_id"]),
    )
    return pa.table(
        {
            "query_id": query_batch["vec_id"],
            "row_part": query_batch["row_part"],
            "best": top_k,
        }
    )


def _merge_top_k(results: DataFrame, count: int) -> DataFrame:
    """Merge a query's top-k lists (at most one per probe) by ``row_part``, then rank across parts."""

    def is_not_self_match(entry: Column) -> Column:
        return entry.vec_id != col("query_id")

    def deduplicate_sorted(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: ~entry.eqNullSafe(get(entries, i - 1))
        )

    candidates = sort_array(flatten(collect_list("best"))).alias("best")
    top_k = F.slice(
        F.filter(deduplicate_sorted(col("best")), is_not_self_match), 1, count
    )
    merged = (
        results.groupBy("query_id", "row_part")
        .agg(candidates)
        .select("query_id", inline(top_k))
    )
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    ranked = merged.withColumn("rank", rank).filter(col("rank") <= count)
    score = (0 - col("cost")).alias("score")
    return ranked.select("query_id", "rank", "vec_id", score).distinct()

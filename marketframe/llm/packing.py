"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit decreasing needs only their counts (Krell et
al., 2021; Ding et al., 2024). The plan maps the n-th piece of each length to a slot, and pieces are
then joined to the plan on their length and their rank within that length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from marketframe.functions.numeric import integer_divide
from marketframe.llm.batches import PACKED_ID
from marketframe.llm.columns import token_count
from marketframe.llm.staging import stage
from marketframe.llm.tokenizer import DocumentTokenizer
from marketframe.workspace import create_small_dataframe

SEQUENCE_TOKENS = 2048


class SlotRange(NamedTuple):
    """Slot assignment for pieces of one length with ranks in ``[first_rank, stop_rank)``.

    They fill consecutive sequences with ``per_sequence`` pieces each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    stop_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split documents with :func:`cut_pieces` and pack the pieces with :func:`assign_slots`."""
    return assign_slots(
        cut_pieces(docs, tokenizer, capacity), ("doc_id", "piece", "ids"), capacity
    )


def cut_pieces(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize the documents and split those longer than ``capacity`` into pieces.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` within the document, ``length`` and packed
    ``ids``. Every row yields at least one piece, including duplicates and rows with a null id; null
    or empty text yields only the end-of-document token. Other columns are ignored.
    """
    tokens = docs.select("doc_id", tokenizer.encode("text").alias("ids"))
    starts = sequence(lit(0), token_count("ids") - 1, lit(capacity))
    exploded = tokens.select("*", posexplode(starts).alias("piece", "start"))
    token_bytes = PACKED_ID.itemsize
    return exploded.select(
        "doc_id",
        "piece",
        "start",
        least(token_count("ids") - col("start"), lit(capacity)).alias("length"),
        substring(
            "ids", (col("start") * token_bytes + 1).cast("int"), capacity * token_bytes
        ).alias("ids"),
    )


def assign_slots(
    pieces: DataFrame, keys: Sequence[str], capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows with a ``length`` from 1 to capacity.

    ``keys`` break ties between pieces of equal length, so the result does not depend on input
    partitioning. Duplicate rows each get their own slot. Existing ``sequence_id`` and ``offset``
    columns are overwritten, all others are preserved, and empty input returns no rows.
    """
    spark, pieces = pieces.sparkSession, stage(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{field} bigint" for field in SlotRange._fields)
    plan = create_small_dataframe(
        spark, map(SlotRange._asdict, plan_slots(histogram, capacity)), schema
    )

    joined = _rank_within_length(pieces, keys, histogram).join(
        broadcast(plan), "length"
    )
    joined = joined.filter(col("rank").between(col("first_rank"), col("stop_rank") - 1))
    slot_idx = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    updated_row = (
        col("row")
        .withField(
            "sequence_id",
            col("first_sequence") + integer_divide(slot_idx, per_sequence),
        )
        .withField(
            "offset", col("first_offset") + slot_idx % per_sequence * col("length")
        )
    )
    return joined.select(updated_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and the start ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    columns = ids.alias("ids"), col("pieces.offset").alias("offsets")
    return packed.groupBy("sequence_id").agg(pieces).select("sequence_id", *columns)


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on length counts, equivalent to placing the pieces one by one.

    Sequences with the same layout form a group. Each length adds at most three groups and three
    entries of its own, and every other entry at least halves a group's free space. So the plan has
    at most ``3 * capacity * (2 + log2(capacity))`` entries, regardless of the number of pieces.
    """
    plan, groups, num_sequences = [], [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_idx = bisect_left(groups, (length,))
            if best_fit_idx < len(groups):
                free_space, first_id, group_size = groups.pop(best_fit_idx)
            else:
                free_space = capacity
                first_id = num_sequences
                group_size = -((rank - count) // (capacity // length))
                num_sequences += group_size
            # A sequence that receives a piece remains the best fit until no more pieces fit.
            per_sequence = min(free_space // length, count - rank)
            filled = min(group_size, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + filled * per_sequence,
                    per_sequence,
                    first_id,
                    capacity - free_space,
                )
            )
            rank += filled * per_sequence
            insort(groups, (free_space - per_sequence * length, first_id, filled))
            if filled < group_size:
                insort(groups, (free_space, first_id + filled, group_size - filled))
    return plan


def _rank_within_length(
    pieces: DataFrame, keys: Sequence[str], histogram: Mapping[int, int]
) -> DataFrame:
    """Return each piece as ``row``, with its ``length`` and 0-based ``rank`` within that length.

    The n pieces of each length are hashed into about sqrt(n) buckets, which limits the window
    partitions, both within a bucket and across buckets, to about sqrt(n) rows.
    """
    bucket_specs = [
        {"length": length, "buckets": math.isqrt(n)} for length, n in histogram.items()
    ]
    buckets = create_small_dataframe(
        pieces.sparkSession, bucket_specs, "length bigint, buckets bigint"
    )
    bucketed = (
        pieces.select("length", xxhash64(*keys).alias("draw"), struct("*").alias("row"))
        .join(broadcast(buckets), "length")
        .withColumn("bucket", pmod("draw", "buckets"))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    )
    counts = bucketed.groupBy("length", "bucket").count()
    bucket_offsets = counts.select(
        "length", "bucket", (cumulative_count - col("count")).alias("before")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("draw")
    )
    rank = (col("before") + rank_in_bucket - 1).alias("rank")
    return bucketed.join(bucket_offsets, ["length", "bucket"]).select(
        "row", "length", rank
    )

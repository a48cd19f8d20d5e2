"""Near-duplicate detection using SimHash (Charikar, 2002) and pivot distance tables.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search and assigned
to size-bounded buckets, then :mod:`pivots` links the near-duplicates within each bucket.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    isnull,
    lit,
    row_number,
    sequence,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from marketframe.llm.batches import map_slices
from marketframe.llm.columns import document_key, with_document_key, sanitize_text
from marketframe.llm.components import connected_components, label_documents
from marketframe.llm.pivots import choose_pivots, link_buckets
from marketframe.llm.staging import SaveFn, scratch_tables, stage
from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42
NUM_PIVOTS = 32
BUCKET_ROWS = 4096


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint: the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text with no words hashes to 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(value, shingle_words) for value in raw_texts], pa.int64()
        )

    return map_slices(sanitize_text(text), hash_batch, "bigint")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    pivots: int = NUM_PIVOTS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints are linked if their Hamming distance is at most ``max_bits``, and ``component_id``
    is the smallest ``doc_id`` in the connected component. ``pivots`` and ``bucket_rows`` affect
    only performance.

    Null and empty texts have fingerprint 0, which is matched like any other. Long texts are not
    truncated. Duplicate rows are preserved, and sharing a ``doc_id`` does not link rows.
    ``component_id`` is null only if every ``doc_id`` in the component is null. Other columns are
    ignored, and empty input produces empty output.
    """
    return _label_components(docs, shingle_words, max_bits, pivots, bucket_rows).select(
        "document.doc_id", "fingerprint", col("earliest.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`simhash_groups` group, by smallest ``doc_id``.

    Ties are broken by a hash of the text, then by the remaining columns.
    """
    labelled = _label_components(docs, shingle_words, max_bits, NUM_PIVOTS, BUCKET_ROWS)
    canonical_docs = labelled.filter(col("document") == col("earliest"))
    rows = with_document_key(docs).join(canonical_docs, "document", "left_semi")
    window = Window.partitionBy("document").orderBy(
        col("row").dropFields("text").cast("string")
    )
    return (
        rows.withColumn("nth", row_number().over(window))
        .filter("nth = 1")
        .select("row.*")
    )


def find_fingerprint_components(
    fingerprints: DataFrame, max_bits: int, pivots: int, bucket_rows: int, save: SaveFn
) -> DataFrame:
    """Return the connected components of distinct ``fingerprint`` values, excluding singletons."""
    if not 0 <= max_bits < 64:
        raise ValueError("max_bits must be from 0 to 63")
    bucketed = _assign_buckets(
        save(fingerprints.select("fingerprint").distinct()), max_bits, bucket_rows, save
    )
    sorted_df = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    link_fn = partial(link_buckets, choose_pivots(pivots), max_bits)
    return connected_components(
        sorted_df.mapInArrow(link_fn, "first bigint, second bigint"), save
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _label_components(
    docs: DataFrame, shingle_words: int, max_bits: int, pivots: int, bucket_rows: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    with scratch_tables(docs.sparkSession) as save:
        fingerprints = save(docs.select(document_key().alias("document"), fingerprint))
        components = find_fingerprint_components(
            fingerprints, max_bits, pivots, bucket_rows, save
        )
        return stage(label_documents(fingerprints, "fingerprint", components, save))


def _assign_buckets(
    fingerprints: DataFrame, max_bits: int, bucket_rows: int, save: SaveFn
) -> DataFrame:
    """Replicate fingerprints into size-bounded buckets so every matching pair shares a bucket.

    By the pigeonhole principle, two fingerprints within Hamming distance ``max_bits`` agree on at
    least one of ``max_bits + 1`` disjoint bit masks. Oversized buckets are split again in the same
    way, using the bits that still vary within the bucket.
    """
    # Spark does not constant-fold lambdas, so evaluate the initial masks once and use a literal.
    all_bits_df = fingerprints.sparkSession.range(-1, 0)
    masks = lit(
        all_bits_df.select(_split_bit_masks("id", max_bits + 1)).first()[0]
    ).cast("array<bigint>")
    bucketed = fingerprints.withColumns({"bucket": lit(0), "masks": masks})
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    finalized = []
    while True:
        exploded = bucketed.withColumn("mask", explode("masks"))
        bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
        bucketed = exploded.select(bucket.alias("bucket"), "fingerprint")
        stats = bucketed.groupBy("bucket").agg(F.count("*").alias("rows"), varying_bits)
        oversized = stats.filter(
            (col("rows") > bucket_rows) & (bit_count("varying") > max_bits)
        )
        oversized = save(
            oversized.select(
                "bucket", _split_bit_masks("varying", max_bits + 1).alias("masks")
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, bucketed)
        bucketed = save(bucketed.join(oversized, "bucket", "left"))
        finalized.append(bucketed.filter(isnull("masks")).drop("masks"))


def _split_bit_masks(bits: Column | str, count: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``count`` disjoint masks."""
    positions = F.filter(sequence(lit(0), lit(63)), lambda pos: getbit(bits, pos) == 1)

    def set_bit(mask: Column, pos: Column) -> Column:
        return mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), pos))

    def build_mask(mask_index: Column) -> Column:
        mask_positions = F.filter(positions, lambda _, i: i % count == mask_index)
        return aggregate(mask_positions, lit(0).cast("long"), set_bit)

    return transform(sequence(lit(0), lit(count - 1)), build_mask)

"""Select documents that resemble a target dataset using importance resampling (Xie et al., 2023).

Two generative models over hashed unigrams and bigrams are fitted, one on the target examples and
one on all raw text. A document's weight is the ratio of its likelihoods. Adding Gumbel noise to the
log weights and keeping the top k samples k documents by weight, without replacement.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from marketframe.llm.batches import WorkerSingleton, pack, slices, unpack
from marketframe.llm.columns import document_key, with_document_key, sanitize_text
from marketframe.llm.staging import stage
from marketframe.operators.series import add_global_row_number
from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

NUM_BUCKETS = 2**14
MAX_EXAMPLES = 200_000

# The target model is smoothed toward the raw model with this many pseudocounts per bucket.
PRIOR_PER_BUCKET = 0.1

# Log weights are normalized to this many n-grams to avoid length bias.
EXCERPT_NGRAMS = 2048

# Hashing takes about 30 times a text's size in memory.
SLICE_BYTES = 2**21

# Tokens are runs of word bytes or of punctuation bytes. Every non-ASCII byte is a word byte.
SPACE, WORD, PUNCTUATION = range(3)
BYTE_CLASSES = bytes(
    (
        WORD
        if value > 127 or chr(value).isalnum()
        else SPACE if value <= 32 else PUNCTUATION
    )
    for value in range(256)
)
# An odd multiplier that makes a bigram's hash depend on the order of its tokens.
BIGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Per-bucket n-gram counts for the ``raw`` and ``target`` text, plus the target example ids."""

    raw: np.ndarray
    target: np.ndarray
    examples: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target_ids: DataFrame,
        buckets: int = NUM_BUCKETS,
        max_examples: int = MAX_EXAMPLES,
    ) -> "ImportanceModel":
        """Fit both models in a single pass without shuffling text.

        The raw model covers all ``docs``. The target model covers those whose ``doc_id`` is in
        ``target_ids``. These ids are capped at ``max_examples`` by hash sampling and broadcast.
        If there is no target text, all documents get the same weight.
        """
        ids = target_ids.select("doc_id").dropna().distinct()
        examples = stage(ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples))
        count_fn = partial(_count_ngrams, buckets)
        counts = _flag_examples(docs, examples).mapInArrow(
            count_fn, "bucket long, raw long, target long"
        )
        bucket_ids, *sums = (
            counts.groupBy("bucket").sum("raw", "target").toArrow().columns
        )
        totals = np.zeros((2, buckets), np.int64)
        totals[:, bucket_ids.to_numpy()] = [column.to_numpy() for column in sums]
        return cls(*totals, examples)


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return a staged table of ``document`` and ``log_weight`` for the rows the model was fit on.

    Target examples are scored leave-one-out, so their own n-grams do not inflate their weight.
    Null, empty and blank texts get a null weight, and long texts are not truncated. Duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    counts = WorkerSingleton(docs.sparkSession, tuple, [model.raw, model.target])

    def score_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, is_example in batches:
            for chunk in slices(texts, SLICE_BYTES):
                yield _compute_log_weights(
                    texts[chunk], np.asarray(is_example[chunk]), *counts.get()
                )

    weight = arrow_udf(score_batches, "double")("text", "is_example").alias(
        "log_weight"
    )
    return stage(
        _flag_examples(docs, model.examples).select(
            document_key().alias("document"), weight
        )
    )


def calibrate_sample_size(weights: DataFrame, labels: DataFrame) -> int:
    """Return the number of rows above the weight threshold that best separates the labels.

    ``labels`` has ``doc_id`` and a boolean ``good``. Its class balance need not match that of the
    corpus. If either class is missing, all rows with a non-null weight are counted. Only a
    histogram of the rounded weights is collected to the driver.
    """
    doc_labels = labels.groupBy("doc_id").agg(bool_or("good").alias("good"))
    binned = weights.select("document.doc_id", floor("log_weight").alias("level"))
    labelled = binned.dropna(subset="level").join(doc_labels, "doc_id", "left")
    counts = count("*"), count_if("good"), count_if(~col("good"))
    histogram = labelled.groupBy("level").agg(*counts).toArrow().sort_by("level")
    levels, row_counts, good_counts, bad_counts = (
        column.to_numpy() for column in histogram.columns
    )
    gain = np.cumsum(bad_counts - good_counts)
    if not good_counts.any() or gain.max() <= 0:
        return int(row_counts.sum())
    highest_bad = levels[gain.argmax()]
    lowest_good = levels[(levels > highest_bad) & (good_counts > 0)].min(
        initial=levels[-1]
    )
    return int(row_counts[levels > (highest_bad + lowest_good) / 2].sum())


def resample(weights: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Add a 1-based ``rank`` and a ``keep`` flag to ``weights`` using Gumbel top-k sampling.

    The noise is a hash of the document and the seed, so task retries are deterministic. Rows with
    a null weight rank last and are never kept. Ties are broken by ascending id, nulls last, and
    duplicate rows get consecutive ranks.
    """
    uniform = (shiftrightunsigned(xxhash64("document", lit(seed)), 12) + 0.5) / 2**52
    perturbed = col("log_weight") - log(-log(uniform))
    ranked, _ = add_global_row_number(
        weights, [perturbed.desc_nulls_last(), "document"], "rank"
    )
    is_selected = (col("rank") < size) & isnotnull("log_weight")
    return ranked.withColumns({"rank": col("rank") + 1, "keep": is_selected})


def kept_rows(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the rows selected by :func:`resample` unchanged, including any duplicates of them."""
    return (
        with_document_key(docs)
        .join(selection.filter("keep"), "document", "left_semi")
        .select("row.*")
    )


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram.

    Bigrams of two identical tokens all map to bucket 0: the signal is the repetition, not the token.
    """
    offsets, data = unpack(texts)
    classes = np.frombuffer(data.tobytes().translate(BYTE_CLASSES), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = classes[boundaries[:-1]] != SPACE
    tokens = pack(boundaries, data).filter(is_token).dictionary_encode()
    hashes = np.fromiter(map(xxh64_intdigest, tokens.dictionary.to_pylist()), np.uint64)
    hashes = hashes[tokens.indices.to_numpy()]
    row_idx = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(boundaries[:-1][is_token], offsets)),
    )

    same_row = row_idx[1:] == row_idx[:-1]
    bigrams = (hashes[:-1] * BIGRAM_HASH_MULTIPLIER + hashes[1:]) * (
        hashes[:-1] != hashes[1:]
    )
    ngrams = np.concatenate([hashes, bigrams[same_row]]) % np.uint64(buckets)
    return np.concatenate([row_idx, row_idx[1:][same_row]]), ngrams.view(np.int64)


def _flag_examples(docs: DataFrame, examples: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    flags = broadcast(examples.withColumn("is_example", lit(True)))
    return texts.join(flags, "doc_id", "left").fillna({"is_example": False})


def _count_ngrams(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, buckets), np.int64)
    for batch in batches:
        for chunk in slices(batch["text"], SLICE_BYTES):
            row_idx, ngrams = hash_ngrams(batch["text"][chunk], buckets)
            raw += np.bincount(ngrams, minlength=buckets)
            in_target = np.asarray(batch["is_example"][chunk])[row_idx]
            target += np.bincount(ngrams[in_target], minlength=buckets)
    bucket_ids = np.flatnonzero(raw)
    yield pa.record_batch(
        {"bucket": bucket_ids, "raw": raw[bucket_ids], "target": target[bucket_ids]}
    )


def _compute_log_weights(
    texts: pa.Array, is_example: np.ndarray, raw: np.ndarray, target: np.ndarray
) -> pa.Array:
    row_idx, ngrams = hash_ngrams(texts, len(raw))
    lengths = np.bincount(row_idx, minlength=len(texts))
    flat_idx, doc_counts = np.unique(row_idx * len(raw) + ngrams, return_counts=True)
    row_idx, buckets = np.divmod(flat_idx, len(raw))

    raw_probs = np.maximum(raw[buckets], 1) / max(raw.sum(), 1)
    prior = PRIOR_PER_BUCKET * len(raw)
    leave_one_out_counts = np.maximum(
        target[buckets] - doc_counts * is_example[row_idx], 0
    )
    leave_one_out_totals = np.maximum(target.sum() - lengths * is_example, 0)
    ratios = (leave_one_out_counts / raw_probs + prior) / (
        leave_one_out_totals + prior
    )[row_idx]
    sums = np.bincount(row_idx, doc_counts * np.log(ratios), minlength=len(texts))
    return pa.array(EXCERPT_NGRAMS * sums / np.maximum(lengths, 1), mask=lengths == 0)

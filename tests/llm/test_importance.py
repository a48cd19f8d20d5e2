"""Tests for importance resampling: n-gram counts, sampling distribution and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from marketframe.llm import importance, jobs
from marketframe.llm.columns import document_key
from marketframe.llm.importance import (
    ImportanceModel,
    hash_ngrams,
    kept_rows,
    resample,
    compute_importance_weights,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_low_quality_text,
    make_edge_case_documents,
    make_clean_text,
    with_conflicting_columns,
)


def get_ngram_buckets(text: str, num_buckets: int = 2**20) -> list[int]:
    return hash_ngrams(pa.array([text]), num_buckets)[1].tolist()


def test_hashes_word_and_punctuation_unigrams_and_bigrams_per_document():
    row_indices, _ = hash_ngrams(pa.array(["a b", "", "c", " ", "déjà vu!? 2"]), 64)
    assert Counter(row_indices.tolist()) == {0: 3, 2: 1, 4: 7}
    assert get_ngram_buckets("go go") == [xxh64_intdigest(b"go") % 2**20] * 2 + [0]
    assert (
        get_ngram_buckets("a\n b") == get_ngram_buckets("a b")
        and get_ngram_buckets("a b")[2] != get_ngram_buckets("b a")[2]
    )


def test_weights_match_smoothed_leave_one_out_ratio(frame, scattered):
    texts = [make_clean_text(n, 20) for n in range(30)]
    target_ids = frame("doc_id bigint", [(0,), (1,), (1,), (None,), (99,)])
    docs = frame(DOCS_SCHEMA, list(enumerate(texts)))
    weights = compute_importance_weights(
        docs, ImportanceModel.fit(docs, target_ids, buckets=16)
    )
    counts = np.array(
        [np.bincount(get_ngram_buckets(text, 16), minlength=16) for text in texts]
    )
    raw_probs = counts.sum(axis=0) / counts.sum()
    prior = importance.PRIOR_PER_BUCKET * 16
    for doc_id, actual in collect_sorted_rows(weights, "document.doc_id", "log_weight"):
        target_counts = counts[list({0, 1} - {doc_id})].sum(axis=0)
        ratios = (
            (target_counts + prior * raw_probs)
            / (target_counts.sum() + prior)
            / raw_probs
        )
        mean_log_ratio = np.average(np.log(ratios), weights=counts[doc_id])
        assert actual == pytest.approx(importance.EXCERPT_NGRAMS * mean_log_ratio)


def test_samples_documents_in_proportion_to_weight(frame):
    docs = frame(
        DOCS_SCHEMA, [(n, "heavy" if n % 2 else "light") for n in range(40_000)]
    )
    log_weight = expr("if(text = 'heavy', ln(4), 0) AS log_weight")
    weights = docs.select(document_key().alias("document"), log_weight)
    sampled = collect_sorted_rows(kept_rows(docs, resample(weights, 800)))
    assert len(sampled) == 800
    assert sum(text == "heavy" for _, text in sampled) / 800 == pytest.approx(
        0.8, abs=0.04
    )
    assert (
        collect_sorted_rows(kept_rows(docs, resample(weights.repartition(3), 800)))
        == sampled
    )
    assert (
        collect_sorted_rows(kept_rows(docs, resample(weights, 800, seed=1))) != sampled
    )


def test_filters_unlabelled_low_quality_docs_when_overrepresented_in_labels(
    spark, corpus_dir
):
    docs = [
        (n, make_clean_text(n, 40 + n % 200) if n % 5 else make_low_quality_text(n))
        for n in range(600)
    ]
    labels = [(n, int(n % 5 > 0), 0) for n in range(200) if n % 5 < 3] + [
        (200, None, None)
    ]
    result = jobs.quality_selection(spark, corpus_dir(documents=docs, labels=labels))
    held_out = collect_sorted_rows(result.filter("doc_id >= 200"), "doc_id", "keep")
    assert np.mean([keep == (n % 5 > 0) for n, keep in held_out]) >= 0.99


def test_keeps_all_non_blank_documents_without_labels(spark, corpus_dir):
    result = jobs.quality_selection(
        spark, corpus_dir(documents=make_edge_case_documents(), labels=[])
    )
    assert collect_sorted_rows(result, "rank", "log_weight", "keep") == [
        *[(rank, 0.0, True) for rank in range(1, 7)],
        *[(rank, None, False) for rank in range(7, 11)],
    ]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_sampled_rows_are_unchanged(frame, rows):
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, rows))
    sampled = kept_rows(
        docs,
        resample(compute_importance_weights(docs, ImportanceModel.fit(docs, docs)), 99),
    )
    expected = [row for row in rows if row[1] and row[1].strip()]
    assert sampled.columns == docs.columns
    assert sorted(collect_sorted_rows(sampled, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )

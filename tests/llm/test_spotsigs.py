"""Tests for SpotSigs signature extraction and matching against a Python set-based reference."""

import random

import pytest
import regex
from pyspark.sql.functions import col, floor, size

from marketframe.llm import jobs
from marketframe.llm.spotsigs import (
    ANCHORS,
    OTHER_COMMON_WORDS,
    SpotSigs,
    is_match,
    length_partition,
    jaccard_similarity,
    spotsig_groups,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    make_clean_text,
    brute_force_component_ids,
)


def signatures(text: str | None, chain: int = 2, distance: int = 1) -> set:
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    anchors = set(ANCHORS.split())

    def build_chains(start_words: set, stopwords: set) -> set:
        suffixes = (
            (word, [token for token in words[i + 1 :] if token not in stopwords])
            for i, word in enumerate(words)
            if word in start_words
        )
        chain_slice = slice(distance - 1, chain * distance, distance)
        return {
            (word, *suffix[chain_slice])
            for word, suffix in suffixes
            if suffix or not stopwords
        }

    anchored = build_chains(anchors, anchors | set(OTHER_COMMON_WORDS.split()))
    return anchored or build_chains(set(words), set()) or {text} - {"", None}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def make_near_duplicate_texts(count: int) -> list[str]:
    """Generate near-duplicates by replacing or dropping a few words of earlier texts."""
    rng = random.Random(count)
    texts = [make_clean_text(n, 30 + 40 * n) for n in range(4)]
    while len(texts) < count:
        words = rng.choice(texts).split()
        for i in rng.sample(range(len(words)), min(len(words), rng.randint(0, 6))):
            words[i] = f"word{rng.randrange(9)}"
        texts.append(" ".join(words[rng.choice([0, 0, 6]) :]))
    return texts


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_jaccard_similarity_matches_reference(frame, chain, distance):
    texts = [
        *make_near_duplicate_texts(12),
        None,
        "",
        "?!",
        "...",
        "the",
        "no anchors here",
        "The CAT, sat.",
    ]
    pairs = [(a, b) for a in texts for b in [*texts, "the cat sat"]]
    spotsigs = SpotSigs(chain, distance)
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    fingerprints = frame("n int, a string, b string", rows).select(
        "n", spotsigs.fingerprint("a").alias("a"), spotsigs.fingerprint("b").alias("b")
    )
    actual = collect_sorted_rows(
        fingerprints.select(
            "n", size("a"), jaccard_similarity("a", "b"), is_match("a", "b", 0.7)
        )
    )
    signature_sets = [
        [signatures(text, chain, distance) for text in pair] for pair in pairs
    ]
    expected = [
        (len(a), jaccard(a, b), jaccard(a, b) >= 0.7) for a, b in signature_sets
    ]
    assert [row[1:] for row in actual] == expected


def test_fingerprint_ignores_navigation_boilerplate(frame):
    text = "A ship is leaving the old harbour today"
    docs = frame(
        DOCS_SCHEMA, [(1, text), (2, f"Home | News | Sport\n{text}\nShare Print Login")]
    )
    assert docs.select(SpotSigs().fingerprint("text")).distinct().count() == 1


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_candidate_lengths_are_at_most_one_partition_apart(spark, threshold):
    max_length = floor(col("id") / threshold + 1e-9)
    partition_gap = length_partition(max_length, threshold) - length_partition(
        "id", threshold
    )
    assert spark.range(1, 20_000).filter(partition_gap > 1).isEmpty()


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_groups_match_brute_force(frame, threshold):
    texts = make_near_duplicate_texts(150)
    signature_sets = list(map(signatures, texts))
    groups = brute_force_component_ids(
        range(150),
        lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= threshold,
    )
    result = spotsig_groups(frame(DOCS_SCHEMA, list(enumerate(texts))), threshold)
    assert collect_sorted_rows(result) == [
        (n, len(signature_sets[n]), groups[n]) for n in range(150)
    ]
    assert 4 < len(set(groups.values())) < 100


def test_job_assigns_group_to_every_edge_case_row(spark, corpus_dir):
    result = jobs.spot_signature_groups(
        spark, corpus_dir(documents=make_edge_case_documents())
    )
    assert collect_sorted_rows(result, "doc_id", "group_id") == [
        *[(None, None), (None, 5), (-(2**62), -(2**62))],
        *[(5, 5), (6, 5), (7, 7), (8, 8), (8, 8), (9, 9), (9, 9)],
    ]


def test_empty_input_returns_no_rows(frame):
    assert spotsig_groups(frame(DOCS_SCHEMA, [])).isEmpty()

"""Tests for SimHash fingerprints, pivot search and connected components against brute force."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marketframe.llm import jobs
from marketframe.llm.components import connected_components
from marketframe.llm.pivots import choose_pivots, find_component_roots
from marketframe.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    simhash_groups,
)
from marketframe.llm.staging import scratch_tables
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    make_clean_text,
    brute_force_component_ids,
    with_conflicting_columns,
)


def by_definition(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct signed fingerprints by flipping one to five bits of earlier ones."""
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def make_hamming_predicate(fingerprints: list[int], max_bits: int):
    return (
        lambda i, j: ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count()
        <= max_bits
    )


@pytest.mark.parametrize(("pivots", "max_bits"), [(1, 3), (32, 3), (20, 0), (32, 4)])
def test_pivot_pruning_preserves_components(pivots, max_bits):
    fingerprints = make_clustered_fingerprints(400)
    unsigned = np.array(fingerprints).view(np.uint64)
    roots = find_component_roots(
        np.zeros(400), unsigned, choose_pivots(pivots), max_bits
    )
    assert dict(enumerate(roots)) == brute_force_component_ids(
        range(400), make_hamming_predicate(fingerprints, max_bits)
    )


def test_splitting_oversized_buckets_preserves_components(spark, frame, scattered):
    fingerprints = make_clustered_fingerprints(300)
    with scratch_tables(spark) as save:
        df = frame("fingerprint bigint", zip(fingerprints * 2))
        roots = dict(
            collect_sorted_rows(
                find_fingerprint_components(df, 3, pivots=16, bucket_rows=12, save=save)
            )
        )
    actual = {value: roots.get(value, value) for value in fingerprints}
    assert actual == brute_force_component_ids(
        fingerprints, make_hamming_predicate(fingerprints, 3)
    )


def test_path_and_star_graphs_each_form_one_component(spark, frame):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
    ]
    with scratch_tables(spark) as save:
        roots = collect_sorted_rows(
            connected_components(frame("a bigint, b bigint", edges), save)
        )
    assert roots == [(n, 0) for n in range(200)] + [
        (n, 500) for n in [*range(500, 600), 999]
    ]


def test_job_matches_reference_implementation(spark, corpus_dir):
    words = make_clean_text(1, 1500).split()
    texts = [
        " ".join(words[:i] + ["edited"] + words[i + 1 :]) for i in range(0, 1500, 100)
    ]
    texts += [make_clean_text(n, n) for n in range(12)] + [
        "É A\x0bb\x1cc\xa0d  e",
        "É a b\x1cC\xa0D e",
        None,
    ]
    fingerprints = list(map(by_definition, texts))
    groups = brute_force_component_ids(
        range(len(texts)), make_hamming_predicate(fingerprints, 3)
    )
    result = jobs.simhash_components(
        spark, corpus_dir(documents=list(enumerate(texts)))
    )
    assert collect_sorted_rows(result) == [
        (n, f"{value:016x}", groups[n]) for n, value in enumerate(fingerprints)
    ]
    assert len(set(fingerprints[:15])) > len({groups[n] for n in range(15)})


def test_groups_and_deduplicates_edge_case_rows(frame):
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, make_edge_case_documents()))
    assert collect_sorted_rows(simhash_groups(docs), "doc_id", "component_id") == [
        *[(None, None), (None, 5), (-(2**62), -(2**62))],
        *[(5, 5), (6, 5), (7, 5), (8, 8), (8, 8), (9, 9), (9, 9)],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (None,),
        (-(2**62),),
        (5,),
        (8,),
        (9,),
        (9,),
    ]


def test_empty_input_returns_no_rows(frame):
    assert simhash_groups(frame(DOCS_SCHEMA, [])).isEmpty()

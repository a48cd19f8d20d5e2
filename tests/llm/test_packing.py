"""Tests for histogram-based sequence packing against a per-chunk best-fit-decreasing reference."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketframe.llm import jobs
from marketframe.llm.packing import (
    assemble_sequences,
    assign_slots,
    pack_documents,
    plan_slots,
)
from marketframe.llm.tokenizer import DocumentTokenizer
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    reference_token_ids,
    make_edge_case_documents,
    make_clean_text,
    with_conflicting_columns,
)

CHUNK_SCHEMA = "id bigint, length int"


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Pack chunks using best-fit decreasing and return the sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_contiguous_sequence_lengths(slots) -> list[int]:
    """Assert (sequence, offset, length) slots are contiguous and return sorted sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(slots):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return sorted(map(sum, sequences.values()))


@given(st.lists(st.integers(1, 20), max_size=80))
def test_slot_plan_matches_best_fit_decreasing(lengths):
    slots, ranks = [], defaultdict(list)
    for entry in plan_slots(Counter(lengths), 20):
        for i, rank in enumerate(range(entry.first_rank, entry.stop_rank)):
            sequence_index, slot_index = divmod(i, entry.per_sequence)
            offset = entry.first_offset + slot_index * entry.length
            slots.append((entry.first_sequence + sequence_index, offset, entry.length))
            ranks[entry.length].append(rank)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert get_contiguous_sequence_lengths(slots) == best_fit_decreasing(lengths, 20)


def test_slot_plan_size_is_bounded_for_trillions_of_chunks():
    counts = np.random.default_rng(0).integers(1, 10**10, 2048).tolist()
    assert len(plan_slots(dict(enumerate(counts, 1)), 2048)) < 3 * 2048 * (
        2 + math.log2(2048)
    )


def test_assign_slots_handles_skew_and_is_independent_of_partitioning(frame, request):
    lengths = [7] * 400 + np.random.default_rng(1).integers(1, 33, 600).tolist()
    chunks = with_conflicting_columns(frame(CHUNK_SCHEMA, list(enumerate(lengths))))
    assigned = assign_slots(chunks, ["id"], 32)
    slots = collect_sorted_rows(assigned, "id", "sequence_id", "offset", "length")
    assert assigned.columns == [*chunks.columns, "sequence_id", "offset"]
    assert get_contiguous_sequence_lengths(
        row[1:] for row in slots
    ) == best_fit_decreasing(lengths, 32)
    request.getfixturevalue("scattered")
    reassigned = assign_slots(assigned.repartition(5), ["id"], 32)
    assert (
        collect_sorted_rows(reassigned, "id", "sequence_id", "offset", "length")
        == slots
    )


def test_rejects_chunks_with_invalid_lengths(frame):
    with pytest.raises(ValueError, match="3 pieces have no length"):
        assign_slots(
            frame(CHUNK_SCHEMA, [(1, 0), (2, None), (3, 9), (4, 8)]), ["id"], 8
        )


def test_sequences_contain_every_token_exactly_once(spark, frame):
    rows = [(n, make_clean_text(n, n)) for n in range(30)]
    tokenizer = DocumentTokenizer(
        spark, jobs.get_tokenizer_path(jobs.WORD_TOKENIZER_FILE), 0
    )
    sequences = assemble_sequences(
        pack_documents(frame(DOCS_SCHEMA, rows), tokenizer, 16)
    ).collect()
    actual = [
        chunk.tolist()
        for row in sequences
        for chunk in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    ]
    documents = [[*ids, 0] for ids in reference_token_ids([text for _, text in rows])]
    expected = [
        ids[start : start + 16] for ids in documents for start in range(0, len(ids), 16)
    ]
    assert sorted(actual) == sorted(expected)
    assert max(len(row.ids) for row in sequences) == 16 * 4


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_documents(), (1, "a " * 2047)], []], ids=["odd", "empty"]
)
def test_job_chunks_and_packs_every_row(spark, corpus_dir, rows):
    result = jobs.packed_pieces(spark, corpus_dir(documents=rows))
    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids([text for _, text in rows]), strict=True
    ):
        chunks = np.split(np.array([*ids, 0], "<u4"), range(2048, len(ids) + 1, 2048))
        starts = accumulate(map(len, chunks), initial=0)
        for chunk_index, (chunk, start) in enumerate(zip(chunks, starts, strict=False)):
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    actual = collect_sorted_rows(
        result, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    sequence_lengths = get_contiguous_sequence_lengths(
        collect_sorted_rows(result, "sequence_id", "offset", "length")
    )
    assert sequence_lengths == best_fit_decreasing([row[3] for row in expected], 2048)

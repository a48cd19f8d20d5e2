"""Tests for the tokenizer's word cache, the rANS entropy coder and token file I/O."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketframe.llm import jobs, rans
from marketframe.llm.rans import Coder, CorruptBlockError, quantize
from marketframe.llm.token_files import read_token_files, write_token_files
from marketframe.llm.tokenizer import DocumentTokenizer, Encoder, is_wordwise
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    reference_token_ids,
    make_edge_case_documents,
    make_clean_text,
)

# Under NFC normalization, U+0958 decomposes and the last two code points compose into one.
FRAGMENTS = [*" \n\t\x0b\x1c\x85\xa0'stAΣİ1.,!é中\u0301\u0958", "\u1100\u1161"]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(jobs.get_tokenizer_path(request.param)).read_text()
    assert is_wordwise(json.loads(tokenizer_json)) == (
        request.param == jobs.WORD_TOKENIZER_FILE
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None)
@example([" ".join(FRAGMENTS), ". ".join(FRAGMENTS)])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    packed = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:]).to_pylist()
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [list(np.frombuffer(ids, "<u4")) for ids in packed] == expected


def test_encoding_matches_reference_tokenizer_across_code_points(encoders):
    encoder, reference = encoders
    text = " ".join(
        f"a{chr(code_point)}"
        for code_point in [*range(0xD800), *range(0xE000, 0x20000)]
    )
    [packed] = encoder.encode(pa.array([text])).to_pylist()
    assert (
        packed
        == np.array(
            reference.encode(text, add_special_tokens=False).ids, "<u4"
        ).tobytes()
    )


def make_zipf_token_ids(count: int) -> np.ndarray:
    return (np.random.default_rng(count).zipf(1.2, count) % 70_000).astype("<u4")


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 5000, 2**20 + 1])
def test_coder_round_trips_token_ids(count):
    ids = make_zipf_token_ids(count)
    coder = Coder(quantize(np.bincount(ids)))
    np.testing.assert_array_equal(coder.decode(coder.encode(ids)), ids)


def test_encoded_size_is_close_to_entropy_bound():
    ids = make_zipf_token_ids(2**20)
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    block = Coder(quantize(counts)).encode(ids)
    encoded_bytes = len(block.words) + sum(
        len(checkpoint.states) for checkpoint in block.checkpoints
    )
    assert entropy_bytes < encoded_bytes < 1.02 * entropy_bytes


def test_detects_corruption_and_decodes_intact_segments(monkeypatch):
    monkeypatch.setattr(rans, "LANES", 4)
    monkeypatch.setattr(rans, "CHECKPOINT_STEPS", 25)
    ids = make_zipf_token_ids(1000)
    coder = Coder(quantize(np.bincount(ids)))
    block = coder.encode(ids)
    # The first word is corrupted on purpose.
    corrupted = block._replace(words=b"\x01\x02\x03\x04" + block.words[4:])
    np.testing.assert_array_equal(coder.decode(corrupted, 123, 877), ids[123:877])
    for invalid_block in (corrupted, block._replace(words=block.words[:101])):
        with pytest.raises(CorruptBlockError):
            coder.decode(invalid_block)


def test_rejects_token_id_missing_from_frequency_table():
    for unknown_id in (1, 9):
        with pytest.raises(ValueError, match="lacks an id"):
            Coder(quantize(np.array([5, 0, 1]))).encode(np.array([0, unknown_id]))


def test_token_files_store_documents_in_id_order(spark, frame, tmp_path, scattered):
    rows = [
        (doc_id * 7 % 61, make_clean_text(doc_id, doc_id * 3)) for doc_id in range(61)
    ]
    tokenizer = DocumentTokenizer(
        spark, jobs.get_tokenizer_path(jobs.WORD_TOKENIZER_FILE), 2
    )
    write_token_files(
        frame(DOCS_SCHEMA, rows), tokenizer, str(tmp_path), block_bytes=1000
    )

    token_ids = [
        [*ids, 2] for ids in reference_token_ids([text for _, text in sorted(rows)])
    ]
    starts = list(accumulate(map(len, token_ids), initial=0))
    expected = [
        (n, starts[n], np.array(token_ids[n], "<u4").tobytes()) for n in range(61)
    ]
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected
    docs_in_range = read_token_files(spark, str(tmp_path), starts[20] + 1, starts[33])
    assert collect_sorted_rows(docs_in_range) == expected[21:33]
    parts = [pq.read_table(path) for path in sorted(tmp_path.glob("blocks/*.parquet"))]
    stored_doc_ids = [
        n for part in parts for block in part["doc_ids"].to_pylist() for n in block
    ]
    assert len(parts) > 1 and stored_doc_ids == list(range(61))


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_job_round_trips_every_row(spark, corpus_dir, rows):
    result = jobs.token_file_round_trip(spark, corpus_dir(documents=rows))
    actual = collect_sorted_rows(result, "start", "doc_id", "n_tokens", "ids_crc32")
    token_ids = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids([text for _, text in rows])
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(ids))
        for (doc_id, _), ids in zip(rows, token_ids, strict=True)
    ]
    assert sorted((row[1:] for row in actual), key=str) == sorted(expected, key=str)
    assert [row[0] for row in actual] == list(
        accumulate((row[2] for row in actual), initial=0)
    )[:-1]
    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row[1] for row in actual] == sorted_doc_ids

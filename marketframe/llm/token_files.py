"""Write a corpus as entropy-coded token ids in ascending ``doc_id`` order, and read it back.

A token folder contains:

* ``blocks``: Parquet files whose names sort in id order, with one row per :class:`rans.Block` of
  whole documents. Each row also stores the block's corpus offset and its document ids and lengths.
  Spark's writer commits the files, so any file system works and task retries create no duplicates.
* ``frequencies.json``: the corpus-wide frequency table shared by all blocks. It is written last,
  so a folder without it is incomplete.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.llm.batches import (
    PACKED_ID,
    WorkerSingleton,
    lengths_to_offsets,
    pack,
    slices,
    unpack,
)
from marketframe.llm.columns import document_key, sanitize_text
from marketframe.llm.rans import Block, Checkpoint, Coder, quantize
from marketframe.llm.staging import checkpoint
from marketframe.llm.tokenizer import DocumentTokenizer
from marketframe.shipping import register_module_by_value
from marketframe.sources import files

register_module_by_value(__name__)

# Approximate size of the input text per block.
BLOCK_BYTES = 2**23

DOCUMENTS_SCHEMA = (
    "start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>"
)
STAGED_BLOCK_SCHEMA = f"shard int, {DOCUMENTS_SCHEMA}, ids binary"
BLOCK_SCHEMA = (
    f"{DOCUMENTS_SCHEMA}, lanes int, steps int, "
    "checkpoints array<struct<states: binary, word: bigint, checksum: bigint>>, words binary"
)

# Each row holds megabytes of incompressible data, so check the page size after every row.
WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 2**25,
    "parquet.page.size.row.check.min": 1,
    "parquet.statistics.truncate.length": 16,
}

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize all documents and write them to a folder with no existing token files.

    Texts are range-partitioned by id in a single shuffle and tokenized once. Only the counts per
    token id and per shard are collected to the driver.

    All rows are written, including duplicates. Null ids sort last, and ties are broken by a hash of
    the text. A null or empty text produces only the EOS id; a very long one enlarges its block.
    Other columns are ignored, and empty input produces a folder without blocks.
    """
    spark = docs.sparkSession
    sorted_docs = docs.select(
        "doc_id", "text", document_key().alias("document")
    ).orderBy("document")
    texts = sorted_docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    build_blocks = partial(
        _build_staged_blocks,
        tokenizer.in_task,
        block_bytes,
        _arrow_schema(STAGED_BLOCK_SCHEMA),
    )
    staged_blocks = checkpoint(texts.mapInArrow(build_blocks, STAGED_BLOCK_SCHEMA))

    counts, shard_starts = _count(staged_blocks)
    frequencies = quantize(counts)
    coder = WorkerSingleton(spark, Coder, frequencies)
    starts = WorkerSingleton(spark, dict, shard_starts)
    blocks = staged_blocks.mapInArrow(
        partial(_encode_blocks, coder, starts, _arrow_schema(BLOCK_SCHEMA)),
        BLOCK_SCHEMA,
    )
    blocks.write.options(**WRITER_OPTIONS).parquet(f"{folder}/blocks")
    files.create_json(
        spark, f"{folder}/frequencies.json", {"frequencies": frequencies.tolist()}
    )


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read ``doc_id``, ``start`` and packed ``ids`` for documents starting in ``[start, stop)``.

    The ``start`` column is the document's token offset in the corpus. Blocks are decoded
    independently, and a checksum mismatch raises :class:`rans.CorruptBlockError`.
    """
    frequencies = files.read_json(spark, f"{folder}/frequencies.json")["frequencies"]
    coder = WorkerSingleton(spark, Coder, np.array(frequencies))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    blocks_in_range = blocks.where(
        (col("start") < stop) & (col("start") + col("n_tokens") > start)
    )
    decode = partial(_decode_blocks, coder, start, stop)
    return blocks_in_range.mapInArrow(decode, "doc_id bigint, start bigint, ids binary")


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def _build_staged_blocks(
    encode: Callable[[pa.Array], pa.Array],
    block_bytes: int,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    """Tokenize a shard into blocks, compressed with zstd until token frequencies are known."""
    start = 0
    for batch in batches:
        for row_slice in slices(batch["text"], block_bytes):
            offsets, ids = unpack(encode(batch["text"][row_slice]), PACKED_ID)
            staged_block = {
                "shard": TaskContext.get().partitionId(),
                "start": start,
                "n_tokens": len(ids),
                "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                "lengths": np.diff(offsets),
                "ids": pa.compress(ids, "zstd", asbytes=True),
            }
            start += len(ids)
            yield pa.RecordBatch.from_pylist([staged_block], schema)


def _decompress_staged_ids(staged_block: dict) -> np.ndarray:
    size = staged_block["n_tokens"] * PACKED_ID.itemsize
    return np.frombuffer(pa.decompress(staged_block["ids"], size, "zstd"), PACKED_ID)


def _count(staged_blocks: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """Return the count of each token id and the starting token offset of each shard."""
    partial_counts = staged_blocks.mapInArrow(
        _count_shard_tokens, "shard int, id bigint, tokens bigint"
    )
    totals = partial_counts.groupBy("shard", "id").sum("tokens").collect()
    by_id = {token: count for _, token, count in totals if token is not None}
    by_shard = dict(
        sorted((shard, count) for shard, _, count in totals if shard is not None)
    )
    counts = np.zeros(max(by_id, default=0) + 1, np.int64)
    counts[list(by_id)] = list(by_id.values())
    return counts, dict(
        zip(by_shard, accumulate(by_shard.values(), initial=0), strict=False)
    )


def _count_shard_tokens(batches: Batches) -> Batches:
    """Yield a count per token id (null ``shard``) and the shard's total (null ``id``)."""
    counts, shard = np.zeros(0, np.int64), None
    for staged_block in _rows(batches):
        prev_counts, shard = counts, staged_block["shard"]
        counts = np.bincount(
            _decompress_staged_ids(staged_block), minlength=len(prev_counts)
        )
        counts[: len(prev_counts)] += prev_counts
    ids = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "shard": pa.array([None] * len(ids) + [shard], pa.int32()),
            "id": pa.array([*ids.tolist(), None], pa.int64()),
            "tokens": np.append(counts[ids], counts.sum()),
        }
    )


def _encode_blocks(
    coder: WorkerSingleton,
    shard_starts: WorkerSingleton,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    for staged_block in _rows(batches):
        block = coder.get().encode(_decompress_staged_ids(staged_block))
        start = shard_starts.get()[staged_block["shard"]] + staged_block["start"]
        yield pa.RecordBatch.from_pylist(
            [staged_block | block._asdict() | {"start": start}], schema
        )


def _decode_blocks(
    coder: WorkerSingleton, start: int, stop: int, batches: Batches
) -> Batches:
    for row in _rows(batches):
        row["checkpoints"] = [Checkpoint(**entry) for entry in row["checkpoints"]]
        block = Block(*(row[field] for field in Block._fields))
        offsets = lengths_to_offsets(row["lengths"])
        doc_start, doc_stop = np.searchsorted(
            row["start"] + offsets[:-1], [start, stop]
        )
        ids = coder.get().decode(block, offsets[doc_start], offsets[doc_stop])
        yield pa.record_batch(
            {
                "doc_id": pa.array(row["doc_ids"][doc_start:doc_stop], pa.int64()),
                "start": row["start"] + offsets[doc_start:doc_stop],
                "ids": pack(
                    offsets[doc_start : doc_stop + 1] - offsets[doc_start], ids
                ),
            }
        )

"""Byte-level BPE encoding and decoding as column functions. Neither needs a shuffle."""

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from marketframe.llm.batches import (
    PACKED_ID,
    WorkerSingleton,
    lengths_to_offsets,
    map_slices,
    pack,
    unpack,
)
from marketframe.llm.columns import sanitize_text
from marketframe.llm.pair_merging import PairMerger
from marketframe.llm.piece_cache import PieceCache
from marketframe.llm.pretokenize import Pretokenizer
from marketframe.shipping import register_module_by_value
from marketframe.sources import files

register_module_by_value(__name__)


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a rank file with one base64 token and rank per line.

    The file is read once and broadcast, so executors need no local copy. There are no special
    tokens. Each row is processed independently, without truncation or deduplication, and other
    columns do not affect the result.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        lines = filter(
            None, map(bytes.split, files.read(spark, rank_file).splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(f"{rank_file} does not rank all 256 bytes")
        self._encoder = WorkerSingleton(spark, Encoder, ranks)
        self._decoder = WorkerSingleton(spark, Decoder, ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of packed token ``ids`` and packed byte ``offsets``.

        Decoding ids i to j gives the text's UTF-8 bytes from offset i to offset j.
        Null or empty text produces no tokens.
        """
        encoder = self._encoder
        schema = "struct<ids: binary, offsets: binary>"
        return map_slices(
            sanitize_text(text), lambda texts: encoder.get().encode(texts), schema
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids to bytes. Null decodes to empty bytes; unknown ids raise an error."""
        decoder = self._decoder
        packed = coalesce(ids, lit(b""))
        return map_slices(packed, lambda values: decoder.get().decode(values), "binary")


class Encoder:
    """Executor-side encoder for Arrow arrays of text."""

    def __init__(self, ranks: dict[bytes, int]):
        self._pretokenizer = Pretokenizer()
        self._cache = PieceCache(PairMerger(ranks).encode)
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return the packed token ids and byte offsets for each text."""
        packed = self._cache.encode(*self._pretokenizer.split(texts))
        row_offsets, ids = unpack(packed, PACKED_ID)
        starts = lengths_to_offsets(self._lengths[ids])
        byte_offsets = starts[:-1] - np.repeat(
            starts[row_offsets[:-1]], np.diff(row_offsets)
        )
        fields = [packed, pack(row_offsets, byte_offsets.astype(PACKED_ID))]
        return pa.StructArray.from_arrays(fields, ["ids", "offsets"])


class Decoder:
    """Executor-side decoder for Arrow arrays of packed ids."""

    def __init__(self, ranks: dict[bytes, int]):
        vocab = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [vocab.get(rank) for rank in range(max(vocab) + 2)], pa.binary()
        )

    def decode(self, packed: pa.Array) -> pa.BinaryArray:
        """Decode each row of packed ids to bytes."""
        row_offsets, ids = unpack(packed, PACKED_ID)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            raise ValueError(f"Unknown token id {ids[np.asarray(tokens.is_null())][0]}")
        byte_offsets, data = unpack(tokens)
        return pack(byte_offsets[row_offsets], data)

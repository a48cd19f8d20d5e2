"""Tokenize text with the ``tokenizers`` library."""

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from marketframe.llm.batches import PACKED_ID, WorkerSingleton, map_slices, pack, unpack
from marketframe.llm.columns import sanitize_text
from marketframe.llm.piece_cache import PieceCache, encode_distinct
from marketframe.shipping import register_module_by_value
from marketframe.sources import files

register_module_by_value(__name__)

# Preprocessing steps of a BPE with end-of-word suffixes that lowercases text and drops whitespace.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Punctuation that the steps above always split from a preceding ASCII letter.
TRAILING_PUNCTUATION = '.,;:!?")]*#%&$'

# Byte-to-character mapping for byte-level vocabularies: visible Latin-1 characters map to
# themselves, and the remaining bytes map to consecutive code points from U+0100.
_NON_PRINTABLE = np.array(
    [not chr(value).isprintable() or value == 32 for value in range(256)]
)
BYTE_TO_UNICODE = np.where(
    _NON_PRINTABLE, 255 + np.cumsum(_NON_PRINTABLE), np.arange(256)
).astype("<u2")

TEXTS_PER_CALL = 128

# Every slice of text costs one pass over the cache, so slices are larger than elsewhere.
SLICE_BYTES = 2**23


class DocumentTokenizer:
    """Encodes documents as packed ids using a ``tokenizer.json``, appending ``eos_id`` to each.

    The file is read once and broadcast, so executors need no local copy. Padding and truncation are
    disabled, and no other special tokens are added. ``in_task`` is the executor-side function that
    encodes an Arrow array of non-null texts.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, eos_id: int):
        encoder = WorkerSingleton(
            spark, Encoder, files.read(spark, tokenizer_path).decode()
        )
        self.in_task = partial(
            _encode_with_eos, encoder, np.array([eos_id], PACKED_ID).tobytes()
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as packed ids. A null or empty text produces only the EOS id."""
        return map_slices(sanitize_text(text), self.in_task, "binary", SLICE_BYTES)


class Encoder:
    """Encodes arrays of texts inside a task.

    If the tokenizer is known to encode words independently, each distinct word is encoded only
    once, which is about ten times faster. Otherwise, the tokenizer is called on full texts.
    """

    def __init__(self, config_json: str):
        # Disable parallelism because each task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(config_json)
        self._cache = None
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        if is_wordwise(json.loads(config_json)):
            self._cache = PieceCache(self._encode_new)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        if self._cache is None:
            return self._encode_whole(texts)
        words = pc.ascii_split_whitespace(texts)
        return encode_distinct(
            words.values, words.offsets.to_numpy(), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode words, looking up 'Word,' as 'word' and ',' so variants share a cache entry."""
        stems = pc.ascii_rtrim(words, TRAILING_PUNCTUATION)
        is_alpha = np.asarray(pc.utf8_is_alpha(stems))
        offsets, data = unpack(pc.if_else(is_alpha, pc.ascii_lower(words), words))
        stem_ends = (offsets[:-1] + np.asarray(pc.binary_length(stems)))[is_alpha]
        piece_offsets = np.repeat(offsets, 2)[1:]
        piece_offsets[1::2][is_alpha] = np.where(
            data[stem_ends - 1] < 128, stem_ends, offsets[1:][is_alpha]
        )
        return self._cache.encode(
            pack(piece_offsets, data), np.arange(0, len(piece_offsets), 2)
        )

    def _encode_new(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode cache misses. Already normalized words skip preprocessing, halving their cost."""
        pieces = pieces.cast(pa.string())
        is_lowercase = pc.and_(
            pc.utf8_is_alpha(pieces), pc.equal(pc.utf8_lower(pieces), pieces)
        )
        is_nfc = [
            unicodedata.is_normalized("NFC", piece) for piece in np.asarray(pieces)
        ]
        is_normalized = np.asarray(is_lowercase) & is_nfc
        offsets, data = unpack(pieces.filter(is_normalized))
        byte_words = str(
            np.insert(BYTE_TO_UNICODE[data], offsets, ord(" ")), "utf-16-le"
        ).split()
        tokenize = self._tokenizer.model.tokenize
        fast_path_ids = _pack_id_lists(
            [token.id for token in tokenize(word)] for word in byte_words
        )
        encoded = pa.concat_arrays(
            [self._encode_whole(pieces.filter(~is_normalized)), fast_path_ids]
        )
        return encoded.take(np.argsort(np.argsort(is_normalized, kind="stable")))

    def _encode_whole(self, texts: pa.Array) -> pa.BinaryArray:
        return _pack_id_lists(
            encoding.ids
            for batch in batched(texts.to_pylist(), TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )


def is_wordwise(config: dict) -> bool:
    """Check whether the tokenizer is known to encode each word independently."""
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        normalizers + pre_tokenizers == WORDWISE_NORMALIZERS
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
        and not config["model"].get("dropout")
    )


def _encode_with_eos(
    encoder: WorkerSingleton, end: bytes, texts: pa.Array
) -> pa.BinaryArray:
    return pc.binary_join_element_wise(encoder.get().encode(texts), end, b"")


def _pack_id_lists(id_lists: Iterable[list[int]]) -> pa.BinaryArray:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pack(offsets, np.array(ids, PACKED_ID))

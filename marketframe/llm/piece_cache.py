"""Deduplicate and cache text pieces to avoid encoding the same piece repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketframe.llm.batches import pack, unpack
from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

CACHE_BYTES = 2**26


def encode_distinct(
    pieces: pa.Array,
    text_offsets: np.ndarray,
    encode_fn: Callable[[pa.Array], pa.Array],
) -> pa.BinaryArray:
    """Encode each distinct piece once and return the packed token ids of each text.

    Consecutive ``text_offsets`` delimit the pieces that belong to one text.
    """
    dict_array = pieces.dictionary_encode()
    offsets, data = unpack(encode_fn(dict_array.dictionary).take(dict_array.indices))
    return pack(offsets[text_offsets], data)


class PieceCache:
    """Caches the packed token ids that ``encode_fn`` returns for an array of pieces.

    Entries are stored in an Arrow table, which uses a quarter of the memory of a dict. When the
    table exceeds ``max_bytes``, its older half is evicted, except for hits in the current lookup.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._encode_new = encode_fn
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"piece": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(
        self, pieces: pa.BinaryArray, text_offsets: np.ndarray
    ) -> pa.BinaryArray:
        """Return the same result as :func:`encode_distinct`, encoding only cache misses."""
        return encode_distinct(pieces, text_offsets, self._lookup)

    def _lookup(self, keys: pa.BinaryArray) -> pa.BinaryArray:
        key_indices = (
            pc.index_in(self._known["piece"], value_set=keys).fill_null(-1).to_numpy()
        )
        is_hit = key_indices >= 0
        miss_indices = np.delete(np.arange(len(keys)), key_indices[is_hit])
        id_chunks = self._known["ids"].filter(is_hit).chunks
        if self._known.nbytes > self._max_bytes:
            is_recent = np.arange(len(is_hit)) >= len(is_hit) // 2
            self._known = self._known.filter(is_hit | is_recent).combine_chunks()
        if len(miss_indices):
            new_pieces = keys.take(miss_indices)
            id_chunks.append(self._encode_new(new_pieces))
            new_entries = pa.table({"piece": new_pieces, "ids": id_chunks[-1]})
            self._known = pa.concat_tables([self._known, new_entries])
        order = np.argsort(np.concatenate([key_indices[is_hit], miss_indices]))
        return pa.chunked_array(id_chunks, pa.binary()).combine_chunks().take(order)

"""Byte pair encoding: merge the adjacent pair that forms the lowest-rank token, leftmost first."""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketframe.llm.batches import PACKED_ID, lengths_to_offsets, pack, unpack
from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

# Pieces up to this many bytes are merged in vectorized passes, one pair per piece per pass. Longer
# pieces would need too many passes, so they use a heap instead.
SHORT_PIECE_LENGTH = 48

NO_TOKEN = 2**31 - 1


class PairMerger:
    """Encodes pieces using a byte-level vocabulary whose ``ranks`` are also the token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = pack(
            np.arange(len(ranks) + 1), np.array(list(ranks.values()), PACKED_ID)
        )
        self._joined = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        table = np.array(
            [*sorted(self._joined.items()), (NO_TOKEN << 32 | NO_TOKEN, NO_TOKEN)]
        )
        self._pairs, self._pair_ranks = np.ascontiguousarray(table.T)

    def encode(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each piece. A piece in the vocabulary maps to one id."""
        is_long = np.asarray(pc.binary_length(pieces)) > SHORT_PIECE_LENGTH
        merged = self._merge_short(pc.if_else(is_long, b"", pieces))
        merged_long = [
            self._merge_long(piece) for piece in pieces.filter(is_long).to_pylist()
        ]
        merged = pc.replace_with_mask(
            merged, is_long, pa.array(merged_long, pa.binary())
        )
        return pc.coalesce(
            self._ids.take(pc.index_in(pieces, value_set=self._tokens)), merged
        )

    def _merge_short(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        offsets, data = unpack(pieces)
        # Store all pieces in one doubly linked list, with a sentinel before and after each piece.
        ids = np.insert(self._byte_ids[data], offsets, NO_TOKEN)
        sentinels = offsets + np.arange(len(offsets))
        positions = np.arange(len(ids))
        next_pos = np.minimum(positions + 1, len(ids) - 1)
        prev_pos = positions - 1

        def get_priority(pos: np.ndarray) -> np.ndarray:
            pairs = ids[pos] << 32 | ids[next_pos[pos]]
            indices = np.searchsorted(self._pairs, pairs)
            ranks = np.where(
                self._pairs[indices] == pairs, self._pair_ranks[indices], NO_TOKEN
            )
            return ranks << 32 | pos

        queue = get_priority(positions)
        while True:
            best = np.minimum.reduceat(queue, sentinels)
            best = best[best >> 32 != NO_TOKEN]
            if not len(best):
                valid = ids != NO_TOKEN
                return pack(
                    lengths_to_offsets(valid)[sentinels], ids[valid].astype(PACKED_ID)
                )
            left = best & 0xFFFFFFFF
            right = next_pos[left]
            ids[left], ids[right], queue[right] = best >> 32, NO_TOKEN, NO_TOKEN << 32
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            queue[left], queue[prev_pos[left]] = get_priority(left), get_priority(
                prev_pos[left]
            )

    def _merge_long(self, piece: bytes) -> bytes:
        ids = [
            NO_TOKEN,
            *self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(),
            NO_TOKEN,
        ]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))

        def get_priority(pos: int) -> int:
            return (
                self._joined.get(ids[pos] << 32 | ids[next_pos[pos]], NO_TOKEN) << 32
                | pos
            )

        heap = sorted(map(get_priority, range(len(ids) - 1)))
        while (best := heapq.heappop(heap)) >> 32 != NO_TOKEN:
            left = best & 0xFFFFFFFF
            if best == get_priority(left):
                right = next_pos[left]
                ids[left], ids[right] = best >> 32, NO_TOKEN
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                heapq.heappush(heap, get_priority(left))
                heapq.heappush(heap, get_priority(prev_pos[left]))
        return np.array(
            [token for token in ids if token != NO_TOKEN], PACKED_ID
        ).tobytes()

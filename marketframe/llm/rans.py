"""A static range asymmetric numeral system (Duda, 2013) with interleaved lanes (Giesen, 2014).

A block's token ids are assigned round-robin to lanes that share one stream of 32-bit words, so each
step is vectorized across all lanes. At regular intervals the encoder records a checkpoint: the lane
states, the stream offset and a checksum of the ids that follow. The decoder processes all required
segments in parallel, each from its own checkpoint.
"""

import math
import zlib
from typing import NamedTuple

import numpy as np

from marketframe.llm.batches import PACKED_ID
from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

LANES = 2048
CHECKPOINT_STEPS = 512

# Renormalization keeps each lane's state within [2**31, 2**63) by writing or reading a word.
STATE_LOWER_BOUND = 2**31
STATE, WORD = np.dtype("<u8"), np.dtype("<u4")


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to its original token ids."""


class Checkpoint(NamedTuple):
    """Decoding metadata for one segment: lane states, starting word offset and CRC-32 of its ids."""

    states: bytes
    word: int
    checksum: int


class Block(NamedTuple):
    """Encoded token ids. Each block can be decoded independently, given the frequency table."""

    n_tokens: int
    lanes: int
    steps: int
    checkpoints: list[Checkpoint]
    words: bytes


def quantize(counts: np.ndarray) -> np.ndarray:
    """Scale the counts to integer frequencies that sum to a power of two.

    Every observed id gets a frequency of at least 1. These minimums use at most 1/64 of the total.
    """
    present = counts > 0
    if not present.any():
        return np.ones(1, np.int64)
    total = 2 ** max(12, int(present.sum()).bit_length() + 6)
    frequencies = (counts / counts.sum() * (total - present.sum())).astype(
        np.int64
    ) + present
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class Coder:
    """Encodes and decodes blocks using a fixed table of ``frequencies``, indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = np.asarray(frequencies).astype(STATE)
        self._firsts = np.cumsum(self._frequencies) - self._frequencies
        self._bits = int(self._frequencies.sum()).bit_length() - 1
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_of_slot = np.repeat(ids, frequencies)

    def encode(self, ids: np.ndarray) -> Block:
        """Encode a non-empty array of token ids, each of which must have a nonzero frequency."""
        if (
            ids.max() >= len(self._frequencies)
            or not (self._frequencies > 0)[ids].all()
        ):
            raise ValueError("The frequency table lacks an id of the block")
        lanes = min(LANES, math.ceil(len(ids) / CHECKPOINT_STEPS))
        segments = math.ceil(len(ids) / (lanes * CHECKPOINT_STEPS))
        steps = math.ceil(len(ids) / (lanes * segments))
        padded = np.full(
            segments * steps * lanes, self._frequencies.argmax(), PACKED_ID
        )
        padded[: len(ids)] = ids

        # rANS is last-in, first-out, so encode in reverse order and then reverse the output.
        states, words, n_words, snapshots = (
            np.full(lanes, STATE_LOWER_BOUND, STATE),
            [],
            0,
            [],
        )
        for segment in padded.reshape(segments, steps, lanes)[::-1]:
            for frequency, cumulative_frequency in zip(
                self._frequencies[segment[::-1]],
                self._firsts[segment[::-1]],
                strict=True,
            ):
                renorm_lanes = np.flatnonzero(states >= frequency << (63 - self._bits))
                words.append(states[renorm_lanes].astype(WORD))
                n_words += len(renorm_lanes)
                states[renorm_lanes] >>= 32
                quotient, remainder = np.divmod(states, frequency)
                states = (quotient << self._bits) + remainder + cumulative_frequency
            snapshots.append((states.tobytes(), n_words, zlib.crc32(segment)))
        checkpoints = [
            Checkpoint(state_bytes, n_words - remaining, crc)
            for state_bytes, remaining, crc in snapshots[::-1]
        ]
        return Block(
            len(ids), lanes, steps, checkpoints, np.concatenate(words[::-1]).tobytes()
        )

    def decode(
        self, block: Block, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode the token ids at positions ``[start, stop)`` from the segments that cover them."""
        stop = block.n_tokens if stop is None else stop
        segment_size = block.lanes * block.steps
        checkpoints = block.checkpoints[
            start // segment_size : math.ceil(stop / segment_size)
        ]
        states = np.frombuffer(b"".join(ckpt.states for ckpt in checkpoints), STATE)
        word_offsets = np.array([ckpt.word for ckpt in checkpoints], np.int64)
        lane_offsets = np.arange(len(checkpoints) + 1) * block.lanes
        # Append a padding word so a corrupt block that reads past the end fails its checksum.
        words = np.frombuffer(
            block.words + bytes(WORD.itemsize), WORD, len(block.words) // 4 + 1
        )

        segments = np.empty((len(checkpoints), block.steps, block.lanes), PACKED_ID)
        for step in range(block.steps):
            slots = states & (2**self._bits - 1)
            ids = self._id_of_slot[slots.view(np.int64)].astype(np.intp)
            segments[:, step] = ids.reshape(-1, block.lanes)
            states = (
                self._frequencies[ids] * (states >> self._bits)
                + slots
                - self._firsts[ids]
            )
            renorm_lanes = np.flatnonzero(states < STATE_LOWER_BOUND)
            splits = np.searchsorted(renorm_lanes, lane_offsets)
            n_words = splits[1:] - splits[:-1]
            indices = np.arange(len(renorm_lanes)) + np.repeat(
                word_offsets - splits[:-1], n_words
            )
            states[renorm_lanes] = states[renorm_lanes] << 32 | words.take(
                indices, mode="clip"
            )
            word_offsets += n_words
        if [zlib.crc32(ids) for ids in segments] != [
            ckpt.checksum for ckpt in checkpoints
        ]:
            raise CorruptBlockError(
                "The decoded ids do not match the block's checksums"
            )
        return segments.ravel()[start % segment_size :][: stop - start]

r"""Split texts into the pieces that byte-level BPE encodes separately, without using a regex.

The pieces are exactly the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. Each class
defines a transition function of a small finite-state machine. Function composition is associative,
so a prefix scan computes the state at every position in a few vectorized passes.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketframe.llm.batches import pack, unpack
from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

# The code points with Unicode's White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
# Contraction suffixes that may follow an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Whitespace directly before non-whitespace is LEADING if it is a plain space and LONE otherwise.
# SHORT_FORM and LONG_FORM are apostrophes before one- and two-letter contraction suffixes.
LETTER, NUMBER, SYMBOL, SPACE, LEADING, LONE, SHORT_FORM, LONG_FORM = CLASSES = range(8)
IDLE, IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, IN_SPACE, LED, ONE_LEFT, TWO_LEFT = STATES = (
    range(8)
)

# Transitions that continue the current piece, as {class: {current state: next state}}.
CONTINUE_TRANSITIONS = {
    LETTER: {
        IN_LETTERS: IN_LETTERS,
        LED: IN_LETTERS,
        TWO_LEFT: ONE_LEFT,
        ONE_LEFT: IDLE,
    },
    NUMBER: {IN_NUMBERS: IN_NUMBERS, LED: IN_NUMBERS},
    SYMBOL: {IN_SYMBOLS: IN_SYMBOLS, LED: IN_SYMBOLS},
    SPACE: {IN_SPACE: IN_SPACE},
    LEADING: {},
    LONE: {},
    SHORT_FORM: {IN_SYMBOLS: IN_SYMBOLS, LED: IN_SYMBOLS},
    LONG_FORM: {IN_SYMBOLS: IN_SYMBOLS, LED: IN_SYMBOLS},
}
# Default transitions, which start a new piece, as {class: next state}.
START_TRANSITIONS = {
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    SYMBOL: IN_SYMBOLS,
    SPACE: IN_SPACE,
    LEADING: LED,
    LONE: IDLE,
    SHORT_FORM: ONE_LEFT,
    LONG_FORM: TWO_LEFT,
}


class Pretokenizer:
    """Splits texts using precomputed character class and transition composition tables."""

    def __init__(self):
        self._classes = _classify_code_points()
        transitions = [
            tuple(CONTINUE_TRANSITIONS[c].get(s, START_TRANSITIONS[c]) for s in STATES)
            for c in CLASSES
        ]
        restarts = [(START_TRANSITIONS[c],) * len(STATES) for c in CLASSES]
        fn_ids = {
            fn: i for i, fn in enumerate(_composition_closure(transitions + restarts))
        }
        self._step = np.array([fn_ids[fn] for fn in transitions], np.uint8)
        self._restart = np.array([fn_ids[fn] for fn in restarts], np.uint8)
        self._composed = np.array(
            [[fn_ids[_compose(f, g)] for g in fn_ids] for f in fn_ids], np.uint8
        )
        self._opens = np.array(
            [[f[IDLE] not in CONTINUE_TRANSITIONS[c] for c in CLASSES] for f in fn_ids]
        )

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return all pieces as zero-copy slices of the input, and each text's piece offsets."""
        offsets, data = unpack(texts)
        if not len(data):
            return pa.array([], pa.binary()), offsets
        is_char_start = (data & 0xC0) != 0x80
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True
        is_first_char = is_text_start[:-1][is_char_start]
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        classes = self._classify(code_points, is_first_char)

        transitions = self._step[classes]
        transitions[is_first_char] = self._restart[classes[is_first_char]]
        char_starts_piece = is_first_char.copy()
        char_starts_piece[1:] |= self._opens[self._scan(transitions)[:-1], classes[1:]]

        byte_starts_piece = np.zeros(len(data), bool)
        byte_starts_piece[is_char_start] = char_starts_piece
        starts = np.flatnonzero(byte_starts_piece)
        return pack(np.append(starts, len(data)), data), np.searchsorted(
            starts, offsets
        )

    def _classify(
        self, code_points: np.ndarray, is_first_char: np.ndarray
    ) -> np.ndarray:
        """Return the class of each code point. Lookahead never crosses a text boundary."""
        classes = self._classes[code_points]
        is_space = classes == SPACE
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_first_char[1:])
        classes[last_spaces] = np.where(
            code_points[last_spaces] == ord(" "), LEADING, LONE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            pos = apostrophes[apostrophes + len(suffix) < len(code_points)]
            for offset, letter in enumerate(suffix, 1):
                pos = pos[
                    (code_points[pos + offset] == ord(letter))
                    & ~is_first_char[pos + offset]
                ]
            classes[pos] = SHORT_FORM if len(suffix) == 1 else LONG_FORM
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan of the transitions under composition.

        Adjacent pairs are composed and scanned recursively, then the even positions are filled in.
        """
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            self._composed[transitions[:-1:2], transitions[1::2]]
        )
        prefixes[2::2] = self._composed[prefixes[1:-1:2], transitions[2::2]]
        return prefixes


def _classify_code_points() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0xFFFD
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    characters = pack(np.append(starts, len(data)), data).cast(pa.string())
    classes = np.full(len(code_points), SYMBOL, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
    classes[WHITE_SPACE] = SPACE
    return classes


def _compose(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _composition_closure(transitions: list[tuple]) -> list[tuple]:
    """Return the closure of the transition functions under composition."""
    closure = set(transitions)
    while (
        new_functions := {_compose(f, g) for f in closure for g in transitions}
        - closure
    ):
        closure |= new_functions
    return sorted(closure)

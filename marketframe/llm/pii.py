"""Column functions that detect and redact PII and secrets without a shuffle.

A regular expression finds candidate spans, a validator checks them, and context words raise or
lower their scores. Every pattern runs in linear time on any input.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from marketframe.llm.batches import map_slices
from marketframe.llm.columns import sanitize_text
from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, -0.2

WORD_PATTERN = re.compile("[a-z]+")
EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"


class Span(NamedTuple):
    """A detected entity, with code point offsets (end exclusive) and a score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check for payment cards."""
    digits = _extract_digits(value)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def passes_mod97(value: str) -> bool:
    """Return whether the value has a valid IBAN length and ISO 7064 check digits."""
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _has_valid_octets(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _has_valid_phone_length(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_valid_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _has_non_alpha_chars(value: str) -> bool:
    return not value.rstrip(".").isalpha()


class Recognizer(NamedTuple):
    """The detection rule for one entity type.

    ``hint`` is an RE2 prefilter: only texts that match it are searched with ``pattern``. The span
    is the last capture group, or the whole match if there is none, extended left over any
    ``lead_in`` characters. ``supporting`` and ``doubting`` list the context words that raise and
    lower the ``score``. A ``fallback`` recognizer skips spans contained in a span found by an
    earlier recognizer.
    """

    kind: str
    hint: str
    pattern: str
    score: float
    supporting: str
    doubting: str = ""
    confirm: Callable[[str], bool] = bool
    lead_in: str = ""
    fallback: bool = False


CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex payment karte carte tarjeta"
)
PHONE_CONTEXT_WORDS = "phone telephone tel mobile cell call fax telefon"
NON_PII_CONTEXT_WORDS = "order invoice serial tracking isbn sku"

# Validated spans from the first four recognizers reach MIN_SCORE even with negative context words.
RECOGNIZERS = (
    Recognizer(
        "email",
        hint="@",
        pattern=r"@(?<=[A-Za-z0-9._%+-]@)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        supporting="email mail contact write",
        doubting="noreply placeholder",
        lead_in=EMAIL_LOCAL_PART_CHARS,
    ),
    Recognizer(
        "ip",
        hint="[0-9]",
        pattern=r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        supporting="ip address host server client login",
        doubting="version release build section",
        confirm=_has_valid_octets,
    ),
    Recognizer(
        "card",
        hint="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        supporting=CARD_CONTEXT_WORDS,
        doubting=NON_PII_CONTEXT_WORDS,
        confirm=passes_luhn,
    ),
    Recognizer(
        "phone",
        hint="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        supporting=PHONE_CONTEXT_WORDS,
        doubting=NON_PII_CONTEXT_WORDS,
        confirm=_has_valid_phone_length,
    ),
    Recognizer(
        "iban",
        hint="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?(?![A-Z]{3})[A-Z0-9]{1,3})?\b",
        score=0.8,
        supporting="iban account bank transfer konto compte cuenta",
        confirm=passes_mod97,
    ),
    Recognizer(
        "ssn",
        hint="[0-9]",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.4,
        supporting="ssn social security taxpayer",
        doubting=NON_PII_CONTEXT_WORDS,
        confirm=_is_valid_ssn,
    ),
    # The broader patterns merge adjacent numbers into a single match that fails validation.
    Recognizer(
        "adjoining_card",
        hint="[0-9]",
        pattern=r"(?<![0-9.-])(?:[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])",
        score=0.6,
        supporting=CARD_CONTEXT_WORDS,
        doubting=NON_PII_CONTEXT_WORDS,
        confirm=passes_luhn,
        fallback=True,
    ),
    Recognizer(
        "national_phone",
        hint="[0-9]",
        pattern=r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.6,
        supporting=PHONE_CONTEXT_WORDS,
        doubting=NON_PII_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "bare_phone",
        hint="[0-9]",
        pattern=r"(?<![0-9.-])[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.3,
        supporting=PHONE_CONTEXT_WORDS,
        doubting=NON_PII_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "access_key",
        hint="A[KS]IA",
        pattern=r"\bA[KS]IA[A-Z0-9]{16}\b",
        score=0.6,
        supporting="key access credentials",
        doubting="placeholder",
    ),
    Recognizer(
        "secret",
        hint="[=:]",
        pattern=r"""(?i)(?:passw(?:or)?d|secret|token|api_?key)["']? ?[=:] ?["']?([^\s"',;]{8,})""",
        score=0.6,
        supporting="login user auth credentials",
        doubting="placeholder",
        confirm=_has_non_alpha_chars,
        fallback=True,
    ),
)

SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


def find_pii(
    text: Column | str,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return an array of :class:`Span` structs for the full text, ordered by recognizer and start.

    Spans of the same kind never overlap; spans of different kinds may. Null or empty text yields an
    empty array. Rows are processed independently, so duplicates and other columns have no effect.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, _, spans in _scan_texts(texts, min_score, recognizers):
            spans_by_row[row] = spans
        return pa.array(spans_by_row, pa.list_(SPAN_TYPE))

    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    )
    return map_slices(sanitize_text(text), detect_batch, return_type)


def redact_pii(
    text: Column | str,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Replace each span detected by :func:`find_pii` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the placeholder of the first span, or the longest on a tie.
    Text with no detected spans, including null, is returned unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, value, spans in _scan_texts(texts, min_score, recognizers):
            redacted[row] = _redact_spans(value, spans)
        return pa.array(redacted, pa.string())

    return coalesce(map_slices(sanitize_text(text), redact_batch, "string"), text)


def _scan_texts(
    texts: pa.Array, min_score: float, recognizers: Sequence[Recognizer]
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and spans for each text with at least one detected span."""
    hints = {recognizer.hint for recognizer in recognizers}
    hint_masks = {
        hint: np.asarray(pc.match_substring_regex(texts, hint)) for hint in hints
    }
    for row in np.flatnonzero(np.any(list(hint_masks.values()), axis=0)):
        text, detected = texts[row].as_py(), []
        for recognizer in recognizers:
            if hint_masks[recognizer.hint][row]:
                spans = [
                    span
                    for span in _recognize(text, recognizer)
                    if span.score >= min_score
                ]
                detected += (
                    _drop_contained_spans(spans, detected)
                    if recognizer.fallback
                    else spans
                )
        if detected:
            yield row, text, detected


def _recognize(text: str, recognizer: Recognizer) -> Iterator[Span]:
    prev_end = 0
    for match in re.finditer(recognizer.pattern, text):
        start, end = match.span(match.lastindex or 0)
        if recognizer.lead_in:
            if start == prev_end:
                continue
            start = prev_end + len(text[prev_end:start].rstrip(recognizer.lead_in))
        prev_end = end
        if recognizer.confirm(text[start:end]):
            yield Span(
                recognizer.kind, start, end, _score_match(text, start, end, recognizer)
            )


def _score_match(text: str, start: int, end: int, recognizer: Recognizer) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(WORD_PATTERN.findall(context.lower()))
    boosted = not words.isdisjoint(recognizer.supporting.split())
    penalized = not words.isdisjoint(recognizer.doubting.split())
    return round(
        min(1.0, max(0.0, recognizer.score + SUPPORT * boosted + DOUBT * penalized)), 6
    )


def _drop_contained_spans(spans: list[Span], existing_spans: list[Span]) -> list[Span]:
    sorted_spans = sorted(existing_spans, key=lambda span: span.start)
    starts = [span.start for span in sorted_spans]
    max_ends = list(accumulate((span.end for span in sorted_spans), max, initial=0))
    return [
        span for span in spans if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])

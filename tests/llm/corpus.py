"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Hashable, Sequence

from tokenizers import Tokenizer

from marketframe.llm.jobs import WORD_TOKENIZER_FILE, get_tokenizer_path

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "ids",
    "key",
    "length",
    "rank",
    "bucket",
    "fingerprint",
    "a.b",
)

SYLLABLES = "ba ke li mo nu ra se ti vo zu qué schö".split()
STOPWORDS = "the a is of and to in was".split()


def make_clean_text(seed: int, num_words: int) -> str:
    """Generate text from random syllables, with an English stopword as every third word."""
    rng = random.Random(seed)
    words = (
        (
            rng.choice(STOPWORDS)
            if i % 3 == 0
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        for i in range(num_words)
    )
    return " ".join(words)


def make_low_quality_text(seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, pipe-delimited or one repeated word."""
    words = make_clean_text(seed, 80).split()
    variants = [
        "!! ".join(words).upper(),
        "### ".join(words),
        " | ".join(words),
        f"{words[1]} " * 80,
    ]
    return variants[seed % len(variants)]


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (5, None),
        (6, ""),
        (7, " \n\t"),
        (8, make_clean_text(8, 40)),
        (8, make_clean_text(8, 40)),
        (9, make_clean_text(9, 30)),
        (9, make_clean_text(10, 30)),
        (None, make_clean_text(11, 20)),
        (None, None),
        (-(2**62), make_clean_text(12, 30_000)),
    ]


def with_conflicting_columns(frame):
    """Add any ``CONFLICTING_COLUMNS`` that are not already present, plus a map column."""
    extra_cols = [
        f"'{name}' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if name not in frame.columns
    ]
    return frame.selectExpr("*", *extra_cols, "map('k', 1) AS place")


def reference_token_ids(texts: Sequence[str | None]) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def brute_force_component_ids(
    ids: Sequence[Hashable], has_edge: Callable[[int, int], bool]
) -> dict:
    """Map each ID to the smallest ID in its connected component by checking every index pair."""
    labels = list(ids)
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return dict(zip(ids, labels, strict=True))

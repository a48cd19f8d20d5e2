"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pytest

from marketframe.llm import jobs
from marketframe.llm.pii import find_pii, passes_luhn, passes_mod97, redact_pii
from tests.builders import collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_documents

CARD = "4111111111111111"
IBAN = "GB82 WEST 1234 5698 7654 32"

REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


@pytest.fixture
def apply(frame):
    def apply_to_texts(column_fn, texts: list) -> list:
        result = frame(DOCS_SCHEMA, list(enumerate(texts))).select(
            "doc_id", column_fn("text")
        )
        return [row[1] for row in sorted(result.collect())]

    return apply_to_texts


def test_checksums_reject_single_digit_errors():
    assert passes_luhn(CARD) and passes_luhn("3782-822463-10005") and passes_mod97(IBAN)
    assert not passes_luhn("0" * 12) and not passes_luhn("0" * 20)
    for value, is_valid in ((CARD, passes_luhn), (IBAN, passes_mod97)):
        for digit in re.finditer("[0-9]", value):
            wrong_digit = str((int(digit[0]) + 1) % 10)
            assert not is_valid(
                value[: digit.start()] + wrong_digit + value[digit.end() :]
            )


def test_job_matches_reference_patterns(spark, corpus_dir, scattered):
    fragments = [*"a@@...--++ ()é😀1", "25", "256", "007", "x.y", "1.2.3"]
    fragments += [CARD, "+44 20", "version "]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1000)]
    expected = []
    for doc_id, text in enumerate(texts):
        spans_by_kind = {
            kind: [
                match.span()
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        }
        serialized = ",".join(
            f"{kind}:{start}:{end}"
            for kind, spans in spans_by_kind.items()
            for start, end in spans
        )
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((doc_id, *map(len, spans_by_kind.values()), digest, serialized))
    actual = collect_sorted_rows(
        jobs.personal_data_report(spark, corpus_dir(documents=list(enumerate(texts))))
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        row[-1].startswith(ref[-1]) for row, ref in zip(actual, expected, strict=True)
    )
    assert all(sum(row[column] for row in expected) > 5 for column in range(1, 5))


def test_context_words_adjust_confidence_score(apply):
    cases = {
        "10.0.0.1": [("ip", 0.7)],
        "the Server at 10.0.0.1": [("ip", 1.0)],
        "version 10.0.0.1": [("ip", 0.5)],
        "123-45-6789": [],
        "SSN: 123-45-6789": [("ssn", 0.7)],
        "SSN: 666-45-6789": [],
        "order (212) 555-0142": [],
        "call 212-555-0142": [("bare_phone", 0.6)],
        f"to {IBAN} EUR": [("iban", 0.8)],
        f"bank {IBAN[:-1]}3": [],
    }
    actual = apply(find_pii, list(cases))
    assert [[(span.kind, span.score) for span in spans] for spans in actual] == list(
        cases.values()
    )


def test_redacts_overlapping_spans_and_preserves_other_text(apply):
    cases = {
        None: None,
        "": "",
        "Nothing in 2024, version 2.0; token: unchanged.": None,
        "😀 ann@mail.example.org, 10.0.0.1.": "😀 <EMAIL>, <IP>.",
        f"{CARD}@10.0.0.1!": "<EMAIL>!",
        f"+1 (212) 555-0142 {CARD}": "<NATIONAL_PHONE> <ADJOINING_CARD>",
        "+1 (212) 555-0142": "<PHONE>",
        'password=made-up-1 token = "made-up-2"': 'password=<SECRET> token = "<SECRET>"',
        "AKIA" + "MADEUP00" * 2: "<ACCESS_KEY>",
    }
    assert apply(redact_pii, list(cases)) == [
        redacted or text for text, redacted in cases.items()
    ]


def test_scans_long_adversarial_inputs_in_linear_time(apply):
    fragments = ("a", "1", "1 ", "1.", "+1", "a@", "+1 (", "token=", "AB12")
    texts = [fragment * 100_000 + " ann@example.org" for fragment in fragments]
    email_ends = [
        [s.end for s in spans if s.kind == "email"] for spans in apply(find_pii, texts)
    ]
    assert email_ends == [[len(text)] for text in texts]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_report_includes_every_row(spark, corpus_dir, rows):
    report = jobs.personal_data_report(spark, corpus_dir(documents=rows))
    expected = [(doc_id, 0, "") for doc_id, _ in rows]
    assert sorted(
        collect_sorted_rows(report, "doc_id", "n_ip", "spans"), key=str
    ) == sorted(expected, key=str)

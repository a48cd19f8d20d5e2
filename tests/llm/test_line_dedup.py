"""Tests for line deduplication against a brute-force pairwise reference."""

import random

import pytest

from marketframe.llm import jobs, staging
from marketframe.llm.line_dedup import dedup_lines
from tests.builders import collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, make_clean_text, with_conflicting_columns


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(row[-1] + 1, prev[j + 1] + 1, prev[j] + (left_char != right_char))
            )
    return row[-1]


def brute_force_line_dedup(rows: list[tuple], max_edits: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        kept_lines = []
        for line in text.split("\n"):
            stripped = line.strip()
            candidates = (
                other for other in seen if abs(len(other) - len(stripped)) <= max_edits
            )
            if not stripped or all(
                edit_distance(stripped, other) > max_edits for other in candidates
            ):
                kept_lines.append(line)
            seen |= {stripped} - {""}
        result.append((doc_id, "\n".join(kept_lines)))
    return result


def make_near_duplicate_line_docs(seed: int) -> list[tuple]:
    """Generate documents by applying a few random edits to base lines of varying lengths."""
    rng = random.Random(seed)
    base_lines = [
        "".join(rng.choices("abé😀 ", k=size))
        for size in (1, 2, 5, 8, 9, 16, 17, 24, 33)
    ]

    def make_line() -> str:
        text = rng.choice(base_lines)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "é"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    return [
        (doc_id, "\n".join(make_line() for _ in range(5)))
        for doc_id in rng.sample(range(999), 60)
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(frame, scattered, max_edits):
    rows = make_near_duplicate_line_docs(max_edits)
    result = dedup_lines(frame(DOCS_SCHEMA, rows), max_edits)
    assert collect_sorted_rows(result, "doc_id", "text") == brute_force_line_dedup(
        rows, max_edits
    )


def test_handles_edge_case_rows_long_lines_and_extra_columns(frame):
    long_line = make_clean_text(1, 40_000)
    rows = [
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, "first line\n\n \nfirst line\r\nlast", "first line\n\n \nlast", 2, 1),
        (3, "first line\n\n \nfirst line\r\nlast", "first line\n\n \nlast", 2, 1),
        (4, "  First line", "", 0, 1),
        (5, long_line, long_line, 1, 0),
        (
            6,
            f"{long_line[:9999]}#{long_line[9999:]}\n#{long_line}#",
            f"#{long_line}#",
            1,
            1,
        ),
        (None, "last\nunseen", "unseen", 1, 1),
    ]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, [row[:2] for row in rows]))
    result = dedup_lines(docs.selectExpr("*", "'stale' AS lines_kept"))
    actual = collect_sorted_rows(
        result, "doc_id", "text", "lines_kept", "lines_removed"
    )
    assert actual == [(row[0], *row[2:]) for row in (rows[-1], *rows[:-1])]
    assert result.columns == [*docs.columns, "lines_kept", "lines_removed"]
    assert set(collect_sorted_rows(result, "row", "`a.b`")) == {("row", "a.b")}


def test_deduplicates_lines_across_rows_with_same_id(frame):
    result = dedup_lines(
        frame(DOCS_SCHEMA, [(1, "shared\nalpha"), (1, "shared\nomega")]), 0
    )
    lines = [
        line
        for (text,) in collect_sorted_rows(result, "text")
        for line in text.split("\n")
    ]
    assert sorted(lines) == ["alpha", "omega", "shared"]


def test_job_handles_empty_input_and_avoids_python_udfs(
    spark, corpus_dir, monkeypatch, capsys
):
    write_table = staging.workspace.write_table

    def explain_and_write(df, folder):
        df.explain()
        return write_table(df, folder)

    monkeypatch.setattr(staging.workspace, "write_table", explain_and_write)
    result = jobs.deduplicated_lines(spark, corpus_dir(documents=[]))
    result.explain()
    plans = capsys.readouterr().out
    assert result.isEmpty() and "levenshtein" in plans
    assert not any(
        name in plans for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )

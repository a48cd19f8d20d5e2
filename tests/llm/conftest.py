"""Fixtures for the corpus operators."""

from collections.abc import Callable

import pytest

from tests.llm.corpus import DOCS_SCHEMA, with_conflicting_columns

SCHEMAS = {
    "documents": DOCS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


@pytest.fixture
def corpus_dir(frame, tmp_path) -> Callable[..., str]:
    """Return a factory that writes tables with conflicting columns and returns their directory."""

    def write_corpus(**tables) -> str:
        for name, rows in tables.items():
            table = with_conflicting_columns(frame(SCHEMAS[name], rows))
            table.write.parquet(str(tmp_path / "corpus" / f"{name}.parquet"))
        return str(tmp_path / "corpus")

    return write_corpus

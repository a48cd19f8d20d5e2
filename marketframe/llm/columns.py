"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    xxhash64,
)

from marketframe.functions.numeric import integer_divide
from marketframe.llm.batches import PACKED_ID


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def document_key() -> Column:
    """Build a non-null composite key that identifies documents despite null or duplicate ids.

    Keys sort by id (nulls last), then by text hash. Rows with the same id and text are treated as
    the same document.
    """
    missing_id = col("doc_id").isNull().alias("missing_id")
    return struct(missing_id, "doc_id", xxhash64(sanitize_text()).alias("text_hash"))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the ``document`` key and nest the input columns in ``row`` to avoid name collisions."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return integer_divide(octet_length(ids), PACKED_ID.itemsize)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every element processed by a lambda in ``body``.
    """
    return transform(array(value), lambda x: body(x))[0]

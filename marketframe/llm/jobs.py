"""Predefined corpus jobs. Each takes a Spark session and a data directory and returns a DataFrame.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each at ``<name>.parquet``. Tokenizer
files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.

The jobs report lengths and checksums rather than large values, so that runs can be audited and
compared. The underlying operators return the full values.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
    transform,
)

from marketframe.llm.byte_bpe import ByteBpe
from marketframe.llm.columns import token_count
from marketframe.llm.html_extraction import extract_main_text
from marketframe.llm.importance import (
    ImportanceModel,
    calibrate_sample_size,
    resample,
    compute_importance_weights,
)
from marketframe.llm.line_dedup import dedup_lines
from marketframe.llm.neighbours import nearest_neighbours
from marketframe.llm.packing import assign_slots, cut_pieces
from marketframe.llm.pii import find_pii
from marketframe.llm.simhash import simhash_groups
from marketframe.llm.spotsigs import spotsig_groups
from marketframe.llm.token_files import read_token_files, write_token_files
from marketframe.llm.tokenizer import DocumentTokenizer
from marketframe.workspace import new_folder

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# End-of-document token ids for token files and packed sequences.
FILE_END_ID, SEQUENCE_END_ID = 2, 0

COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def resample_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Resample the documents toward those whose ``quality`` label is 1. Null labels are ignored."""
    quality_labels = labels.select("doc_id", (col("quality") == 1).alias("good"))
    weights = compute_importance_weights(
        docs, ImportanceModel.fit(docs, quality_labels.filter("good"))
    )
    return resample(weights, calibrate_sample_size(weights, quality_labels))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return checksums of both results."""
    bpe = ByteBpe(spark, get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.encode("text")["ids"].alias("ids")).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one edit of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files; read back each document's offset, length and checksum."""
    folder = output_dir or new_folder(spark, "tokens")
    tokenizer = DocumentTokenizer(
        spark, get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), FILE_END_ID
    )
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer, folder)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with its checksum and its position in a training sequence."""
    path = get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    pieces = cut_pieces(docs, DocumentTokenizer(spark, path, SEQUENCE_END_ID))
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return assign_slots(with_checksums, ("doc_id", "piece", "ids_crc32"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts of the main kinds."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return docs.select("doc_id", find_pii("text").alias("found")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of documents with matching spot signatures."""
    return spotsig_groups(read_table(spark, data_dir, "documents"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, count: int = 20, query_every: int = 20
) -> DataFrame:
    """Find nearest neighbours among all vectors for each id divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0), count
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample by quality and return each document's importance weight, rank and ``keep`` flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_quality(docs, labels).select(
        "document.doc_id", "log_weight", "rank", "keep"
    )

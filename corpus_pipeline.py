"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a Spark session, the previous stage's output and the input data directory.
Results are materialized to shared storage, so losing an executor does not recompute earlier stages.
All stages except the last preserve the input columns. Null, duplicate and tie handling follows the
underlying operators, and empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from marketframe.llm import jobs
from marketframe.llm.importance import kept_rows
from marketframe.llm.line_dedup import dedup_lines
from marketframe.llm.packing import pack_documents
from marketframe.llm.pii import redact_pii
from marketframe.llm.simhash import drop_near_duplicates
from marketframe.llm.staging import scratch_tables, stage
from marketframe.llm.tokenizer import DocumentTokenizer
from marketframe.session import build_session
from marketframe.workspace import temporary_stages


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents similar to those labelled high quality, dropping null and blank texts."""
    return kept_rows(
        docs, jobs.resample_by_quality(docs, jobs.read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line, and drop documents whose lines were all removed."""
    deduped = dedup_lines(
        docs.select("doc_id", "text", _row_with_empty_text(docs).alias("rest"))
    )
    retained = deduped.filter((col("lines_kept") > 0) | (col("lines_removed") == 0))
    rows = retained.select(col("rest").withField("text", col("text")).alias("row"))
    return _update_char_counts(rows.select("row.*"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping a single row for the first document in each cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders. No rows are dropped."""
    return _update_char_counts(docs.withColumn("text", redact_pii("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning chunks with their token ids and sequence positions."""
    path = jobs.get_tokenizer_path(jobs.WORD_TOKENIZER_FILE)
    return pack_documents(docs, DocumentTokenizer(spark, path, jobs.SEQUENCE_END_ID))


PIPELINE_STAGES = [
    ("quality", select_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    with scratch_tables(spark) as save:
        for _, cleaning_stage in cleaning_stages:
            with temporary_stages(spark):
                docs = save(cleaning_stage(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))


def _row_with_empty_text(docs: DataFrame) -> Column:
    return struct(docs["*"]).withField("text", lit(""))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves the document schema and keeps `n_chars` in sync with the text. See each stage's operator for how it
handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, struct

from lotstar.llm.lines import dedup_lines
from lotstar.llm.queries import (
    MIN_QUALITY,
    build_quality_model,
    read_corpus_table,
    build_training_pieces,
)
from lotstar.llm.repeats import remove_repeats
from lotstar.llm.simhash import drop_near_duplicates
from lotstar.llm.steps import materialize_step
from lotstar.operators.reshape import with_fenced_column
from lotstar.session import build_session
from lotstar.sources.scratch import scratch_scope

_IS_BLANK = r"(NOT nvl(text, '') RLIKE '\\S')"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`."""
    scored = build_quality_model(spark, sf_dir).score(
        docs.selectExpr("doc_id", "text", "struct(*) AS document")
    )
    return scored.filter(col("score") >= MIN_QUALITY).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents that become blank."""
    return _unwrap_documents(dedup_lines(_wrap_documents(docs), max_edits=2))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and drop documents that become blank."""
    deduped = remove_repeats(_wrap_documents(docs), min_bytes=50, whole_characters=True)
    return _unwrap_documents(
        deduped.withColumn("text", expr("if(text IS NULL, NULL, string(kept))"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, returning one row per piece with its ids."""
    return build_training_pieces(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("suffix_array_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    return _run_stages(spark, sf_dir, PIPELINE_STAGES)


def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run the stages in order, releasing each stage's input and scratch tables once its output is written."""
    if not stages:
        return read_corpus_table(spark, sf_dir)
    *upstream, (_, stage_fn) = stages
    with scratch_scope():
        return materialize_step(
            stage_fn(spark, _run_stages(spark, sf_dir, upstream), sf_dir), lasting=True
        )


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the other columns in `document` so operators cannot overwrite them."""
    metadata = struct("*").withField("text", lit("")).alias("document")
    return docs.select("doc_id", "text", metadata, expr(f"{_IS_BLANK} AS was_blank"))


def _unwrap_documents(df: DataFrame) -> DataFrame:
    """Restore the document schema with the updated `text`, dropping documents that became blank."""
    df = with_fenced_column(
        df.withColumnRenamed("text", "new_text"), "text", "new_text"
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in (doc_schema := df.schema["document"].dataType).names:
        document = document.withField(
            "n_chars", length("text").cast(doc_schema["n_chars"].dataType)
        )
    return (
        df.filter(f"was_blank OR NOT {_IS_BLANK}")
        .select(document.alias("document"))
        .select("document.*")
    )


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.target)

"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotstar.llm.chunks import read_vocabulary
from lotstar.llm.forest import nearest_neighbours
from lotstar.llm.licenses import scan_licenses, train_license_model
from lotstar.llm.lines import dedup_lines
from lotstar.llm.near_vectors import group_similar_vectors
from lotstar.llm.packing import pack_documents
from lotstar.llm.pieces import SentencePieceModel, encode_pieces
from lotstar.llm.quality import QualityModel, train_quality_model
from lotstar.llm.repeats import remove_repeats
from lotstar.llm.simhash import group_by_simhash
from lotstar.llm.tokens import TextTokenizer

MIN_QUALITY = 0.3
_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
_END_OF_DOCUMENT_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on 80% of the labels, holding out the other 20% for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {_IS_HELD_OUT}"
    )
    return train_quality_model(read_corpus_table(spark, data_dir), train_labels)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 2,048 word-level tokens and add a checksum of each segment's token ids."""
    tokenizer = TextTokenizer(read_vocabulary("word_bpe_49k.json", tokenizer_dir))
    return pack_documents(
        docs, tokenizer, _END_OF_DOCUMENT_ID, capacity=2048
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining bytes."""
    return remove_repeats(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    scored = build_quality_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    prediction_expr = f"int(score >= {MIN_QUALITY}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "score", prediction_expr
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line; return the remaining text and removals per document."""
    deduplicated = dedup_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), max_edits=2
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "size(removed_lines) AS n_removed", "removed_lines", "text"
    )


def group_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity >= 0.98 within each label, and flag the first of each group as `kept`."""
    groups = group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        min_cosine=0.98,
        within="label",
    )
    return groups.selectExpr("*", "vec_id <=> component_id AS kept")


def encode_and_decode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the 32k SentencePiece model; return hashes of the token ids and decoded text."""
    model = SentencePieceModel(read_vocabulary("piece_bpe_32k.model"))
    return encode_pieces(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        model,
        and_decode=True,
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def group_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of four-word shingles differ in at most four bits."""
    groups = group_by_simhash(
        read_corpus_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each segment's position, without its token ids."""
    return build_training_pieces(read_corpus_table(spark, data_dir)).drop("ids")


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families declared in each document."""
    docs = read_corpus_table(spark, data_dir)
    return scan_licenses(docs, train_license_model(docs))

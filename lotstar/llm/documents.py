"""Helpers for the text operators' input schema: an integer `doc_id`, a `text` column and any additional columns.

Null text is treated as empty. Ids need not be unique, so results are joined back on the id and a hash of the text.
Input columns are nested in a struct to avoid name collisions with intermediate columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lotstar.operators.joins import lookup

DOCUMENT_KEY = ("doc_id", "variant")


def key_documents(docs_df: DataFrame) -> DataFrame:
    """Select the document key, the non-null `text` and a `row` struct containing all input columns."""
    return docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "hash(coalesce(string(text), '')) AS variant",
        "coalesce(string(text), '') AS text",
        "struct(*) AS row",
    )


def join_findings(rows: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join keyed rows to per-document results. Each text is shuffled only once, inside its `row` struct."""
    joined_df = lookup(
        rows.select(*DOCUMENT_KEY, "row"), results_df, DOCUMENT_KEY, "left"
    )
    return joined_df.selectExpr("*", "coalesce(string(row.text), '') AS text")


def restore_with_results(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and add the result columns, replacing any with the same name."""
    row = col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return rows.select(row.alias("row")).select("row.*")

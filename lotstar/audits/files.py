"""Validate incoming files before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lotstar.operators.joins import lookup
from lotstar.operators.sizing import repartition_small_input
from lotstar.schema import EXTRACT_COLUMNS
from lotstar.sources.csv_files import with_validation_status
from lotstar.sources.scratch import materialize

_EXPECTED_HEADER = rf"(?i)\A\ufeff?{','.join(EXTRACT_COLUMNS)}(?:\r?\n|\z)"


def check_files(files: DataFrame) -> DataFrame:
    """Validate each file's structure and header, and identify duplicates of earlier files.

    File contents are read once and compared by SHA-256, so only the digests are shuffled.
    """
    validated = materialize(
        with_validation_status(
            repartition_small_input(files.select("file_id", "content")),
            len(EXTRACT_COLUMNS),
        ).selectExpr(
            "file_id",
            "status",
            "records",
            f"nvl(content RLIKE r'{_EXPECTED_HEADER}', false) AS header_matches",
            "unhex(sha2(nullif(content, ''), 256)) AS digest",
        )
    )
    originals = validated.groupBy("digest").agg(
        F.min("file_id").alias("original"), count("*").alias("deliveries")
    )
    return lookup(
        validated, originals.filter("deliveries > 1"), ["digest"], "left"
    ).selectExpr(
        "file_id",
        "status",
        "records",
        "header_matches",
        "nullif(original, file_id) AS copy_of",
    )

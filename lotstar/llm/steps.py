"""Helpers for corpus job steps: run Arrow functions on executors and materialize results to shared storage."""

from __future__ import annotations

import io
import sys
import threading
from collections.abc import Callable, Iterator
from contextvars import Context
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotstar.session import session_settings
from lotstar.sources.folders import Folder
from lotstar.sources.scratch import materialize, scratch_folder

type Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "lotstar-tasks.zip"
_BATCH_BYTES = 4 * 2**20
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package so that executors do not need it installed."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over large rows, such as files, passing the fields as arguments and limiting output batch size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    def process_partition(batches: Batches) -> Batches:
        buffer, buffer_bytes = [], 0
        for fields in (fields for batch in batches for fields in zip(*batch.columns)):
            for output_row in func(*(field.as_py() for field in fields)):
                buffer.append(output_row)
                buffer_bytes += sum(map(sys.getsizeof, output_row))
                if buffer_bytes >= _BATCH_BYTES:
                    yield to_record_batch(buffer)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return map_batches(df, process_partition, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function from this package as an Arrow UDF. Columns not passed to the UDF stay in the JVM."""
    _ship_package(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return arrow_udf(apply, return_type)


def materialize_step(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize a step and delete its shuffle files immediately, so a job only needs disk for its largest step."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, lasting)


def _ship_package(spark: SparkSession) -> None:
    with _ship_lock:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
        # Executors may be added at any time, so create the folder outside any scratch scope.
        folder = Folder(spark, Context().run(scratch_folder, spark, "code"))
        folder.create_file(_ARCHIVE_NAME, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder / _ARCHIVE_NAME)

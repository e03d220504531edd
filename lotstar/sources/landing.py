"""Write files delivered as table rows to a landing folder, so that they can be loaded like any other files.

A landing folder always has two entries: the data files, and a manifest table that maps each delivery to its file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lotstar.operators.joins import lookup
from lotstar.operators.reshape import union_all
from lotstar.session import shuffle_partitions
from lotstar.sources import csv_files
from lotstar.sources.folders import Folder

_FILES = "files"
_DELIVERIES = "deliveries.parquet"
_LANDED_COLUMNS = (
    "file_id bigint, file_name string, received_at timestamp_ntz, task int, turn int"
)
_DELIVERY_COLUMNS = f"{_LANDED_COLUMNS}, status string"
# File names encode the writer's partition ID (`task`) and the zero-based file index within that partition (`turn`).
_TASK_ID_EXPR = r"int(regexp_extract(file_name, r'/part-(\d+)-[^/]*\z')) AS task"
_FILE_INDEX_EXPR = r"int(regexp_extract(file_name, r'c(\d+)\.txt\z')) AS turn"


def land_files(files_df: DataFrame, folder: str) -> None:
    """Write each non-empty `content` from the executors as a file under a new folder, on any file system."""
    target = Folder(files_df.sparkSession, folder)
    local_path = target.mounted_path()
    landed_df = (
        _write_directly(files_df, Path(local_path, _FILES))
        if local_path
        else _write_through_hadoop(files_df, target / _FILES)
    )
    status = "nvl2(content, 'empty', 'missing') AS status"
    no_content_df = files_df.filter("nvl(content, '') = ''").selectExpr(
        *csv_files.FILE_METADATA_COLUMNS, status
    )
    union_all([landed_df, no_content_df]).write.parquet(target / _DELIVERIES)


def read_deliveries(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read a folder with `csv_files.read_folder`, restoring the original file metadata if it is a landing folder."""
    source = Folder(spark, folder)
    if not source.has(_DELIVERIES):
        return csv_files.read_folder(spark, folder, columns)
    manifest_df = spark.read.schema(_DELIVERY_COLUMNS).parquet(source / _DELIVERIES)

    def restore_file_metadata(df: DataFrame) -> DataFrame:
        keyed_df = df.selectExpr(
            f"* EXCEPT ({', '.join(csv_files.FILE_METADATA_COLUMNS)})",
            _TASK_ID_EXPR,
            _FILE_INDEX_EXPR,
        )
        return lookup(
            keyed_df, manifest_df.drop("status"), ["task", "turn"], "left"
        ).select(*df.columns)

    parsed_df = csv_files.read_folder(
        spark, source / _FILES, columns, identify=restore_file_metadata
    )
    no_content_df = manifest_df.filter("status IS NOT NULL").drop("task", "turn")
    return union_all(
        [parsed_df.filter("status IS DISTINCT FROM 'empty'"), no_content_df]
    )


def _repartition_deliveries(files_df: DataFrame, *columns: str) -> DataFrame:
    """Partition and sort the non-empty deliveries deterministically, regardless of which `columns` are selected."""
    df = files_df.filter("content != ''").selectExpr(
        *csv_files.FILE_METADATA_COLUMNS, "xxhash64(content) AS content_hash", *columns
    )
    partitioned_df = df.repartition(
        shuffle_partitions(files_df.sparkSession), "file_id"
    )
    return partitioned_df.sortWithinPartitions(
        *csv_files.FILE_METADATA_COLUMNS, "content_hash"
    ).drop("content_hash")


def _write_directly(files_df: DataFrame, folder: Path) -> DataFrame:
    """Return manifest rows that write the files when evaluated. `folder` must be mounted on every executor.

    This avoids Hadoop's per-file overhead: a checksum file, up to two `chmod` processes, and renaming both files on
    the driver. Writes are atomic and idempotent: a file is renamed once complete, and a retry writes the same bytes.
    """
    folder.mkdir(parents=True)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, num_written = TaskContext.get(), 0
        partition_id = context.partitionId()
        temp_path = folder.with_name(f"_draft-{context.taskAttemptId()}")
        for batch in batches:
            file_indices = range(num_written, num_written + len(batch))
            for file_index, content in zip(file_indices, batch["content"]):
                temp_path.write_bytes(content.as_buffer())
                temp_path.replace(
                    folder / f"part-{partition_id:05d}-c{file_index:03d}.txt"
                )
            num_written += len(batch)
            manifest = batch.drop_columns("content").append_column(
                "task", pa.array([partition_id] * len(batch), pa.int32())
            )
            yield manifest.append_column("turn", pa.array(file_indices, pa.int32()))

    return _repartition_deliveries(files_df, "binary(content) AS content").mapInArrow(
        write_partition, _LANDED_COLUMNS
    )


def _write_through_hadoop(files_df: DataFrame, folder: str) -> DataFrame:
    """Write the files and return manifest rows with each delivery's partition ID (`task`) and file index (`turn`).

    Spark's text writer appends a line feed to every file, so a trailing line feed is stripped first. A trailing bare
    carriage return is doubled so that it is not absorbed into the appended line ending.
    """
    content = (
        r"CASE right(content, 1) WHEN '\n' THEN left(content, length(content) - 1)"
        r" WHEN '\r' THEN content || '\r' ELSE content END AS content"
    )
    _repartition_deliveries(files_df, content).select("content").write.option(
        "maxRecordsPerFile", 1
    ).text(folder, compression="none")
    file_index = f"int(monotonically_increasing_id() % {2**33}) AS turn"
    return _repartition_deliveries(files_df).selectExpr(
        "*", "spark_partition_id() AS task", file_index
    )

"""Replay a stored table through a streaming job, for testing or backfilling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lotstar.operators.sizing import repartition_small_input
from lotstar.sources.folders import Folder
from lotstar.sources.scratch import scratch_folder
from lotstar.streaming.sink import MicroBatchLoadJob


def replay(
    df: DataFrame,
    job_factory: Callable[[DataFrame], MicroBatchLoadJob],
    batches: int = 3,
) -> None:
    """Stream `df` through a job in about `batches` micro-batches, stopping and restarting after the first.

    Rows are bucketed by hash, so they arrive out of order, simulating late data.
    """
    spark = df.sparkSession
    folder = Folder(spark, scratch_folder(spark, "replay"))
    bucketed_df = repartition_small_input(df).selectExpr(
        "*", f"pmod(xxhash64(*), {batches}) AS wave"
    )
    bucketed_df.write.partitionBy("wave").parquet(folder / "waiting")
    files_per_batch = max(
        folder.count(f"waiting/wave={bucket}/*.parquet") for bucket in range(batches)
    )
    buckets = [
        bucket for bucket in range(batches) if folder.has(f"waiting/wave={bucket}")
    ]

    for run_buckets in filter(None, (buckets[:1], buckets[1:])):
        for bucket in run_buckets:
            folder.move(f"waiting/wave={bucket}", f"inbox/{bucket}")
        reader = spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        job_factory(
            reader.parquet(folder / "inbox", recursiveFileLookup=True)
        ).catch_up()

"""Broadcast and repartitioning heuristics that use file sizes without triggering a Spark job."""

from pyspark.sql import DataFrame

# A scan with at least this many bytes per core already splits into enough tasks.
_SMALL_INPUT_BYTES_PER_CORE = 16 * 2**20
# Partitions smaller than this are not worth the task overhead.
_MIN_TASK_BYTES = 64 * 2**10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large for sources of unknown size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def file_count(df: DataFrame) -> int:
    """Return the number of input files for `df`."""
    return len(df._jdf.inputFiles())


def input_files(df: DataFrame) -> list[str]:
    """Return `DataFrame.inputFiles`, fetched from the JVM in one call rather than one call per path."""
    joined_paths = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).mkString("\n")
    return joined_paths.split("\n") if joined_paths else []


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files across cores before expensive per-row work. Other inputs are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if (
        2 * _MIN_TASK_BYTES <= size_bytes < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        and 0 < file_count(df) < num_cores
    ):
        return df.repartition(min(num_cores, size_bytes // _MIN_TASK_BYTES))
    return df

"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lotstar.sources.folders import TemporaryFolder

# The folders registered with each active scope, outermost first.
_scopes: ContextVar[tuple[list[TemporaryFolder], ...]] = ContextVar(
    "scratch_scopes", default=()
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this scope on exit. `lasting` folders belong to the enclosing scope."""
    folders: list[TemporaryFolder] = []
    token = _scopes.set((*_scopes.get(), folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in folders:
            folder.discard()


def scratch_folder(spark: SparkSession, purpose: str, lasting: bool = False) -> str:
    """A new folder below `spark.checkpoint.dir` that lasts as long as its scope, or without one the application."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), f"lotstar-{purpose}")
    if scopes := _scopes.get()[: -1 if lasting else None]:
        scopes[-1].append(folder)
    return folder.path


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back.

    This truncates lineage like a checkpoint, and also gives later steps column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'step', lasting)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotstar-"))
    return sc.getCheckpointDir()

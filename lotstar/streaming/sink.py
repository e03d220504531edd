"""An exactly-once sink that writes micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotstar.schema import Table
from lotstar.session import session_settings
from lotstar.sources.compaction import compact_table
from lotstar.sources.months import month_of_path, count_rows_by_month
from lotstar.sources.scratch import materialize, scratch_scope
from lotstar.sources.warehouse import Load, Warehouse, read_parquet

# Number of micro-batches between compactions of the small files that a job has appended.
BATCHES_PER_COMPACTION = 64


@dataclass(frozen=True)
class MicroBatchLoadJob:
    """Runs `write` on each micro-batch of a stream as one load, named after the job and the batch ID.

    Spark retries the last batch if it stopped before committing it. The load name is published with the data, so
    retries are idempotent. Checkpoints are stored in the warehouse folder and scoped to one generation, so after a
    full refresh the job reprocesses its stream from the beginning.
    `settings` override the session configuration for this job only.
    """

    name: str
    stream: DataFrame
    warehouse: Warehouse
    write: Callable[[Load, DataFrame], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    compact_every: int = BATCHES_PER_COMPACTION

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start from the last checkpoint. Without a `trigger_interval`, stop once all available data is processed."""
        generation = self.warehouse.current().generation
        checkpoint_path = f"_progress/{self.name}" + (
            f"-{generation}" if generation else ""
        )
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.folder / checkpoint_path)
            .foreachBatch(partial(self._publish, generation))
        )
        with session_settings(self.stream.sparkSession, self.settings):
            return (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def _publish(self, generation: int, batch_df: DataFrame, batch_id: int) -> None:
        load_prefix = f"{self.name} batch "
        load = self.warehouse.begin(f"{load_prefix}{batch_id}")
        if load.generation != generation:
            raise RuntimeError(
                f"The warehouse was refreshed while {self.name} was running. Start it again."
            )
        if load.was_published():
            # Stateful operators upstream commit their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            self.write(load, batch_df)
        if (batch_id + 1) % self.compact_every == 0:
            for table in load.tables():
                compact_table(load, table, load_prefix)
        # Only the latest batch can be retried, so prune this job's earlier batches from the load history.
        load.loads = [
            name
            for name in load.loads
            if name == load.name or not name.startswith(load_prefix)
        ]
        load.publish()


def merge_into(
    load: Load,
    table: Table,
    source_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert rows into a table. `merge_fn` must reduce existing and new rows to one per primary key.

    For a table partitioned by month, only the partitions affected by the new rows are read and rewritten.
    """
    affected_paths = load.paths(table)
    if table.month_from:
        source_df = materialize(merge_fn(source_df))
        months = {None, *count_rows_by_month(source_df, table)[table]}
        affected_paths = [
            path for path in affected_paths if month_of_path(path) in months
        ]
    load.detach(table, affected_paths)
    load.append(
        table,
        merge_fn(
            read_parquet(load.spark, table, affected_paths).unionByName(source_df)
        ),
    )

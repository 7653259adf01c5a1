"""Shared streaming utilities: landing zone sources and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from claimtide.runtime import apply_job_defaults, changed_settings, scratch_scope
from claimtide.sources.schemas import SCHEMAS
from claimtide.stores.parquet import StoredTable


@dataclass(frozen=True)
class Landing:
    """A directory that receives the Parquet files of one source table."""

    folder: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the files as a stream with the table's declared schema, oldest first."""
        reader = spark.readStream.schema(SCHEMAS[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def so_far(self, spark: SparkSession, table: str) -> DataFrame:
        """Read all files delivered so far as a batch DataFrame."""
        return spark.read.schema(SCHEMAS[table]).parquet(self.folder)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the metadata (``note``) that must be committed with its output."""

    rows: DataFrame
    note: dict

    @property
    def number(self) -> int:
        """The zero-based batch ID within the stream."""
        return self.note["batch"]

    def is_stored_in(self, table: StoredTable) -> bool:
        """Return whether the latest commit metadata of ``table`` includes this batch's metadata."""
        return self.note.items() <= table.note().items()


@dataclass(frozen=True)
class StreamState:
    """The output and checkpoint directory of a stream, and its trigger settings.

    Without ``every``, a job processes the available files and stops; the next call resumes from
    the checkpoint. With it, the job triggers at that interval until it is stopped.

    ``partitions`` overrides the session's shuffle partitions for this stream. Spark pins the
    count in the checkpoint on the first run, and each partition needs its own state store, so
    size it for the cores available to the stream rather than for the largest batch job.
    """

    folder: str
    every: timedelta | None = None
    partitions: int | None = None

    @property
    def data(self) -> str:
        """The path of the stream's output table."""
        return f"{self.folder}/data"

    def run(
        self,
        stream_df: DataFrame,
        sink: StoredTable,
        process_batch: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch`` for every micro-batch not yet committed to ``sink``.

        Spark replays a batch if the query stopped between writing output and checkpointing.
        ``process_batch`` must commit the batch's metadata with its last write to ``sink`` so
        that replays can be detected.
        """
        spark = stream_df.sparkSession
        apply_job_defaults(spark)

        def process_once(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch = MicroBatch(batch_df, {"stream": query_id, "batch": batch_id})
            if not batch.is_stored_in(sink):
                with scratch_scope(spark):
                    process_batch(batch)
            else:
                # Stateful operators commit their state only when the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_once
        )
        if self.every:
            writer = writer.trigger(
                processingTime=f"{self.every.total_seconds()} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": self.partitions} if self.partitions else {}
        )
        with changed_settings(spark, shuffle_settings):
            query = writer.start(checkpointLocation=f"{self.folder}/progress")
        query.awaitTermination()

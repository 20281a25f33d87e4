"""Write a file stream to a warehouse table, applying each micro-batch exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.raw import RawTable
from farehouse.sources.scratch import short_lived_scratch
from farehouse.sources.table import Table

# Processes a micro-batch. It must commit the given notes with its final write to the target table.
BatchHandler = Callable[[DataFrame, Mapping], None]


@dataclass(frozen=True)
class FeedConfig:
    """Trigger, batch size and compaction settings for a stream.

    ``every`` is the trigger interval, such as '1 minute'. If unset, the stream processes the
    available files and stops. ``files_per_batch`` splits a backlog into several batches. The
    stream compacts its table every ``batches_per_compaction`` batches; no other process may
    compact it while the stream is running.
    """

    files_per_batch: int | None = None
    every: str | None = None
    batches_per_compaction: int = 500

    def read(self, spark: SparkSession, source: str, table: RawTable) -> DataFrame:
        """Read a raw table's files as a stream with the configured batch size."""
        return table.stream(spark, source, self.files_per_batch)

    def run(
        self,
        stream_df: DataFrame,
        target: Table,
        handler: BatchHandler,
        mode: str = "append",
    ) -> None:
        """Pass each micro-batch to ``handler`` until the stream stops.

        Spark replays the last batch after a failure. The target commits the batch ID atomically
        with its rows, so batches that were already committed are skipped.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > target.notes.get("batch_id", -1):
                with short_lived_scratch(target.spark):
                    handler(batch_df, {"batch_id": batch_id})
                if (batch_id + 1) % self.batches_per_compaction == 0:
                    target.compact()
            else:
                # Fully consume the replayed batch so that Spark updates its state store.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{target.location}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not target.exists:
            # No files have arrived yet. Process an empty batch so readers have a table to query.
            handler(target.spark.createDataFrame([], stream_df.schema), {})


CATCH_UP = FeedConfig()

"""Read a directory of incoming files as a stream and pass each micro-batch to a handler."""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from feedlake.operators.partitioning import estimate_input_bytes
from feedlake.session import scratch_scope
from feedlake.sources import files
from feedlake.sources.table import Table
from feedlake.streaming.revisions import read_changed_rows

MicroBatchHandler = Callable[[DataFrame, str], object]
"""Processes a micro-batch, given its rows and a unique name that is stable across retries."""

_TARGET_FILE_BYTES = 32 * 2**20


@dataclass(frozen=True)
class FileStreamSource:
    """A directory of incoming Parquet files and the maximum number of files per micro-batch.

    The directory may also be a `Table`, in which case each append is streamed once it is committed.
    """

    folder: str
    files_per_increment: int = 1_000

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the files as a stream with an explicit schema, regardless of file age."""
        if Table.open(spark, self.folder):
            raise ValueError(
                f"{self.folder} is a table; its files include unfinished loads"
            )
        return self.reader(spark).schema(schema).parquet(self.folder)

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to `files_per_increment` files per trigger."""
        options = {
            "maxFilesPerTrigger": self.files_per_increment,
            "maxFileAge": "36500d",
        }
        return spark.readStream.options(**options)


def replay_as_stream(
    history_df: DataFrame, path: str, n_batches: int
) -> FileStreamSource:
    """Write historical data as a file stream source, so that a streaming job can backfill it."""
    files_per_batch = (
        math.ceil(estimate_input_bytes(history_df) / n_batches / _TARGET_FILE_BYTES)
        or 1
    )
    history_df.repartition(n_batches * files_per_batch).write.parquet(path)
    return FileStreamSource(path, files_per_batch)


def replay_in_order(
    history_df: DataFrame, order_col: str, path: str, n_batches: int
) -> Iterator[FileStreamSource]:
    """Like `replay_as_stream`, but write ascending ranges of a numeric column one at a time.

    Run the stream after each yield. Files written together are unordered, so each range forms
    exactly one micro-batch.
    """
    boundaries = history_df.approxQuantile(
        order_col, [i / n_batches for i in range(1, n_batches)], 0.01
    )
    for low, high in itertools.pairwise([-math.inf, *boundaries, math.inf]):
        history_df.filter(
            (col(order_col) > low) & (col(order_col) <= high)
        ).write.parquet(path, "append")
        yield FileStreamSource(
            path, len(files.find(history_df.sparkSession, path, "*.parquet"))
        )


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location and trigger interval of a stream.

    Without an `interval`, such as '5 minutes', the stream processes all available files and stops.
    """

    folder: str
    interval: str | None = None

    def follow(
        self,
        spark: SparkSession,
        source: FileStreamSource,
        schema: StructType,
        handler: MicroBatchHandler,
        key: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start a stream over the new rows of a directory or table.

        With a `key`, a row is emitted again whenever a day partition overwrite, such as a repair,
        changes it.
        """
        table = Table.open(spark, source.folder)
        if table is None:
            return self.start(source.read(spark, schema), handler)

        def process_loads(notifications: DataFrame, batch_name: str) -> None:
            # Safe to collect: one name per load, for at most `files_per_increment` loads.
            changed_df = read_changed_rows(
                table, {row.value for row in notifications.collect()}, key
            )
            handler(changed_df.select(*schema.names), batch_name)

        return self.start(source.reader(spark).text(table.announce()), process_loads)

    def start(self, stream_df: DataFrame, handler: MicroBatchHandler) -> StreamingQuery:
        """Start or resume the stream, calling `handler` for every micro-batch.

        Data that the handler materializes is deleted after each batch to keep scratch space bounded.
        """
        spark_context = stream_df.sparkSession.sparkContext

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a new checkpoint cannot reuse old names.
            batch_name = (
                f"{spark_context.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
            )
            with scratch_scope():
                handler(batch_df, batch_name)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.folder).start()

"""Run streaming jobs that read Parquet directories and write to tables.

Each job keeps its checkpoint under the same ``root`` as its tables, because batch IDs are only valid
for the checkpoint that assigned them. When restarted with the same root, a job resumes where it
stopped; writes are idempotent, so a replayed batch is stored once (see ``storage.tables``).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.sources.parquet import table_path
from starloom.sources.schemas import TABLE_SCHEMAS
from starloom.storage.files import is_file
from starloom.storage.workspace import work_scope


def read_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Read an exported table as a file stream. Options such as ``maxBytesPerTrigger`` control micro-batch size."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options).parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job, with a ``read`` callback that returns its current output."""

    root: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = self.writer.option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def create_append_job(stream_df: DataFrame, root: str) -> StreamJob:
    """Create a job that appends to the Parquet table ``<root>/table``, exactly once via the sink's metadata log."""
    spark = stream_df.sparkSession
    path = f"{root}/table"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        root, writer, lambda: spark.read.schema(stream_df.schema).parquet(path)
    )


def create_foreach_batch_job(
    stream_df: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, int], None],
    read: Callable[[], DataFrame],
) -> StreamJob:
    """Create a job that calls ``process_batch`` with each micro-batch and its batch ID.

    The stream must be stateless: ``process_batch`` skips committed batches, so their state updates would be lost.
    Temporary tables created by ``process_batch`` are deleted after each batch.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with work_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return StreamJob(
        root, stream_df.writeStream.foreachBatch(process_batch_in_scope), read
    )

"""Streaming ingestion of Parquet files from an input directory into a store."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.sources.files import join_path
from creditloom.sources.schemas import SOURCE_SCHEMAS, to_ddl

FILES_PER_BATCH = 1000


class Store(Protocol):
    """An idempotent sink that ingests batches of the ``source`` table into ``store_dir``."""

    spark: SparkSession
    store_dir: str
    source: str

    def add(self, batch: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


def start_stream(
    store: Store,
    input_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream from ``input_dir`` into the store, resuming from the last checkpoint.

    With a trigger ``interval`` such as ``'1 minute'``, the query runs until stopped; otherwise it
    ends after processing all available files. The checkpoint is kept in the store's directory.
    """
    stream_df = (
        store.spark.readStream.schema(to_ddl(SOURCE_SCHEMAS[store.source]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(lambda batch, _: store.add(batch))
        .option("checkpointLocation", join_path(store.store_dir, "_progress"))
        .trigger(**trigger)
        .start()
    )


def process_available_files(
    store: Store, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Ingest all available files and return the store's contents."""
    start_stream(store, input_dir, files_per_batch).awaitTermination()
    return store.read()

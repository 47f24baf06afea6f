"""Source and sink helpers shared by the streaming jobs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import to_ddl
from tillhouse.session import changed_settings
from tillhouse.sources.tables import TABLES

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Keep unbounded state on disk instead of the heap. Disabling row tracking avoids an extra read
# per write, which is only needed for the query's state row count metric.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, max_bytes: int = 16 << 30
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, with the declared schema of `table`.

    `max_bytes` limits each micro-batch, so a large backlog is processed incrementally. The folder
    must be append-only: a rewritten file would be counted again.
    """
    reader = spark.readStream.schema(to_ddl(TABLES[table])).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(
        folder, recursiveFileLookup=True
    )


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its 0-based ID to `handler` at least once."""
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def start_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame], object],
    checkpoint: str,
    every: str | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Like `start_foreach_batch`, but cache each batch so `handler` can reuse it without recomputing.

    `settings` apply only to this query.
    """

    def process_cached_batch(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch)
        finally:
            batch.unpersist()

    # A streaming query copies the session's settings when it starts.
    with changed_settings(stream.sparkSession, settings or {}):
        return start_foreach_batch(stream, process_cached_batch, checkpoint, every)

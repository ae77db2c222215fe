"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corvid.sources.tables import SCHEMAS

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is configured.

    Deduplication keys and running aggregates grow with the input; RocksDB
    keeps them off the JVM heap.
    """
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of Parquet files of ``table`` arriving in ``source_dir``, oldest first."""
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def start(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append", once: bool = True) -> StreamingQuery:
    """Start ``stream`` into ``handler(batch_df, batch_id)``; with ``once``, process what is there and stop."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

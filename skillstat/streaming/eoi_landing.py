"""Streaming jobs over EOI extract rows as they land.

* ``dedup_landing`` writes each delivered row once to an append-only Parquet
  sink.  Repeated deliveries are dropped at any delay, so the de-duplication
  state keeps every key seen; it lies in RocksDB, on the executors' disks, as
  it outgrows their memory.  The file
  sink and the checkpoint together give exactly-once output across restarts.
* ``pool_counts`` keeps the number of distinct EOIs per month and visa.  A
  de-duplication on (EOI, month, visa) feeds a count per (month, visa); each
  micro-batch's changed counts are upserted into a keyed table, and the batch
  id is committed with them so a replayed batch is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import parse_month, visa_subclass
from ..sinks.table import VersionedTable

# Fields that identify one delivered row: rows equal in them are copies.
DELIVERY_KEY = ["eoi_id", "as_at_month", "extract_file"]

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

POOL_SCHEMA = "as_at_month date, visa_type string, n_eoi bigint"


def landing_stream(spark: SparkSession, landing_dir: str, schema, max_files: int = 1) -> DataFrame:
    """Landed extract files (Parquet) read as a stream, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(landing_dir))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in RocksDB and save only its changes after a batch.

    One that continues from a checkpoint keeps the kind of store it began with.
    """
    before = {key: spark.conf.get(key, None) for key in ROCKSDB}
    for key, value in ROCKSDB.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def dedup_landing(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start the landing job: every distinct delivered row reaches the sink once."""
    writer = (stream.dropDuplicates(DELIVERY_KEY).writeStream.format("parquet")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(stream.sparkSession):
        return writer.start()


def pool_counts(stream: DataFrame, table_path: str, checkpoint_dir: str,
                available_now: bool = True) -> StreamingQuery:
    """Start the pool-count job upserting ``(as_at_month, visa_type, n_eoi)``."""
    spark = stream.sparkSession
    table = VersionedTable(spark, table_path, POOL_SCHEMA)
    parsed = (stream.select("eoi_id", parse_month("as_at_month").alias("as_at_month"),
                            visa_subclass("visa_type").alias("visa_type"))
              .filter(F.col("as_at_month").isNotNull() & F.col("visa_type").isNotNull()))
    counts = (parsed.dropDuplicates(["eoi_id", "as_at_month", "visa_type"])
              .groupBy("as_at_month", "visa_type").agg(F.count(F.lit(1)).alias("n_eoi")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.applied():
            return
        table.upsert(batch, ["as_at_month", "visa_type"], applied=[batch_id])

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(upsert))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_pool_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return VersionedTable(spark, table_path, POOL_SCHEMA).read()

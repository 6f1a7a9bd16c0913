"""Current portal status per state from fetches arriving as a stream.

Each fetch row is labelled on arrival (page text and keyword rules, joined to
the static registry and rules), then reduced per state with ``max`` over a
struct ordered by (run time, page fetched, source priority, fetch id).  That
order picks exactly the row the per-run report would show for the newest
run, and ``max`` ignores arrival order and repeats, so late rows of older runs
never replace a newer status.  Changed states are upserted by state into a
versioned table, with the batch id committed alongside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.portal import fetch_status_of, primary_sources
from ..sinks.table import VersionedTable

CURRENT_SCHEMA = "state string, run_at timestamp_ntz, link string, status string, fetched boolean"


def current_status(stream: DataFrame, sources: DataFrame, rules: DataFrame) -> DataFrame:
    """Streaming aggregate: the newest status row per state."""
    labelled = fetch_status_of(stream, sources, rules)
    prim = primary_sources(sources).select("state", "primary_url", "default_status")
    rows = labelled.filter(F.col("state").isNotNull()).join(prim, "state")
    fetched = F.col("fetched")
    rank = F.struct(
        F.col("run_at").cast("timestamp_ntz").alias("run_at"), fetched.alias("ok"),
        (-F.col("priority")).alias("neg_priority"), (-F.col("fetch_id")).alias("neg_fetch_id"),
        F.when(fetched, F.col("url")).otherwise(F.col("primary_url")).alias("link"),
        F.when(fetched, F.col("status")).otherwise(F.col("default_status")).alias("status"))
    return rows.groupBy("state").agg(F.max(rank).alias("r")).select(
        "state", "r.run_at", "r.link", "r.status", F.col("r.ok").alias("fetched"))


def run_status_stream(stream: DataFrame, sources: DataFrame, rules: DataFrame, table_path: str,
                      checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the job that keeps the current-status table up to date."""
    spark = stream.sparkSession
    table = VersionedTable(spark, table_path, CURRENT_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.applied():
            return
        table.upsert(batch, ["state"], applied=[batch_id])

    writer = (current_status(stream, sources, rules).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(upsert))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current_status(spark: SparkSession, table_path: str) -> DataFrame:
    return VersionedTable(spark, table_path, CURRENT_SCHEMA).read()

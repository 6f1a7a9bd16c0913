"""The snapshot history as versions: one row per period in which an EOI did not change.

An EOI stays the same for most of its months, so versions take a fraction of
the snapshot's rows and still give back every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir
from .eoi import clean_snapshot

TRACKED = ["visa_type", "occupation_code", "eoi_status", "points", "nominated_state", "submitted_on"]


def versions_of(snapshot: DataFrame) -> DataFrame:
    """Longest runs of consecutive months with equal tracked columns, numbered from 1 per EOI.

    ``changed`` names the tracked columns that differ from the version before;
    it is empty for the first version and where only a gap lies between.  All
    steps share one shuffle by EOI.
    """
    history = Window.partitionBy("eoi_id").orderBy("as_at_month")
    rows = snapshot.select("eoi_id", "as_at_month", F.struct(*TRACKED).alias("now")).withColumn(
        "before", F.lag(F.struct("as_at_month", "now")).over(history))
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.now.{c}")), c) for c in TRACKED]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    follows = F.coalesce(F.add_months("before.as_at_month", 1) == F.col("as_at_month"), F.lit(False))
    rows = rows.withColumn("changed", changed).withColumn(
        "starts", (~follows | (F.size("changed") > 0)).cast("int"))
    return (rows.withColumn("version_no", F.sum("starts").over(history).cast("int"))
            .groupBy("eoi_id", "version_no")
            .agg(F.min(F.struct("as_at_month", "now", "changed")).alias("first"), F.max("as_at_month").alias("valid_to"))
            .select("eoi_id", "version_no", F.col("first.as_at_month").alias("valid_from"), "valid_to",
                    "first.now.*", "first.changed"))


def months_of(versions: DataFrame) -> DataFrame:
    """The snapshot rows that versions stand for: each version repeated for every month it is valid in."""
    months = F.sequence("valid_from", "valid_to", F.expr("interval 1 month"))
    return versions.select("eoi_id", F.explode(months).alias("as_at_month"), *TRACKED)


def eoi_version_history(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Write the versions of the whole snapshot history as a table, and return it."""
    table_path = table_path or f"{run_dir(spark, 'eoi_version_history')}/versions"
    versions_of(clean_snapshot(spark, folder)).write.parquet(table_path)
    return spark.read.parquet(table_path)

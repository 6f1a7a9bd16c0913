"""Cube-style aggregation over snapshot facts and the small helpers around it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def snapshot_cube(df: DataFrame, dims: Sequence[str],
                  measures: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per combination of ``dims`` present in ``df`` with its measures.

    A plain group-by (partial aggregation, one shuffle on the dimensions);
    NULL dimension values form their own group.
    """
    measures = measures or {"eoi_count": F.count(F.lit(1))}
    return df.groupBy(*dims).agg(*[m.alias(n) for n, m in measures.items()])


def field_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Distinct non-empty values of each field as text with their row counts.

    Fields are unpivoted to (field, value) so one aggregation serves all.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
        for f in fields])).alias("fv")).select("fv.field", "fv.value")
    return (long.filter(F.col("value").isNotNull() & (F.col("value") != ""))
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("n_rows")))


def slice_sizes(df: DataFrame, month: str, by: str) -> DataFrame:
    """Row count per (month, by) pair and the month's total."""
    counts = df.groupBy(month, by).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("month_rows", F.sum("n_rows").over(Window.partitionBy(month)))


def latest_only(df: DataFrame, field: str) -> DataFrame:
    """Restrict ``df`` to rows of the greatest ``field`` value.

    The maximum is resolved first (on a table partitioned by ``field`` that
    job reads partition values only) and then applied as a literal filter, so
    the scan prunes to the newest partition instead of reading every one.
    """
    newest = df.agg(F.max(field).alias("m")).first()["m"]
    if newest is None:
        return df.limit(0)
    return df.filter(F.col(field) == F.lit(newest))


def requested_frame(spark: SparkSession, values: Sequence[str], name: str = "requested") -> DataFrame:
    """A request list as a DataFrame with 1-based positions (first occurrence wins)."""
    seen: dict[str, int] = {}
    for pos, v in enumerate(values, start=1):
        seen.setdefault(v, pos)
    rows = [(pos, v) for v, pos in seen.items()]
    return spark.createDataFrame(rows, f"request_pos int, {name} string")

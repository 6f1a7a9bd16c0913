"""Order-dependent steps expressed as partitioned windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

__all__ = ["number_chunks", "first_available", "latest_per_key"]


def number_chunks(df: DataFrame, key: Sequence[str], order_by: Sequence[str], size: int,
                  block: int = 100_000, line: str | None = None) -> DataFrame:
    """Consecutive fixed-size chunks per key in ``order_by`` order, numbered from 1.

    Rows are numbered in blocks of ``block`` consecutive ``line`` values with
    running offsets per key, so one huge key is numbered by many tasks.
    ``line`` defaults to the first ``order_by`` column (a whole number).
    """
    line = line or order_by[0]
    key = list(key)
    r = df.withColumn("_block", F.floor(F.col(line) / block))
    counts = r.groupBy(*key, "_block").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*key).orderBy("_block")
    counts = counts.withColumn("_offset", F.coalesce(
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    r = r.join(counts.select(*key, "_block", "_offset"), [*key, "_block"])
    ordinal = F.col("_offset") + F.row_number().over(Window.partitionBy(*key, "_block").orderBy(*order_by))
    return r.withColumn("chunk", ((ordinal - 1) / size).cast("int") + 1).drop("_block", "_offset")


def first_available(df: DataFrame, key: Sequence[str], available: Column, priority: Sequence[str]) -> DataFrame:
    """Per key, the available row of the best priority; NULL struct when none.

    A ``min`` over a struct: a partial aggregate, no sort of the group.
    """
    return df.groupBy(*key).agg(F.min(F.when(available, F.struct(*priority, *[
        c for c in df.columns if c not in key and c not in priority]))).alias("chosen"))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` values per key (``max`` over a struct)."""
    rest = [c for c in df.columns if c not in key and c not in order]
    return (df.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_r"))
            .select(*key, "_r.*"))

"""Reading landed CSV files and page files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "false",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, paths: Sequence[str], schema: str | None = None,
             multiline: bool = False) -> DataFrame:
    """CSV files with a header line, RFC quoting, keeping each row's origin.

    With a ``schema`` every file's header is checked against it (a file with
    other or reordered columns raises).  ``source_file``, ``source_offset``
    and ``row_order`` record where each row came from, so file order can be
    restored later (Spark itself has no row order).
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(list(paths))
    return (df.withColumn("source_file", F.col("_metadata.file_path"))
            .withColumn("source_offset", F.col("_metadata.file_block_start"))
            .withColumn("row_order", F.monotonically_increasing_id()))


def read_pages(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Landed HTML documents as ``pages(page_id, url, html)``: one row per file,
    the whole file as text, the path as url and a stable id hashed from it."""
    df = spark.read.text(list(paths), wholetext=True)
    path = F.col("_metadata.file_path")
    return df.select(F.xxhash64(path).alias("page_id"), path.alias("url"), F.col("value").alias("html"))

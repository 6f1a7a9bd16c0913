"""Reading the landed Parquet tables by name, with schema checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from .. import fs

# MB of input files whose rows one task brings together: some two million rows of an EOI extract.
PART_MB, LEAST_PART_MB = 24, 4

# Columns (and Spark SQL types) each landed table must carry.
EXPECTED_COLUMNS = {
    "eoi_records": {
        "eoi_id": "bigint", "as_at_month": "string", "visa_type": "string",
        "occupation": "string", "eoi_status": "string", "points": "int",
        "nominated_state": "string", "submitted_on": "date",
        "loaded_at": "timestamp", "extract_file": "string",
    },
    "occupations": {
        "occupation_code": "string", "occupation_title": "string",
        "unit_group": "string", "skill_level": "int", "occupation_list": "string",
    },
    "employment_archives": {
        "archive_id": "bigint", "dataset": "string", "data_month": "date",
        "kind": "string", "path": "string", "landed_at": "timestamp",
        "content": "binary",
    },
    "portal_sources": {
        "source_id": "bigint", "state": "string", "program": "string",
        "url": "string", "priority": "int", "visas": "string",
        "default_status": "string",
    },
    "status_rules": {
        "rule_id": "bigint", "state": "string", "priority": "int",
        "all_of": "array<array<string>>", "status": "string",
    },
    "portal_fetches": {
        "fetch_id": "bigint", "url": "string", "run_at": "timestamp",
        "fetched_at": "timestamp", "http_status": "int", "html": "string",
    },
    "web_pages": {
        "page_id": "bigint", "url": "string", "site": "string",
        "fetched_at": "timestamp", "http_status": "int", "html": "string",
    },
}


class SchemaMismatch(ValueError):
    """A landed table lacks a column or carries it with another type."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Raise unless ``df`` carries every expected column of table ``name``.

    Timestamps with or without time zone are both accepted.
    """
    expected = EXPECTED_COLUMNS.get(name, {})
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for column, dtype in expected.items():
        got = actual.get(column)
        if got is None:
            problems.append(f"missing column {column}")
        elif got != dtype and not (dtype == "timestamp" and got == "timestamp_ntz"):
            problems.append(f"column {column} is {got}, expected {dtype}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, folder: str, name: str, check: bool = True,
               spread: bool = False) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``folder``.

    A table landed as one unsplittable file scans in a single task; with
    ``spread`` such a scan is spread round-robin over the cluster's cores so
    the parsing work before the first shuffle runs in parallel.  Tables made
    of many files already scan in many tasks and are left as they are.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if check:
        check_schema(df, name)
    return spread_out(df) if spread else df


def spread_out(df: DataFrame) -> DataFrame:
    """Deal rows that would be read by fewer tasks than there are cores to all cores, for costly work on each row."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def gathered(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Bring rows with equal keys into one partition, in partitions that stay small however large the input files are.

    For aggregates on keys that seldom repeat: there, folding rows before the
    shuffle saves nothing, but sorts or holds all rows of a task once more.
    """
    spark = df.sparkSession
    mb = fs.total_length(spark, df.inputFiles()) / 1e6
    few = min(spark.sparkContext.defaultParallelism, int(mb / LEAST_PART_MB) + 1)
    return df.repartition(max(few, int(mb / PART_MB) + 1), *keys)

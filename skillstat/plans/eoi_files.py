"""Merge landed monthly CSV extract files whose headers and values have been checked.

A file counts as a whole or not at all, so every file is parsed by one task:
first to its end to judge it, then again to give its rows in bounded batches.
"""

from __future__ import annotations

import csv
import datetime as _dt
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, ship_package
from ..sinks.csv import write_single_csv
from ..sources.archives import arrow_batch_rows
from ..sources.tables import read_table

# Heading of every column of an extract file, and the name and type it gets.
EXTRACT_COLUMNS = {
    "EOI ID": ("eoi_id", "bigint"), "As At Month": ("as_at_month", "string"), "Visa Type": ("visa_type", "string"),
    "Occupation": ("occupation", "string"), "EOI Status": ("eoi_status", "string"), "Points": ("points", "int"),
    "Nominated State": ("nominated_state", "string"), "Submitted On": ("submitted_on", "date"),
}
NAMES = [name for name, _ in EXTRACT_COLUMNS.values()]
BATCH_LINES = 50_000
_WHOLE = re.compile(r"[+-]?[0-9]+")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def fits(text: str, kind: str) -> bool:
    """Whether a cell can be read as its column's type; an empty cell always can."""
    if not text or kind == "string":
        return True
    if kind == "date":
        try:
            return bool(_DATE.fullmatch(text) and _dt.date.fromisoformat(text))
        except ValueError:
            return False
    bound = 1 << (63 if kind == "bigint" else 31)
    return bool(_WHOLE.fullmatch(text)) and len(text) < 25 and -bound <= int(text) < bound


def extract_lines(content: bytes) -> Iterator[list[str | None]]:
    """Data lines of one file in the order of NAMES; raises ValueError at the first fault."""
    csv.field_size_limit(1 << 30)
    reader = csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline=""), strict=True)
    lines = (line for line in reader if line)
    header = next(lines, [])
    if sorted(header) != sorted(EXTRACT_COLUMNS):
        raise ValueError(f"header is {header}")
    places = [(header.index(title), title, kind) for title, (_, kind) in EXTRACT_COLUMNS.items()]
    for number, line in enumerate(lines, 1):
        if len(line) != len(header):
            raise ValueError(f"line {number} has {len(line)} cells")
        for place, title, kind in places:
            if not fits(line[place], kind):
                raise ValueError(f"line {number}: {title} is {line[place]!r}")
        yield [line[place] or None for place, _, _ in places]


def _fault(content: bytes) -> str | None:
    try:
        for _ in extract_lines(content):
            pass
    except (ValueError, csv.Error) as fault:
        return str(fault)[:500]
    return None


def judge_files(files: DataFrame) -> DataFrame:
    """(file_id, path, landed_at, reason) of every file with content; ``reason`` is NULL for good ones."""
    ship_package(files.sparkSession)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"file_id": batch["file_id"], "path": batch["path"], "landed_at": batch["landed_at"],
                                "reason": [_fault(bytes(content)) for content in batch["content"]]})

    kind = files.schema["landed_at"].dataType.simpleString()
    return (files.where(F.octet_length("content") > 0).select("file_id", "path", "landed_at", "content")
            .mapInPandas(judge, f"file_id long, path string, landed_at {kind}, reason string"))


def merged_lines(files: DataFrame, judged: DataFrame) -> DataFrame:
    """Typed lines of the latest good landing of every path (ties: greatest file_id)."""
    best = judged.where("reason is null").groupBy("path").agg(F.max(F.struct("landed_at", "file_id")).alias("best"))
    chosen = files.join(best.select(F.col("best.file_id").alias("file_id")), "file_id", "left_semi")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows: list[list] = []
                for number, line in enumerate(extract_lines(bytes(content)), 1):
                    rows.append([path, number, *line])
                    if len(rows) == BATCH_LINES:
                        yield pd.DataFrame(rows, columns=["path", "line_no", *NAMES])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["path", "line_no", *NAMES])

    texts = ", ".join(f"{name} string" for name in NAMES)
    lines = chosen.select("path", "content").mapInPandas(parse, f"path string, line_no long, {texts}")
    return lines.select("path", "line_no", *[F.col(name).cast(kind) for name, kind in EXTRACT_COLUMNS.values()])


def eoi_csv_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge all landed extract files into one table, and into one CSV file under a single header.

    Files with another header, a line of another length or a value of another
    type are left out whole and listed with the reason in ``rejected``.
    """
    out_dir = out_dir or run_dir(spark, "eoi_csv_merge")
    files = read_table(spark, folder, "extract_files")
    with arrow_batch_rows(spark, 1):
        judge_files(files).write.parquet(f"{out_dir}/judged")
        judged = spark.read.parquet(f"{out_dir}/judged")
        merged_lines(files, judged).write.parquet(f"{out_dir}/merged")
    judged.where("reason is not null").write.parquet(f"{out_dir}/rejected")
    merged = spark.read.parquet(f"{out_dir}/merged")
    write_single_csv(merged, f"{out_dir}/eoi_extracts.csv", order_by=["path", "line_no"])
    return merged

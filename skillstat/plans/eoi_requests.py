"""Saved export requests over the EOI snapshot, answered together.

A request filters the snapshot and shows some of its columns.  The snapshot is
read and counted once over all dimensions; that far smaller cube then gives
every request its rows, however many requests there are.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cube import snapshot_cube
from ..operators.selection import pick_dimensions, selections_predicate
from ..session import run_dir
from ..sinks.csv import write_single_csv
from .eoi import clean_snapshot, occupation_text

DIMENSIONS = ["as_at_month", "visa_type", "occupation", "eoi_status", "points", "nominated_state"]
ALWAYS_SHOWN = ["as_at_month", "visa_type", "eoi_status"]


@dataclass(frozen=True)
class ExportRequest:
    """Filters (None for none) and the columns toggled ``Y`` beside those always shown."""
    occupation: str | None = None
    points: int | None = None
    state: str | None = None
    visa: str | None = None
    toggles: dict[str, str] = field(default_factory=dict)

    def shown(self) -> list[str]:
        chosen = pick_dimensions(DIMENSIONS, always=ALWAYS_SHOWN, toggles=self.toggles)
        return [name for name in DIMENSIONS if name in chosen]

    def file_name(self, run_at: _dt.datetime) -> str:
        """``eoi_{occupation}_{points}_{state}_{visa}_{time}.csv``, ``any`` standing for no filter."""
        parts = [self.occupation, self.points, self.state, self.visa and self.visa.replace(" ", "_")]
        named = "_".join(str(part or "any").replace("/", "-").replace("\\", "-") for part in parts)
        return f"eoi_{named}_{run_at:%Y%m%d_%H%M%S}.csv"


SAVED_REQUESTS = (
    ExportRequest("engineer", None, "VIC", "subclass 190", {"occupation": "Y", "points": "Y", "nominated_state": "N"}),
    ExportRequest(toggles={"occupation": "N", "points": "N", "nominated_state": "Y"}),
    ExportRequest("manager", 75, None, "subclass 491", {"occupation": "Y", "points": "N", "nominated_state": "Y"}),
)


def requested_rows(snapshot: DataFrame, requests: Sequence[ExportRequest]) -> DataFrame:
    """EOI counts for every request (``request_no`` from 1) by its shown columns; the others are NULL."""
    cube = snapshot_cube(snapshot.withColumn("occupation", occupation_text(snapshot)), DIMENSIONS)
    answers = []
    for number, request in enumerate(requests, 1):
        shown = request.shown()
        row = F.struct(F.lit(number).alias("request_no"), *[
            (F.col(name) if name in shown else F.lit(None).cast(cube.schema[name].dataType)).alias(name)
            for name in DIMENSIONS])
        answers.append(F.when(selections_predicate(request.occupation, request.visa, request.points, request.state), row))
    rows = cube.select("eoi_count", F.explode(F.array_compact(F.array(*answers))).alias("row")).select("row.*", "eoi_count")
    return rows.groupBy("request_no", *DIMENSIONS).agg(F.sum("eoi_count").alias("eoi_count"))


def eoi_batch_export(spark: SparkSession, folder: str, requests: Sequence[ExportRequest] = SAVED_REQUESTS,
                     run_at: _dt.datetime = _dt.datetime(2026, 3, 5, 9), out_dir: str | None = None) -> DataFrame:
    """Run saved export requests and write one CSV each, with only the columns that it shows."""
    out_dir = out_dir or run_dir(spark, "eoi_batch_export")
    names = [request.file_name(run_at) for request in requests]
    if len(set(names)) < len(names):
        raise ValueError(f"two requests would write the same file: {sorted(names)}")
    requested_rows(clean_snapshot(spark, folder), requests).write.partitionBy("request_no").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    for number, (request, name) in enumerate(zip(requests, names), 1):
        shown = request.shown()
        write_single_csv(rows.where(F.col("request_no") == number).select(*shown, "eoi_count"), f"{out_dir}/{name}", shown)
    file_name = F.element_at(F.array(*[F.lit(name) for name in names]), F.col("request_no"))
    return rows.select("request_no", file_name.alias("file_name"), *DIMENSIONS, "eoi_count")

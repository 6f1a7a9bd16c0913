"""CSV sinks with an explicit, RFC 4180 dialect.

Spark's CSV defaults trim values, escape with a backslash and quote empty
strings; these writers pin the dialect instead: header first, ``"`` as both
quote and escape, NULL and empty string both written as an empty field.
"""

from __future__ import annotations

import csv
import io
import shutil
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import fs
from ..session import ship_package
from ..storage import opened_file, written_file

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV part files (the scalable form)."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def csv_cell(value: Column) -> Column:
    """Text as a CSV cell: quoted where it must be, NULL as an empty cell."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike('[",\r\n]'), quoted).otherwise(value), F.lit(""))


def csv_line(cells: Sequence[str]) -> str:
    """One CSV line without its line end."""
    line = io.StringIO()
    csv.writer(line, lineterminator="").writerow(cells)
    return line.getvalue()


def write_csv_lines(lines: DataFrame, header: str, path: str) -> None:
    """Write finished CSV lines (one text column) as part files that each begin with ``header``."""
    def headed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        schema = pa.schema([("value", pa.string())]) if first is None else first.schema
        yield pa.RecordBatch.from_pydict({"value": [header]}, schema=schema)
        if first is not None:
            yield first
            yield from batches

    lines.mapInArrow(headed, "value string").write.text(path)


def write_single_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    """Write ``df`` as exactly one CSV file at ``path``; fail if it exists.

    The rows are range-partitioned on ``order_by`` and written in parallel as
    ordered part files without headers.  One executor then streams the header
    line and the parts, in order, into the target file, which appears when it
    is complete.  No task ever holds more than its range.
    """
    spark = df.sparkSession
    if fs.exists(spark, path):
        raise FileExistsError(path)
    parent = path.rsplit("/", 1)[0]
    tmp = f"{parent}/_tmp-{uuid.uuid4().hex}"
    if order_by:
        parts_n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(parts_n, *order_by).sortWithinPartitions(*order_by)
    df.write.options(**{**CSV_OPTIONS, "header": "false"}).csv(f"{tmp}/parts")
    parts = sorted(n for n in fs.list_names(spark, f"{tmp}/parts") if n.startswith("part-"))
    join_files(spark, (csv_line(df.columns) + "\n").encode(), [f"{tmp}/parts/{n}" for n in parts], path)
    fs.delete(spark, tmp)
    return path


def join_files(spark: SparkSession, head: bytes, sources: Sequence[str], target: str) -> None:
    """Write ``head`` and then the bytes of all ``sources`` to ``target``, on one executor."""
    ship_package(spark)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                with written_file(target) as out:
                    out.write(head)
                    for source in sources:
                        with opened_file(source) as stream:
                            shutil.copyfileobj(stream, out, 1 << 20)
            yield batch

    spark.range(1, numPartitions=1).mapInArrow(join, "id long").collect()

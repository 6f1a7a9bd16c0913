"""Reading zipped CSV releases stored as binary rows.

An archive's central directory tells where its members lie.  Each is cut out
as it is, still compressed, and becomes a unit of work of its own, so a large
archive is read by as many tasks as it has members.  A task streams its member
through pyarrow's CSV reader in blocks and yields typed-as-text rows in bounded
batches.  Archives that do not open and members that cannot be read become
error rows; the rest continue.

The output is landed once as Parquet (``land_archive_rows``) so later jobs
never touch the ZIP bytes again.  While landing, Arrow batches are capped at a
few rows so a task never holds more than a handful of members at once.
"""

from __future__ import annotations

import contextlib
import io
import struct
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

# Header of the employment CSVs, in order.
NERO_COLUMNS = ["state_name", "sa4_code", "sa4_name", "occupation_code", "occupation_name",
                "month", "employed"]

ROW_KINDS = ("row", "error", "checked", "archive")
MEMBER_TYPE = "archive_id bigint, position int, member string, packed binary, error string"

_OUT_ROWS = 50_000


def _schema(columns: Sequence[str]) -> str:
    cols = ", ".join(f"`{c}` string" for c in columns)
    return (f"archive_id bigint, row_kind string, member string, line_no bigint, {cols}, "
            "error string, readable boolean")


def _reader(columns: Sequence[str], parse_rows: bool):
    columns = list(columns)
    out_cols = ["archive_id", "row_kind", "member", "line_no", *columns, "error", "readable"]

    def empty_row(aid, kind, member, line_no, error, readable):
        return [aid, kind, member, line_no, *([None] * len(columns)), error, readable]

    def member_batches(zf: zipfile.ZipFile, name: str) -> Iterator[pa.RecordBatch]:
        """Parsed lines of one CSV member, one pyarrow block at a time."""
        opts = pacsv.ConvertOptions(column_types={c: pa.string() for c in columns},
                                    null_values=[""], strings_can_be_null=True,
                                    quoted_strings_can_be_null=True)
        with zf.open(name) as fh:
            reader = pacsv.open_csv(fh, read_options=pacsv.ReadOptions(block_size=1 << 22),
                                    parse_options=pacsv.ParseOptions(newlines_in_values=True),
                                    convert_options=opts)
            missing = [c for c in columns if c not in reader.schema.names]
            if missing:
                raise ValueError(f"header lacks {missing}")
            yield from reader

    def member_rows(zf: zipfile.ZipFile, name: str, aid: int) -> Iterator[list]:
        line_no = 0
        for batch in member_batches(zf, name):
            cols = [batch.column(c).to_pylist() for c in columns]
            chunk = []
            for i in range(batch.num_rows):
                line_no += 1
                chunk.append([aid, "row", name, line_no, *[c[i] for c in cols], None, None])
            yield chunk

    def verify(zf: zipfile.ZipFile, name: str) -> None:
        # Reading a member to its end checks its CRC.
        with zf.open(name) as fh:
            while fh.read(1 << 22):
                pass

    def parse_through(zf: zipfile.ZipFile, name: str) -> None:
        """Parse a member to its end before any row leaves, so that a bad one gives an error and no rows."""
        for _ in member_batches(zf, name):
            pass

    def read_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list = []
        for pdf in batches:
            for aid, position, name, packed, error in pdf.itertuples(index=False):
                if name is None:
                    if error is not None:
                        out.append(empty_row(aid, "error", None, 0, error, None))
                    out.append(empty_row(aid, "checked", None, position, error, error is None))
                    continue
                try:
                    if error is not None:
                        raise zipfile.BadZipFile(error)
                    zf = zipfile.ZipFile(io.BytesIO(packed))
                    verify(zf, zf.namelist()[0])
                except Exception as exc:
                    out.append(empty_row(aid, "error", name, 0, f"bad member: {exc}", None))
                    out.append(empty_row(aid, "checked", name, position, f"{name}: {exc}", False))
                    continue
                out.append(empty_row(aid, "checked", name, position, None, True))
                if not (parse_rows and name.lower().endswith(".csv")):
                    continue
                pending: list = []
                try:
                    parse_through(zf, zf.namelist()[0])
                    for chunk in member_rows(zf, zf.namelist()[0], aid):
                        pending.extend([*row[:2], name, *row[3:]] for row in chunk)
                        if len(pending) >= _OUT_ROWS:
                            yield pd.DataFrame(pending, columns=out_cols)
                            pending = []
                    out.extend(pending)
                    out.append(empty_row(aid, "archive", name, None, None, True))
                except Exception as exc:
                    out.append(empty_row(aid, "error", name, 0, f"bad member: {exc}", None))
                    out.append(empty_row(aid, "archive", name, None, str(exc), False))
                if len(out) >= _OUT_ROWS:
                    yield pd.DataFrame(out, columns=out_cols)
                    out = []
        if out:
            yield pd.DataFrame(out, columns=out_cols)

    return read_partition


def lone_member(content: bytes, info: zipfile.ZipInfo) -> bytes:
    """An archive that holds only this member, its compressed bytes copied as they are."""
    begin = info.header_offset
    name_size, extra_size = struct.unpack("<2H", content[begin + 26:begin + 30])
    name = content[begin + 30:begin + 30 + name_size]
    local = content[begin:begin + 30 + name_size + extra_size + info.compress_size]
    # Signature, versions, flags, method, time, date, checksum, sizes, lengths of texts, disk, attributes, offset.
    entry = struct.pack("<4s6H3L5H2L", b"PK\x01\x02", 20, info.extract_version, info.flag_bits, info.compress_type, 0, 0,
                        info.CRC, info.compress_size, info.file_size, name_size, 0, 0, 0, 0, 0, 0) + name
    return local + entry + struct.pack("<4s4H2LH", b"PK\x05\x06", 0, 0, 1, 1, len(entry), len(local), 0)


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per archive, telling whether it opens, and one per member with its bytes."""
    columns = [column.split()[0] for column in MEMBER_TYPE.split(", ")]
    for pdf in batches:
        for aid, content in zip(pdf["archive_id"], pdf["content"]):
            try:
                infos = [i for i in zipfile.ZipFile(io.BytesIO(content)).infolist() if not i.is_dir()]
                yield pd.DataFrame([(int(aid), 0, None, None, None)], columns=columns)
            except Exception as exc:  # unreadable archive: reported as a row
                yield pd.DataFrame([(int(aid), 0, None, None, f"bad archive: {exc}")], columns=columns)
                continue
            for position, info in enumerate(infos, 1):
                try:
                    row = (int(aid), position, info.filename, lone_member(content, info), None)
                except Exception as exc:
                    row = (int(aid), position, info.filename, None, str(exc))
                yield pd.DataFrame([row], columns=columns)


def _member_rows(archives: DataFrame, columns: Sequence[str], parse_rows: bool) -> DataFrame:
    spark = archives.sparkSession
    ship_package(spark)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return (archives.select("archive_id", "content").mapInPandas(_members, MEMBER_TYPE)
            .repartition(n, "archive_id", "position").mapInPandas(_reader(columns, parse_rows), _schema(columns)))


def _archive_summary(rows: DataFrame) -> DataFrame:
    """Whether each archive opened and all its members could be unpacked, with the first fault."""
    checked = rows.filter("row_kind = 'checked'").groupBy("archive_id").agg(
        F.bool_and("readable").alias("readable"), F.min(F.when(~F.col("readable"), F.struct("line_no", "error"))).alias("fault"))
    found = {"archive_id": F.col("archive_id"), "row_kind": F.lit("archive"), "error": F.col("fault.error"),
             "readable": F.col("readable")}
    return checked.select(*[found.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in rows.schema])


def read_archive_rows(archives: DataFrame, columns: Sequence[str] = NERO_COLUMNS,
                      parse_rows: bool = True) -> DataFrame:
    """Rows of every CSV member of every archive (``archive_id``, ``content``).

    ``row_kind`` tells the rows apart: ``row`` (one per data line, 1-based
    ``line_no``), ``error`` (an archive or member that could not be read,
    ``line_no`` 0) and ``archive`` (one per archive with ``member`` NULL and
    ``readable``; with ``parse_rows`` also one per CSV member, listing it).
    With ``parse_rows`` false members are only unpacked, which checks them.
    """
    rows = _member_rows(archives, columns, parse_rows)
    return rows.filter("row_kind <> 'checked'").unionByName(_archive_summary(rows))


@contextlib.contextmanager
def arrow_batch_rows(spark: SparkSession, rows: int):
    """Temporarily cap Arrow batches at ``rows`` records (for ZIP payload rows)."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def land_archive_rows(archives: DataFrame, out_path: str, columns: Sequence[str] = NERO_COLUMNS,
                      parse_rows: bool = True, archives_per_batch: int = 2) -> DataFrame:
    """Read the archives once and land the rows as Parquet; return the landed table.

    Beside the rows of ``read_archive_rows`` it has one of kind ``checked`` per
    archive and member: whether it could be unpacked.
    """
    spark = archives.sparkSession
    with arrow_batch_rows(spark, archives_per_batch):
        _member_rows(archives, columns, parse_rows).write.mode("overwrite").parquet(out_path)
    # The summary is taken from what has landed, so that nothing is unpacked twice.
    _archive_summary(spark.read.parquet(out_path)).write.mode("append").parquet(out_path)
    return spark.read.parquet(out_path)


def typed_rows(rows: DataFrame) -> DataFrame:
    """Data rows with ``month`` as a date and ``employed`` as a whole number."""
    return (rows.filter(F.col("row_kind") == "row")
            .withColumn("month", F.try_to_date(F.col("month"), "yyyy-MM-dd"))
            .withColumn("employed", F.regexp_replace("employed", ",", "").try_cast("bigint")))

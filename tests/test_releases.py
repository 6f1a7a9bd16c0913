"""ZIP release reading, release choice, split export and file sinks."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F
from skillstat.sources.archives import NERO_COLUMNS, read_archive_rows, typed_rows

HEADER = ",".join(NERO_COLUMNS)


def zip_bytes(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def csv_text(rows):
    return HEADER + "\r\n" + "".join(",".join(r) + "\r\n" for r in rows)


def test_members_bad_archives_and_header_only(spark):
    good = zip_bytes({"a.csv": csv_text([["NSW", "1", "S1", "111111", "\"Job, with comma\"", "2026-01-01", "5"],
                                         ["", "2", "S2", "222222", "x", "2026-01-01", ""]]),
                      "B.CSV": csv_text([["VIC", "3", '"Quoted ""name"""', "333333", "y", "2026-01-01", "7"]]),
                      "notes.txt": "not data", "empty.csv": HEADER + "\r\n"})
    # Made up for the test: a truncated copy of the archive, which cannot open.
    corrupt = good[: len(good) // 2]
    arch = spark.createDataFrame([(1, good), (2, corrupt)], "archive_id long, content binary")
    rows = read_archive_rows(arch).collect()
    data = sorted((r.archive_id, r.member, r.line_no, r.state_name, r.sa4_name, r.employed)
                  for r in rows if r.row_kind == "row")
    assert data == [(1, "B.CSV", 1, "VIC", 'Quoted "name"', "7"),
                    (1, "a.csv", 1, "NSW", "S1", "5"), (1, "a.csv", 2, None, "S2", None)]
    errors = [(r.archive_id, r.member, r.line_no) for r in rows if r.row_kind == "error"]
    assert errors == [(2, None, 0)]
    readability = {r.archive_id: r.readable for r in rows if r.row_kind == "archive" and r.member is None}
    assert readability == {1: True, 2: False}
    typed = typed_rows(spark.createDataFrame(rows)).filter("member = 'a.csv'").orderBy("line_no").collect()
    assert typed[0].month == dt.date(2026, 1, 1) and typed[0].employed == 5 and typed[1].employed is None


ARCH_SCHEMA = ("archive_id long, dataset string, data_month date, kind string, path string, "
               "landed_at timestamp_ntz, size_bytes long, content binary")


def test_unreadable_member_reported(spark):
    good = zip_bytes({"a.csv": csv_text([["NSW", "1", "S", "111111", "j", "2026-01-01", "1"]]),
                      "notes.txt": "x" * 200})
    # Flip bytes inside the stored notes member so its checksum fails.
    pos = good.index(b"x" * 50)
    broken = good[:pos] + b"y" * 50 + good[pos + 50:]
    rows = read_archive_rows(spark.createDataFrame([(9, broken)], "archive_id long, content binary")).collect()
    errors = [(r.member, r.line_no) for r in rows if r.row_kind == "error"]
    assert errors == [("notes.txt", 0)]
    assert [r.readable for r in rows if r.row_kind == "archive" and r.member is None] == [False]
    assert [r.line_no for r in rows if r.row_kind == "row"] == [1]


def test_members_of_one_archive_are_read_by_several_tasks(spark):
    # Made-up members, packed in every way that archives use.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for i, method in enumerate([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA] * 4):
            text = csv_text([["NSW", str(i), "S", "111111", "j", "2026-01-01", "1"]] * 50)
            zf.writestr(f"straße/{i}.csv", text, compress_type=method)
    rows = read_archive_rows(spark.createDataFrame([(1, buf.getvalue())], "archive_id long, content binary"))
    data = rows.filter("row_kind = 'row'").select("member", "sa4_code", F.spark_partition_id().alias("task"))
    assert data.select("task").distinct().count() > 3
    assert {(r.member, r.sa4_code): r["count"] for r in data.groupBy("member", "sa4_code").count().collect()} == {
        (f"straße/{i}.csv", str(i)): 50 for i in range(16)}

"""Files and tables the jobs write beside their results."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest

from skillstat.plans import eoi
from skillstat.sources.tables import SchemaMismatch, check_schema


def test_cube_export_file_and_no_overwrite(spark, sf01, scratch_dir):
    cube = eoi.eoi_cube_export(spark, sf01, run_date=dt.date(2026, 3, 5), out_dir=scratch_dir)
    path = os.path.join(scratch_dir, "eoi_All-Months_engineer_20260305.csv")
    with open(path, newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == cube.columns
    assert len(lines) - 1 == cube.count()
    with pytest.raises(FileExistsError):
        eoi.eoi_cube_export(spark, sf01, run_date=dt.date(2026, 3, 5), out_dir=scratch_dir)


def test_export_name_rules():
    assert eoi.cube_file_name(["02/2026"], "Data Analyst", dt.date(2026, 3, 5)) == \
        "eoi_02-2026_Data_Analyst_20260305.csv"
    assert eoi.cube_file_name(None, None, dt.date(2026, 3, 5)) == "eoi_All-Months_All_20260305.csv"


def write_extract(path, header, rows):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def test_extract_files_header_check(spark, scratch_dir):
    header = eoi.RAW_COLUMNS
    # Made-up extract rows for the test.
    row = ["1", "02/2026", "subclass 190", "261313 Software Engineer", "SUBMITTED", "80", "VIC",
           "2025-12-01", "2026-03-05 10:00:00", "a.csv"]
    good, bad = os.path.join(scratch_dir, "a.csv"), os.path.join(scratch_dir, "b.csv")
    write_extract(good, header, [row, row])
    write_extract(bad, header[::-1], [row[::-1]])
    rows = eoi.read_extract_files(spark, [good]).collect()
    assert len(rows) == 2 and rows[0].points == 80
    with pytest.raises(Exception):
        eoi.read_extract_files(spark, [good, bad]).collect()


def test_extract_merge_single_file(spark, sf01, scratch_dir):
    out = os.path.join(scratch_dir, "merged.csv")
    merged = eoi.eoi_extract_merge(spark, sf01, out_path=out)
    with open(out, newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == merged.columns
    assert sum(1 for line in lines if line == merged.columns) == 1
    assert len(lines) - 1 == merged.count()
    assert [int(line[0]) for line in lines[1:]] == sorted(int(line[0]) for line in lines[1:])


def test_snapshot_schema_check_and_quarantine(spark):
    with pytest.raises(SchemaMismatch):
        check_schema(spark.createDataFrame([(1, "x")], "eoi_id long, as_at_month string"), "eoi_records")
    # Made-up raw rows: one unreadable month, one unreadable visa.
    raw = spark.createDataFrame(
        [(1, "13/2025", "subclass 190", None, "SUBMITTED", 70, None, None, None, "f"),
         (2, "02/2026", "visa", None, "SUBMITTED", 70, None, None, None, "f"),
         (3, "2/2026", "Subclass 491 ", " 261313  Software   Engineer ", "invited ", 85, " vic", None,
          dt.datetime(2026, 3, 5), "f")],
        "eoi_id long, as_at_month string, visa_type string, occupation string, eoi_status string, "
        "points int, nominated_state string, submitted_on date, loaded_at timestamp_ntz, extract_file string")
    reasons = {r.eoi_id: r.reason for r in eoi.quarantine(raw).collect()}
    assert reasons == {1: "unreadable month", 2: "unreadable visa"}
    occ = spark.createDataFrame([("999999", "Other")], "occupation_code string, occupation_title string")
    snap = eoi.snapshot_from(raw, occ).collect()
    assert [(r.eoi_id, r.as_at_month, r.visa_type, r.occupation_code, r.occupation_title, r.eoi_status,
             r.nominated_state) for r in snap] == [
        (3, dt.date(2026, 2, 1), "subclass 491", "261313", "Software Engineer", "INVITED", "VIC")]

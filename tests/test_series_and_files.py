"""Employment series, revisions and shares, and merged extract files, on small rows made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt

from skillstat.plans import eoi_files, nero_series
from tests.test_releases import csv_text, zip_bytes

JAN, FEB, MAR, APR = (dt.date(2026, m, 1) for m in (1, 2, 3, 4))
LINES = "dataset string, sa4_code string, occupation_code string, month date, release_month date, employed long"


def line(occupation, month, employed, sa4="1"):
    return ["NSW", sa4, "S", occupation, "job", f"{month}", employed]


def test_series_takes_newest_figures_of_readable_current_releases(spark, tmp_path):
    first = zip_bytes({"a.csv": csv_text([line("x", JAN, "5"), line("x", JAN, "7"), line("y", JAN, "")])})
    replaced = zip_bytes({"a.csv": csv_text([line("x", JAN, "99")])})
    second = zip_bytes({"A.CSV": csv_text([line("x", JAN, "8"), line("x", FEB, "3"), line("x", FEB, "4", sa4="")])})
    third = zip_bytes({"a.csv": csv_text([line("x", JAN, ""), line("x", FEB, "2")])})
    landed = dt.datetime(2026, 5, 1)
    rows = [(1, "d", FEB, landed, first), (2, "d", MAR, landed, replaced), (3, "d", MAR, landed, second),
            (4, "d", APR, landed, third), (5, "d", dt.date(2026, 5, 1), landed, third[:60])]   # the last is cut off
    spark.createDataFrame(rows, "release_id long, dataset string, release_month date, landed_at timestamp_ntz, "
                                "content binary").write.parquet(f"{tmp_path}/employment_series.parquet")
    series = nero_series.nero_series_build(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    got = {(r.occupation_code, r.month): (r.employed, r.as_of, r.first_employed, r.n_releases) for r in series.collect()}
    assert got == {("x", JAN): (8, MAR, 7, 3), ("x", FEB): (2, APR, 3, 2), ("y", JAN): (None, None, None, 1)}
    assert [r.release_id for r in spark.read.parquet(f"{tmp_path}/out/errors").collect()] == [5]
    changes = {(r.month, r.release_month): (r.prev_release, r.n_cells, r.n_revised, r.revision)
               for r in nero_series.nero_revisions(spark, str(tmp_path)).collect()}
    assert changes == {(JAN, MAR): (FEB, 1, 1, 1), (FEB, APR): (MAR, 1, 1, -1)}


def test_revisions_compare_only_cells_of_the_previous_release(spark):
    # "x" is missing from the March release, so April has nothing to compare it with.
    rows = [("d", "1", "x", JAN, FEB, 5), ("d", "1", "x", JAN, APR, 6), ("d", "1", "y", JAN, FEB, 1),
            ("d", "1", "y", JAN, MAR, 1), ("d", "1", "y", JAN, APR, 4)]
    got = nero_series.revisions_of(spark.createDataFrame(rows, LINES)).collect()
    assert sorted((r.release_month, r.prev_release, r.n_cells, r.n_revised, r.prev_employed, r.employed, r.revision)
                  for r in got) == [(MAR, FEB, 1, 0, 1, 1, 0), (APR, MAR, 1, 1, 1, 4, 3)]


def test_state_shares(spark):
    rows = [("d", JAN, "NSW", 3), ("d", JAN, None, 1), ("d", FEB, "NSW", 1), ("d", FEB, "VIC", 1), ("d", FEB, None, None),
            ("d", APR, "NSW", None), ("d", None, "NSW", 9), ("d", dt.date(2026, 5, 1), "NSW", 2)]
    shares = nero_series.state_shares_of(
        spark.createDataFrame(rows, "dataset string, month date, state_name string, employed long"))
    assert {(r.month, r.state_name): tuple(r)[3:] for r in shares.collect()} == {
        (JAN, "NSW"): (3, 0.75, None, None), (JAN, None): (1, 0.25, None, None),
        (FEB, "NSW"): (1, 0.5, 0.75, -0.25), (FEB, "VIC"): (1, 0.5, 0.0, 0.5), (FEB, None): (0, 0.0, 0.25, -0.25),
        (APR, "NSW"): (0, None, None, None), (dt.date(2026, 5, 1), "NSW"): (2, 1.0, None, None)}


def test_merged_files_are_checked_as_a_whole(spark, tmp_path):
    header = "EOI ID,As At Month,Visa Type,Occupation,EOI Status,Points,Nominated State,Submitted On"
    good = f'﻿{header}\r\n1,01/2026,v,"a, ""b""",SUBMITTED,,NSW,2025-12-01\r\n\r\n1,01/2026,v, x ,HOLD,65,,\r\n'
    swapped = "Points,EOI ID,As At Month,Visa Type,Occupation,EOI Status,Nominated State,Submitted On\n70,2,m,v,o,s,,\n"
    files = {1: ("a", good), 2: ("b", swapped), 3: ("b", swapped.replace("70", "7x")), 4: ("c", ""),
             5: ("d", header.replace("Points,", "") + "\n"), 6: ("e", header + "\n1,2\n"),
             7: ("f", header + "\n1,m,v,o,s,65,,2026-02-30\n"), 8: ("g", f"{header}\n3,m,v,o,s,1,,\n"), 9: ("g", header)}
    rows = [(i, path, dt.datetime(2026, 1, 1), text.encode()) for i, (path, text) in files.items()]
    spark.createDataFrame(rows, "file_id long, path string, landed_at timestamp_ntz, content binary").write.parquet(
        f"{tmp_path}/extract_files.parquet")
    merged = eoi_files.eoi_csv_merge(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert [tuple(r) for r in merged.orderBy("path", "line_no").collect()] == [
        ("a", 1, 1, "01/2026", "v", 'a, "b"', "SUBMITTED", None, "NSW", dt.date(2025, 12, 1)),
        ("a", 2, 1, "01/2026", "v", " x ", "HOLD", 65, None, None), ("b", 1, 2, "m", "v", "o", "s", 70, None, None)]
    assert {r.file_id for r in spark.read.parquet(f"{tmp_path}/out/rejected").collect()} == {3, 5, 6, 7}
    with open(f"{tmp_path}/out/eoi_extracts.csv", newline="") as file:
        lines = list(csv.reader(file))
    assert lines[0] == merged.columns and len(lines) == 4

"""Saved export requests against plain counting of the snapshot."""

from __future__ import annotations

import csv
import datetime as dt
from collections import Counter

from skillstat.operators.selection import pick_dimensions
from skillstat.plans.eoi import clean_snapshot
from skillstat.plans.eoi_requests import SAVED_REQUESTS, ExportRequest, eoi_batch_export


def test_requests_equal_plain_counting(spark, sf01, tmp_path):
    got = Counter()
    for r in eoi_batch_export(spark, sf01, out_dir=str(tmp_path)).collect():
        got[tuple(r)[:-1]] += r.eoi_count
    expected = Counter()
    names = ["eoi_engineer_any_VIC_subclass_190_20260305_090000.csv", "eoi_any_any_any_any_20260305_090000.csv",
             "eoi_manager_75_any_subclass_491_20260305_090000.csv"]
    for r in clean_snapshot(spark, sf01).collect():
        occupation = None if None in (r.occupation_code, r.occupation_title) else f"{r.occupation_code} {r.occupation_title}"
        text = (occupation or "").lower()
        head = (r.as_at_month, r.visa_type)
        if "engineer" in text and r.nominated_state == "VIC" and r.visa_type == "subclass 190":
            expected[(1, names[0], *head, occupation, r.eoi_status, r.points, None)] += 1
        expected[(2, names[1], *head, None, r.eoi_status, None, r.nominated_state)] += 1
        if "manager" in text and r.points == 75 and r.visa_type == "subclass 491":
            expected[(3, names[2], *head, occupation, r.eoi_status, None, r.nominated_state)] += 1
    assert got == expected
    with open(tmp_path / names[1], encoding="utf-8") as file:
        lines = list(csv.reader(file))
    assert lines[0] == ["as_at_month", "visa_type", "eoi_status", "nominated_state", "eoi_count"]
    assert len(lines) - 1 == sum(1 for row in expected if row[0] == 2)


def test_names_and_toggles():
    assert ExportRequest(points=80).file_name(dt.datetime(2026, 1, 2, 3, 4, 5)) == "eoi_any_80_any_any_20260102_030405.csv"
    assert SAVED_REQUESTS[0].shown() == ["as_at_month", "visa_type", "occupation", "eoi_status", "points"]
    assert pick_dimensions(["a", "b", "c"], toggles={"c": "Y", "a": "N", "b": "Y", "x": "Y"}) == ["b", "c"]

"""Waiting EOIs, nomination outlook, status changes and quarantine on small test-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from skillstat.plans import eoi_waiting, outlook

LINE_SCHEMA = ("eoi_id long, as_at_month string, visa_type string, occupation string, eoi_status string, points int, "
               "nominated_state string, submitted_on date")


def line(eoi_id, month, status, points=80, submitted=dt.date(2025, 10, 20)):
    # Made-up extract lines.
    return (eoi_id, month, "subclass 190", "261313 Software Engineer", status, points, "VIC", submitted)


LINES = [line(1, "11/2025", "SUBMITTED"), line(1, "11/2025", "SUBMITTED"), line(1, "12/2025", "SUBMITTED", None),
         line(1, "12/2025", "SUBMITTED"), line(1, "01/2026", "INVITED"),
         line(2, "11/2025", "SUBMITTED"), line(2, "12/2025", "INVITED"), line(2, "12/2025", "SUBMITTED"),
         line(3, "11/2025", "SUBMITTED"), line(3, "01/2026", "SUBMITTED"),          # not seen in December
         line(4, "12/2025", "SUBMITTED", None), line(4, "01/2026", "CLOSED"),
         line(None, "11/2025", "SUBMITTED"), line(5, "13/2025", "SUBMITTED")]


def test_waiting_curve(spark):
    got = [tuple(r) for r in eoi_waiting.waiting_curve_of(spark.createDataFrame(LINES, LINE_SCHEMA)).orderBy("wait").collect()]
    # In November EOIs 1 and 2 are followed up, one is invited; in December EOI 1 is.
    assert got == [("subclass 190", 80, 1, 2, 1, 0.5, 0.5), ("subclass 190", 80, 2, 1, 1, 1.0, 0.0)]


def test_waiting_rows_know_the_next_month_only_as_an_outcome(spark):
    got = {(r.eoi_id, r.month.month): (r.invited, r.points) for r in
           eoi_waiting.waiting_rows(spark.createDataFrame(LINES, LINE_SCHEMA)).collect()}
    assert got == {(1, 11): (False, 80), (1, 12): (True, 80), (2, 11): (True, 80), (3, 11): (False, 80),
                   (3, 1): (None, 80), (4, 12): (False, None)}


def test_backtest_learns_from_earlier_months_only(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        month, points = dt.date(2025, 9, 1) if i % 2 else dt.date(2026, 2, 1), rng.choice([60, 70, 80, 90])
        rows.append((i, month, rng.random() < (points - 55) / 40, float(points), 1.0, "190", "VIC", str(i % 5)))
    # Outcomes after the split that contradict the rest must not matter to a later score.
    rows.append((9999, dt.date(2026, 3, 1), None, 60.0, 1.0, "189", "new", "new"))
    frame = spark.createDataFrame(rows, "eoi_id long, month date, invited boolean, points double, wait double, "
                                        "visa_type string, state string, occupation string")
    scored, report = eoi_waiting.backtest(frame)
    assert scored.count() == 1501 and scored.filter("chance <= 0 or chance >= 1").count() == 0
    losses = report.first()
    assert losses.model_log_loss < 0.9 * losses.constant_log_loss
    with pytest.raises(ValueError, match="no EOI waited"):
        eoi_waiting.backtest(frame.filter("month > '2026-01-01'"))


def test_nomination_outlook(spark):
    def eois(state, visa, month, status, points, n=1):
        return [(state, visa, dt.date(2026, month, 1), status, points)] * n
    snapshot = spark.createDataFrame(
        eois("VIC", "subclass 190", 1, "INVITED", 90) + eois("VIC", "subclass 190", 2, "INVITED", None)
        + eois("VIC", "subclass 190", 2, "INVITED", 85, 2) + eois("VIC", "subclass 190", 3, "HOLD", 70, 3)
        + eois("NSW", "subclass 491", 2, "SUBMITTED", 70) + eois(None, "subclass 190", 4, "SUBMITTED", 70)
        + eois("VIC", "subclass 190", 4, "SUBMITTED", 70, 2),
        "nominated_state string, visa_type string, as_at_month date, eoi_status string, points int")
    report = spark.createDataFrame([("VIC", "Open", "u", True), ("NSW", "Check website", "v", False)],
                                   "state string, status string, link string, fetched boolean")
    places = spark.createDataFrame([("VIC", "subclass 190", 1200)], "state string, visa_type string, allocated long")
    got = {(r.state, r.visa_type[-3:]): tuple(r)[2:] for r in
           outlook.outlook_of(report, places, outlook.invitation_state_of(snapshot)).collect()}
    assert got == {("VIC", "190"): ("Open", "u", True, 1200, 2, dt.date(2026, 2, 1), 3, 85),
                   ("VIC", "491"): ("Open", "u", True, None, 0, None, 0, None),
                   ("NSW", "190"): ("Check website", "v", False, None, 0, None, 0, None),
                   ("NSW", "491"): ("Check website", "v", False, None, 0, None, 0, None)}

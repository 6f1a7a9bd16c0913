"""Version history of EOIs and the change log of quotas on small test-built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from skillstat.plans import eoi, eoi_versions, quota_changes

COLUMNS = ("eoi_id long, as_at_month date, visa_type string, occupation_code string, eoi_status string, points int, "
           "nominated_state string, submitted_on date")


def row(eoi_id, month, points=80, status="SUBMITTED", state="VIC"):
    return (eoi_id, dt.date(2025 + month // 12, month % 12 + 1, 1), "subclass 190", None, status, points, state, None)


def test_versions(spark):
    rows = [row(1, 10), row(1, 11), row(1, 12, 85), row(1, 14, 85), row(1, 15, None, "INVITED"), row(2, 3, None)]
    got = [(r.eoi_id, r.version_no, str(r.valid_from), str(r.valid_to), r.points, r.changed) for r in
           eoi_versions.versions_of(spark.createDataFrame(rows, COLUMNS)).orderBy("eoi_id", "version_no").collect()]
    assert got == [(1, 1, "2025-11-01", "2025-12-01", 80, []), (1, 2, "2026-01-01", "2026-01-01", 85, ["points"]),
                   (1, 3, "2026-03-01", "2026-03-01", 85, []),
                   (1, 4, "2026-04-01", "2026-04-01", None, ["eoi_status", "points"]),
                   (2, 1, "2025-04-01", "2025-04-01", None, [])]


def test_versions_give_back_the_snapshot(spark, sf01):
    snapshot = eoi.clean_snapshot(spark, sf01).select("eoi_id", "as_at_month", *eoi_versions.TRACKED)
    versions = eoi_versions.eoi_version_history(spark, sf01)
    months = eoi_versions.months_of(versions)
    assert versions.count() < snapshot.count() == months.count()
    assert months.exceptAll(snapshot).isEmpty()


def test_change_log_leads_from_the_first_page_to_every_later_one(spark):
    rng = random.Random(3)
    pages, figures = [], {}
    for page in range(40):
        site, year = rng.choice([("planning", "2025-26"), ("planning", "2026-27"), ("allocations", None)])
        # Several pages share a time, and some months have none.
        pages.append((page, dt.datetime(2026, rng.choice([1, 2, 5]), rng.randrange(1, 4))))
        for name in rng.sample("abcd", rng.randrange(1, 5)):
            figures[site, year, page, rng.choice([name, None]), "x"] = rng.choice([None, 5, 6])
    table = spark.createDataFrame([(*k, v) for k, v in figures.items()],
                                  "site string, program_year string, page_id long, group_name string, item string, places long")
    fetched = spark.createDataFrame(pages, "page_id long, fetched_at timestamp_ntz")
    log = quota_changes.change_log_of(table, fetched).collect()
    order = {page: (at, page) for page, at in pages}
    for series in {key[:2] for key in figures}:
        mine = sorted({key[2] for key in figures if key[:2] == series}, key=order.get)
        state = {key[3:]: v for key, v in figures.items() if key[:3] == (*series, mine[0])}
        for before, page in zip(mine, mine[1:]):
            for r in log:
                if r.page_id == page:
                    figure = (r.group_name, r.item)
                    assert r.prev_page_id == before and (r.site, r.program_year) == series
                    assert (figure in state) == (r.change != "added") and state.get(figure) == r.prev_places
                    if r.change == "removed":
                        del state[figure]
                    else:
                        state[figure] = r.places
            assert state == {key[3:]: v for key, v in figures.items() if key[:3] == (*series, page)}
    assert {r.page_id for r in log} and all(r.change != "changed" or r.places != r.prev_places for r in log)


def test_figures_of_both_sites(spark):
    planning = spark.createDataFrame([(1, "Skill", "Employer", "2025-26", 5, None), (1, "Skill", "Employer", "2025-26", 7, None),
                                      (2, None, None, None, None, "no table")],
                                     "page_id long, visa_stream string, category string, program_year string, places long, "
                                     "error string")
    allocations = spark.createDataFrame([(3, "Victoria", 10, None)],
                                        "page_id long, state string, subclass_190 long, subclass_491 long")
    got = quota_changes.quota_figures(planning, allocations).orderBy("page_id", F.col("item")).collect()
    assert [tuple(r) for r in got] == [("planning", "2025-26", 1, "Skill", "Employer", 7),
                                       ("allocations", None, 3, "Victoria", "subclass 190", 10),
                                       ("allocations", None, 3, "Victoria", "subclass 491", None)]

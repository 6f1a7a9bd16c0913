"""Reusable operators on small test-built frames."""

from __future__ import annotations

import os
from skillstat.operators import selection, windows
from skillstat.sources.files import read_csv, read_pages

ROWS = "page_id long, table_idx int, row_idx int, header array<string>, cells array<string>"


def test_number_chunks_by_blocks(spark):
    df = spark.createDataFrame([("NSW" if i <= 7 else "VIC", i) for i in range(1, 11)], "k string, line long")
    out = {r.line: r.chunk for r in windows.number_chunks(df, ["k"], ["line"], size=3, block=2).collect()}
    assert [out[i] for i in range(1, 8)] == [1, 1, 1, 2, 2, 2, 3]
    assert [out[i] for i in range(8, 11)] == [1, 1, 1]


def test_selections(spark):
    df = spark.createDataFrame([("261313 Software Engineer", "subclass 190"), ("100%_x", "subclass 491")],
                               "occupation string, visa_type string")
    assert selection.select_search(df, "occupation", "ENGINEER").count() == 1
    assert selection.select_search(df, "occupation", "%_").count() == 1
    assert selection.select_search(df, "occupation", "  ").count() == 2
    assert selection.resolve_field(["eoi_id", "occupation", "job_title"], ["job", "occup"]) == "occupation"
    assert selection.select_match(df, ["occup"], "*engin??r").count() == 1
    assert selection.pick_dimensions(["m", "v", "o"], positions=[0, 2, 12], always=["m"]) == ["m", "o"]
    assert selection.select_values(df, [("visa_type", ["subclass 190"]),
                                        ("visa_type", ["subclass 491"])]).count() == 1


def test_read_csv_and_pages(spark, scratch_dir):
    a = os.path.join(scratch_dir, "a.csv")
    with open(a, "w") as fh:
        fh.write('x,y\n1,"q, r"\n2,\n')
    rows = read_csv(spark, [a], schema="x int, y string").orderBy("row_order").collect()
    assert [(r.x, r.y) for r in rows] == [(1, "q, r"), (2, None)]
    p = os.path.join(scratch_dir, "p.html")
    with open(p, "w") as fh:
        fh.write("<html><body><table><tr><td>1</td></tr></table>\n</body></html>")
    pages = read_pages(spark, [p]).collect()
    assert len(pages) == 1 and pages[0].html.startswith("<html>") and pages[0].url.endswith("p.html")


def test_recent_months_order_by_date(spark, sf01):
    from skillstat.plans import eoi
    rows = eoi.eoi_recent_months(spark, sf01, n=5).orderBy("recency").collect()
    assert [r.recency for r in rows] == [1, 2, 3, 4, 5]
    starts = [r.month_start for r in rows]
    assert starts == sorted(starts, reverse=True)
    everything = eoi.eoi_recent_months(spark, sf01).collect()
    by_text = {r.as_at_month: r.recency for r in everything}
    if "12/2025" in by_text and "02/2026" in by_text:
        assert by_text["02/2026"] < by_text["12/2025"]

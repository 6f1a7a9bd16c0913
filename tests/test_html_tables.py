"""Table extraction, harvest and quota pages on small test-built pages."""

from __future__ import annotations

import datetime as dt
import html
import json

from pyspark.sql import functions as F
from skillstat.sinks.derived import derived_by_file

PAGE_SCHEMA = "page_id long, url string, site string, fetched_at timestamp_ntz, http_status int, html string"


def pages_df(spark, docs, site="stats"):
    """Made-up pages for the tests, one per document."""
    rows = [(i, f"https://example.test/{i}", site, dt.datetime(2026, 1, 1 + i), 200, h)
            for i, h in enumerate(docs)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def planning_page(blocks, extra=""):
    payload = json.dumps({"content": blocks, "version": 1})
    return (f'<html><body><form><input type="hidden" id="schema-payload" '
            f'value="{html.escape(payload, quote=True)}"></form>{extra}</body></html>')


QUOTA_TABLE = """<table>
<tr><th colspan="4">Planning levels</th></tr>
<tr><th>Visa Stream</th><th colspan="2">Category</th><th>2025-26&#8203;</th></tr>
<tr><td rowspan="2">Skill</td><td colspan="2">Employer</td><td>4,000</td></tr>
<tr><td colspan="2">Regional&#8203;</td><td>3,000</td></tr>
<tr><td></td><td colspan="2">Talent</td><td>N/A</td></tr>
<tr><td>Family</td><td colspan="2">Partner</td><td>500</td></tr>
</table><table><tr><th>ignored</th></tr><tr><td>1</td></tr></table>"""


HIDDEN_TABLE = '<table style="display: none"><tr><th>A</th></tr><tr><td>hidden</td></tr></table>'


def test_a_new_page_file_is_the_only_one_parsed(spark, tmp_path):
    parsed = []

    def build(pages):
        parsed.append(sorted(r.page_id for r in pages.collect()))
        return pages.select("page_id")

    def read():
        return sorted(r.page_id for r in derived_by_file(spark, f"pages-{tmp_path.name}", path, build).collect())

    path = str(tmp_path / "pages.parquet")
    spark.range(3).select(F.col("id").alias("page_id")).coalesce(1).write.parquet(path)
    assert read() == read() == [0, 1, 2] and parsed == [[0, 1, 2]]
    spark.range(7, 9).select(F.col("id").alias("page_id")).coalesce(1).write.mode("append").parquet(path)
    assert read() == [0, 1, 2, 7, 8] and parsed[1:] == [[7, 8]]
    # A replaced table is parsed again.
    spark.range(5).select(F.col("id").alias("page_id")).coalesce(1).write.mode("overwrite").parquet(path)
    assert read() == [0, 1, 2, 3, 4] and len(parsed) == 3

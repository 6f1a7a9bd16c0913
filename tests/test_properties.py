"""Property checks: round trips and invariants over generated inputs."""

from __future__ import annotations

import html
from hypothesis import strategies as st
from skillstat.plans import eoi

cell_text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc", "Zs", "Zl", "Zp")),
                    min_size=1, max_size=8)


def test_results_do_not_depend_on_partitioning(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in eoi.eoi_status_transitions(spark, sf01).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(tuple(r) for r in eoi.eoi_status_transitions(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b

"""Work on rows with seldom repeated keys: one shuffle, one sort, and partitions that do not grow with the input."""

from __future__ import annotations

from skillstat.plans import eoi
from skillstat.sources import tables

from .test_plans import plan_of


def test_partitions_follow_the_input(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "PART_MB", 0.01)
    sizes = {}
    for n in (20_000, 200_000):
        spark.range(n).write.parquet(f"{scratch_dir}/a b/{n}")
        rows = tables.gathered(spark.read.parquet(f"{scratch_dir}/a b/{n}"), "id")
        assert rows.count() == n
        sizes[n] = rows.rdd.getNumPartitions()
    assert 5 * sizes[20_000] < sizes[200_000]


def test_snapshot_is_shuffled_and_sorted_once(spark, sf01):
    snapshot = eoi.snapshot_from(eoi.raw_records(spark, sf01), eoi.occupation_catalogue(spark, sf01))
    plan = plan_of(snapshot)
    assert plan.count(" Exchange ") == 1
    assert plan.count("Sort [") == 1


def test_snapshot_write_needs_no_further_sort(spark, sf01):
    snapshot = eoi.snapshot_from(eoi.raw_records(spark, sf01), eoi.occupation_catalogue(spark, sf01))
    assert plan_of(snapshot.sortWithinPartitions("as_at_month")).count("Sort [") == 1


def test_repeats_are_counted_in_small_partitions(spark, sf01):
    # Before the shuffle a task would hold the pairs of its whole part of the input.
    scans = plan_of(eoi.eoi_data_quality(spark, sf01)).split("REPARTITION_BY_NUM")
    assert len(scans) == 2
    assert "Aggregate" not in scans[1].split("FileScan")[0]

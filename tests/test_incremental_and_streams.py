"""Restart and replay behaviour of the incremental merge and streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
from skillstat.streaming import eoi_landing

RAW_SCHEMA = ("eoi_id long, as_at_month string, visa_type string, occupation string, eoi_status string, "
              "points int, nominated_state string, submitted_on date, loaded_at timestamp_ntz, "
              "extract_file string")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def land(spark, rows, folder, name):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def made_up_rows(ids, day, file):
    # Made-up extract rows for the test.
    return [(i, "02/2026", "subclass 190", "261313 Software Engineer", "SUBMITTED", 80, "VIC",
             dt.date(2025, 12, 1), dt.datetime(2026, 3, day), file) for i in ids]


def test_dedup_stream_restart_writes_each_row_once(spark, scratch_dir):
    landing, sink, ck = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ck"
    os.makedirs(landing)
    first = made_up_rows([1, 2, 3], 5, "a.csv")
    land(spark, first + first[:1], landing, "b1")
    schema = spark.createDataFrame([], RAW_SCHEMA).schema
    eoi_landing.dedup_landing(eoi_landing.landing_stream(spark, f"{landing}/*", schema), sink, ck).awaitTermination()
    # Later deliveries repeat rows 1 and 2 and add row 4; the job restarts from its checkpoint.
    land(spark, first[:2] + made_up_rows([4], 9, "b.csv"), landing, "b2")
    eoi_landing.dedup_landing(eoi_landing.landing_stream(spark, f"{landing}/*", schema), sink, ck).awaitTermination()
    out = spark.read.parquet(sink)
    assert out.count() == 4
    assert sorted(r.eoi_id for r in out.collect()) == [1, 2, 3, 4]


def test_pool_counts_stream_matches_batch(spark, scratch_dir):
    landing, table, ck = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ck"
    os.makedirs(landing)
    land(spark, made_up_rows([1, 2], 5, "a.csv") + made_up_rows([2], 6, "a.csv"), landing, "b1")
    schema = spark.createDataFrame([], RAW_SCHEMA).schema
    eoi_landing.pool_counts(eoi_landing.landing_stream(spark, f"{landing}/*", schema), table, ck).awaitTermination()
    land(spark, made_up_rows([2, 3], 30, "a_correction.csv"), landing, "b2")
    eoi_landing.pool_counts(eoi_landing.landing_stream(spark, f"{landing}/*", schema), table, ck).awaitTermination()
    got = [(r.as_at_month, r.visa_type, r.n_eoi) for r in eoi_landing.read_pool_counts(spark, table).collect()]
    assert got == [(dt.date(2026, 2, 1), "subclass 190", 3)]


def test_dedup_state_is_kept_on_disk(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    land(spark, made_up_rows([1, 2, 2], 5, "a.csv"), landing, "b1")
    schema = spark.createDataFrame([], RAW_SCHEMA).schema
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    stream = eoi_landing.landing_stream(spark, f"{landing}/*", schema)
    query = eoi_landing.dedup_landing(stream, f"{scratch_dir}/sink", f"{scratch_dir}/ck")
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before

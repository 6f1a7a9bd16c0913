"""Approximate and learnt results checked against exact or held-out values."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from skillstat.functions.text import leading_code
from skillstat.plans import eoi, eoi_model


def test_approx_distinct_bounds(spark, sf01):
    got = {r.occupation_code: (r.n_rows, r.approx_eois) for r in eoi.eoi_approx_distinct(spark, sf01).collect()}
    raw = eoi.raw_records(spark, sf01).filter(F.col("occupation").isNotNull())
    exact = raw.groupBy(leading_code("occupation").alias("c")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("eoi_id").alias("d")).collect()
    assert len(got) == len(exact)
    for r in exact:
        n_rows, est = got[r.c]
        assert n_rows == r.n
        if r.d <= 100:
            assert est == r.d
        elif r.d > 1000:
            assert abs(est - r.d) <= 0.05 * r.d


def test_heavy_occupations_bounds(spark, sf01):
    raw = eoi.raw_records(spark, sf01)
    n = raw.count()
    exact = {r.c: r.k for r in raw.groupBy(leading_code("occupation").alias("c"))
             .agg(F.count(F.lit(1)).alias("k")).collect() if r.c is not None}
    got = {r.occupation_code: r.approx_rows for r in eoi.eoi_heavy_occupations(spark, sf01).collect()}
    for code, k in exact.items():
        if k >= 0.02 * n:
            assert code in got
        if k < 0.015 * n:
            assert code not in got
    for code, k in got.items():
        assert abs(k - exact[code]) <= 0.005 * n


def test_points_quantiles_within_rank_tolerance(spark, sf01):
    snap = eoi.clean_snapshot(spark, sf01).filter(
        F.col("points").isNotNull() & F.col("occupation_code").isNotNull())
    values = {}
    for r in snap.select("as_at_month", "occupation_code", "points").collect():
        values.setdefault((r.as_at_month, r.occupation_code), []).append(r.points)
    for r in eoi.eoi_approx_points_quantiles(spark, sf01).collect():
        pts = sorted(values[(r.as_at_month, r.occupation_code)])
        n = len(pts)
        assert r.n_eoi == n
        for p, q in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(pts) if v == p]
            tol = 0 if n <= 100 else 0.01 * n
            assert any(abs(k - target) <= tol for k in ranks)


def test_invite_model_learns_a_real_signal(spark):
    # Made-up snapshot: waiting EOIs with 90+ points are invited far more often.
    rng = random.Random(7)
    rows = []
    for eoi_id in range(4000):
        pts = rng.choice([65, 70, 75, 80, 85, 90, 95, 100])
        for m in range(1, 13):
            month = dt.date(2025, m, 1)
            invited = rng.random() < (0.25 if pts >= 90 else 0.02)
            rows.append((eoi_id, month, "subclass 189", "261313", "Software Engineer",
                         "INVITED" if invited else "SUBMITTED", pts, None))
            if invited:
                break
    snap = spark.createDataFrame(rows, "eoi_id long, as_at_month date, visa_type string, "
                                      "occupation_code string, occupation_title string, eoi_status string, "
                                      "points int, nominated_state string")
    pdf = eoi_model.invite_likelihood_of(snap, holdout_months=3).toPandas()
    y, p = pdf.invited_next.values.astype(float), pdf.p_invite.values
    base = y.mean()

    def log_loss(q):
        q = np.clip(q, 1e-6, 1 - 1e-6)
        return -np.mean(y * np.log(q) + (1 - y) * np.log(1 - q))

    # Held-out months: the model beats the constant base rate and ranks the
    # high-points group well above the rest.
    assert log_loss(p) < log_loss(np.full_like(p, base))
    hi = pdf.points.values >= 90
    assert p[hi].mean() > 3 * p[~hi].mean()

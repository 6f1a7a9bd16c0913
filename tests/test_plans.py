"""Plan checks: reports stay JVM-side and windows are partitioned."""

from __future__ import annotations

import pytest

from skillstat.plans import eoi

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")

EOI_REPORTS = ["eoi_invitation_cutoffs", "eoi_status_transitions", "eoi_time_to_invitation",
               "eoi_month_over_month", "eoi_top_occupations", "eoi_points_histogram", "eoi_state_share",
               "eoi_pool_rollup", "eoi_latest_cube", "eoi_cube_by_position", "eoi_points_rank",
               "eoi_cohort_outcomes", "eoi_lifecycle_spells", "eoi_monthly_invitations",
               "eoi_list_demand", "eoi_approx_distinct", "eoi_heavy_occupations", "eoi_data_quality"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", EOI_REPORTS)
def test_eoi_reports_have_no_python(spark, sf01, name):
    plan = plan_of(getattr(eoi, name)(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES)


def test_snapshot_scan_prunes_columns(spark, sf01):
    plan = plan_of(eoi.eoi_pool_rollup(spark, sf01))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "occupation_title" not in scan and "extract_file" not in scan

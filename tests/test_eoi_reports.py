"""EOI snapshot and reports, compared with the reference SQL over sf0.01."""

from __future__ import annotations

import pytest

from skillstat.plans import eoi, eoi_sql

from .compare import assert_same_rows

CASES = [
    ("clean_snapshot", "SNAPSHOT_SQL"),
    ("eoi_invitation_cutoffs", "INVITATION_CUTOFFS_SQL"),
    ("eoi_status_transitions", "STATUS_TRANSITIONS_SQL"),
    ("eoi_top_occupations", "TOP_OCCUPATIONS_SQL"),
    ("eoi_points_histogram", "POINTS_HISTOGRAM_SQL"),
    ("eoi_state_share", "STATE_SHARE_SQL"),
    ("eoi_pool_rollup", "POOL_ROLLUP_SQL"),
    ("eoi_cube_by_position", "CUBE_BY_POSITION_SQL"),
    ("eoi_latest_cube", "LATEST_CUBE_SQL"),
    ("eoi_occupation_search", "OCCUPATION_SEARCH_SQL"),
    ("eoi_exact_selection", "EXACT_SELECTION_SQL"),
    ("eoi_pattern_select", "PATTERN_SELECT_SQL"),
    ("eoi_field_values", "FIELD_VALUES_SQL"),
    ("eoi_slice_sizes", "SLICE_SIZES_SQL"),
    ("eoi_recent_months", "RECENT_MONTHS_SQL"),
    ("eoi_month_match", "MONTH_MATCH_SQL"),
    ("eoi_extract_merge", "EXTRACT_MERGE_SQL"),
    ("eoi_cohort_outcomes", "COHORT_OUTCOMES_SQL"),
    ("eoi_lifecycle_spells", "LIFECYCLE_SPELLS_SQL"),
    ("eoi_monthly_invitations", "MONTHLY_INVITATIONS_SQL"),
    ("eoi_points_rank", "POINTS_RANK_SQL"),
    ("eoi_list_demand", "LIST_DEMAND_SQL"),
    ("eoi_late_corrections", "LATE_CORRECTIONS_SQL"),
    ("eoi_data_quality", "DATA_QUALITY_SQL"),
    ("eoi_unknown_occupations", "UNKNOWN_OCCUPATIONS_SQL"),
    ("eoi_month_over_month", "MONTH_OVER_MONTH_SQL"),
    ("eoi_time_to_invitation", "TIME_TO_INVITATION_SQL"),
    ("eoi_export_names", "EXPORT_NAMES_SQL"),
    ("eoi_points_cutoff_trend", "POINTS_CUTOFF_TREND_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf01, job, sql):
    df = getattr(eoi, job)(spark, sf01)
    n = assert_same_rows(df, duck, getattr(eoi_sql, sql))
    assert n > 0

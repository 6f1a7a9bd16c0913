"""Reference SQL (DuckDB dialect) for the EOI reports.

Each constant states, over the landed tables registered as views under their
own names, what the matching job in ``eoi.py`` returns.  The test suite runs
both and compares them; they are not used by the jobs themselves.
"""

# The clean snapshot: one row per EOI and month, latest landed version kept.
CLEAN_SNAPSHOT_CTE = r"""
norm AS (
  SELECT eoi_id,
    CASE WHEN regexp_full_match(trim(as_at_month), '\d{1,2}/\d{4}')
              AND CAST(split_part(trim(as_at_month), '/', 1) AS INT) BETWEEN 1 AND 12
         THEN make_date(CAST(split_part(trim(as_at_month), '/', 2) AS INT),
                        CAST(split_part(trim(as_at_month), '/', 1) AS INT), 1) END AS month,
    NULLIF(regexp_extract(visa_type, '(\d{3})', 1), '') AS vd,
    trim(regexp_replace(occupation, '\s+', ' ', 'g')) AS occ,
    upper(trim(eoi_status)) AS status, points, upper(trim(nominated_state)) AS state,
    submitted_on, loaded_at, extract_file
  FROM eoi_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY eoi_id, month
      ORDER BY loaded_at DESC, extract_file DESC, vd DESC, occ DESC, status DESC,
               points DESC, state DESC, submitted_on DESC) AS rn
  FROM norm WHERE month IS NOT NULL AND vd IS NOT NULL),
snap AS (
  SELECT r.eoi_id, r.month AS as_at_month, 'subclass ' || r.vd AS visa_type,
    NULLIF(regexp_extract(r.occ, '^(\d{6})', 1), '') AS occupation_code,
    COALESCE(o.occupation_title,
             NULLIF(CASE WHEN NULLIF(regexp_extract(r.occ, '^(\d{6})', 1), '') IS NULL THEN r.occ
                         ELSE regexp_extract(r.occ, '^\d{6}\s*(.*)$', 1) END, '')) AS occupation_title,
    r.status AS eoi_status, r.points, r.state AS nominated_state, r.submitted_on,
    r.loaded_at, r.extract_file
  FROM ranked r LEFT JOIN occupations o
    ON o.occupation_code = NULLIF(regexp_extract(r.occ, '^(\d{6})', 1), '')
  WHERE rn = 1)
"""


def _with(body: str) -> str:
    return "WITH " + CLEAN_SNAPSHOT_CTE + body


SNAPSHOT_SQL = _with("SELECT * FROM snap")

INVITATION_CUTOFFS_SQL = _with("""
SELECT as_at_month, visa_type, occupation_code,
  min(points) FILTER (WHERE eoi_status = 'INVITED' AND points IS NOT NULL) AS min_points,
  max(points) FILTER (WHERE eoi_status = 'INVITED' AND points IS NOT NULL) AS max_points,
  count(points) FILTER (WHERE eoi_status = 'INVITED') AS n_invited,
  count(*) AS n_pool
FROM snap GROUP BY ALL
HAVING count(points) FILTER (WHERE eoi_status = 'INVITED') > 0""")

STATUS_TRANSITIONS_SQL = _with("""
, pairs AS (
  SELECT lag(as_at_month) OVER w AS from_month, as_at_month AS to_month,
         lag(eoi_status) OVER w AS from_status, eoi_status AS to_status
  FROM snap WINDOW w AS (PARTITION BY eoi_id ORDER BY as_at_month))
SELECT from_month, to_month,
  CAST(date_diff('month', from_month, to_month) AS INT) AS gap_months,
  from_status, to_status, count(*) AS n_eoi
FROM pairs WHERE from_month IS NOT NULL GROUP BY from_month, to_month, from_status, to_status""")

TOP_OCCUPATIONS_SQL = _with("""
, c AS (
  SELECT as_at_month, occupation_code, min(occupation_title) AS occupation_title, count(*) AS n_active
  FROM snap WHERE eoi_status IN ('SUBMITTED', 'HOLD') AND occupation_code IS NOT NULL
  GROUP BY as_at_month, occupation_code),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY as_at_month
         ORDER BY n_active DESC, occupation_code) AS INT) AS rank FROM c)
SELECT as_at_month, rank, occupation_code, occupation_title, n_active FROM r WHERE rank <= 10""")

POINTS_HISTOGRAM_SQL = _with("""
, h AS (SELECT as_at_month, visa_type, points, count(*) AS n_eoi FROM snap
        WHERE points IS NOT NULL GROUP BY ALL)
SELECT *, sum(n_eoi) OVER (PARTITION BY as_at_month, visa_type ORDER BY points DESC) AS n_at_or_above
FROM h""")

STATE_SHARE_SQL = _with("""
, c AS (SELECT as_at_month, visa_type, nominated_state, count(*) AS n_eoi FROM snap
        WHERE visa_type IN ('subclass 190', 'subclass 491') AND nominated_state IS NOT NULL
        GROUP BY ALL)
SELECT *, n_eoi / sum(n_eoi) OVER (PARTITION BY as_at_month, visa_type) AS share FROM c""")

POOL_ROLLUP_SQL = _with("""
SELECT as_at_month, 2 AS level, visa_type, nominated_state, count(*) AS n_eoi FROM snap GROUP BY ALL
UNION ALL
SELECT as_at_month, 1, visa_type, NULL, count(*) FROM snap GROUP BY as_at_month, visa_type
UNION ALL
SELECT as_at_month, 0, NULL, NULL, count(*) FROM snap GROUP BY as_at_month""")

CUBE_BY_POSITION_SQL = _with("""
SELECT as_at_month, visa_type, nominated_state, count(*) AS eoi_count FROM snap GROUP BY ALL""")

_CUBE_SELECT = """
SELECT strftime(as_at_month, '%m/%Y') AS as_at_month, visa_type,
  occupation_code || ' ' || occupation_title AS occupation, eoi_status, points, nominated_state,
  count(*) AS eoi_count
FROM {src} WHERE {cond} GROUP BY ALL"""

CUBE_EXPORT_SQL = _with(_CUBE_SELECT.format(
    src="snap",
    cond="contains(lower(occupation_code || ' ' || occupation_title), 'engineer') "
         "AND contains(lower(visa_type), '190')"))

LATEST_CUBE_SQL = _with(_CUBE_SELECT.format(
    src="snap",
    cond="as_at_month = (SELECT max(as_at_month) FROM snap) "
         "AND contains(lower(visa_type), 'subclass 190')"))

OCCUPATION_SEARCH_SQL = _with("""
SELECT eoi_id, as_at_month, visa_type, occupation_code, occupation_title, eoi_status, points,
  nominated_state
FROM snap WHERE contains(lower(occupation_code || ' ' || occupation_title), 'developer')""")

EXACT_SELECTION_SQL = _with("""
SELECT eoi_id, as_at_month, visa_type, occupation_code, eoi_status, points, nominated_state
FROM snap WHERE visa_type IN ('subclass 190', 'subclass 491') AND eoi_status IN ('INVITED')
  AND nominated_state IN ('QLD')""")

PATTERN_SELECT_SQL = r"""
SELECT * FROM eoi_records WHERE regexp_full_match(occupation, '(?is).*develop.r.*')"""

FIELD_VALUES_SQL = """
WITH v AS (
  SELECT 'as_at_month' AS field, as_at_month AS value FROM eoi_records
  UNION ALL SELECT 'visa_type', visa_type FROM eoi_records
  UNION ALL SELECT 'occupation', occupation FROM eoi_records
  UNION ALL SELECT 'eoi_status', eoi_status FROM eoi_records
  UNION ALL SELECT 'points', CAST(points AS VARCHAR) FROM eoi_records
  UNION ALL SELECT 'nominated_state', nominated_state FROM eoi_records)
SELECT field, value, count(*) AS n_rows FROM v WHERE value IS NOT NULL AND value <> ''
GROUP BY field, value"""

SLICE_SIZES_SQL = _with("""
, c AS (SELECT as_at_month, nominated_state, count(*) AS n_rows FROM snap GROUP BY ALL)
SELECT *, sum(n_rows) OVER (PARTITION BY as_at_month) AS month_rows FROM c""")

_MONTH_START = r"""CASE WHEN regexp_full_match(trim({c}), '\d{{1,2}}/\d{{4}}')
   AND CAST(split_part(trim({c}), '/', 1) AS INT) BETWEEN 1 AND 12
  THEN make_date(CAST(split_part(trim({c}), '/', 2) AS INT),
                 CAST(split_part(trim({c}), '/', 1) AS INT), 1) END"""

RECENT_MONTHS_SQL = f"""
WITH m AS (SELECT DISTINCT trim(as_at_month) AS as_at_month FROM eoi_records
           WHERE trim(as_at_month) <> ''),
d AS (SELECT as_at_month, {_MONTH_START.format(c='as_at_month')} AS month_start FROM m)
SELECT as_at_month, month_start,
  CAST(row_number() OVER (ORDER BY month_start DESC, as_at_month) AS INT) AS recency
FROM d WHERE month_start IS NOT NULL
QUALIFY recency <= 100"""

MONTH_MATCH_SQL = f"""
WITH req(requested) AS (VALUES ('01/2024'), ('1/2024'), ('12/2026'), ('13/2025'), ('02/2030')),
avail AS (SELECT DISTINCT trim(as_at_month) AS m FROM eoi_records)
SELECT requested, EXISTS (SELECT 1 FROM avail WHERE m = trim(requested)) AS available,
  {_MONTH_START.format(c='requested')} AS month_start
FROM req"""

EXTRACT_MERGE_SQL = """
WITH req(request_pos, m) AS (VALUES (1, '12/2026'), (2, '01/2025'), (3, '13/2025'), (4, '06/2024'))
SELECT CAST(request_pos AS INT) AS request_pos, e.*
FROM eoi_records e JOIN req ON trim(e.as_at_month) = req.m"""

COHORT_OUTCOMES_SQL = _with("""
, e AS (
  SELECT eoi_id, arg_min(as_at_month, as_at_month) AS cohort_month,
    arg_min(visa_type, as_at_month) AS visa_type, arg_max(eoi_status, as_at_month) AS last_status
  FROM snap GROUP BY eoi_id),
o AS (SELECT cohort_month, visa_type,
  CASE WHEN last_status IN ('INVITED', 'LODGED', 'CLOSED') THEN last_status ELSE 'WAITING' END AS o
  FROM e)
SELECT cohort_month, visa_type, count(*) AS n_eoi,
  count(*) FILTER (WHERE o = 'INVITED') AS n_invited,
  count(*) FILTER (WHERE o = 'LODGED') AS n_lodged,
  count(*) FILTER (WHERE o = 'CLOSED') AS n_closed,
  count(*) FILTER (WHERE o = 'WAITING') AS n_waiting,
  count(*) FILTER (WHERE o = 'INVITED') / count(*) AS invited_share
FROM o GROUP BY ALL""")

LIFECYCLE_SPELLS_SQL = _with("""
, f AS (SELECT *, row_number() OVER (PARTITION BY eoi_id ORDER BY as_at_month) AS a,
                  row_number() OVER (PARTITION BY eoi_id ORDER BY as_at_month DESC) AS z FROM snap)
SELECT eoi_id, min(as_at_month) AS first_month, max(as_at_month) AS last_month,
  CAST(count(*) AS INT) AS n_months,
  CAST(date_diff('month', min(as_at_month), max(as_at_month)) + 1 - count(*) AS INT) AS n_gaps,
  max(points) FILTER (WHERE a = 1) AS first_points, max(points) FILTER (WHERE z = 1) AS last_points,
  max(eoi_status) FILTER (WHERE z = 1) AS final_status,
  max(occupation_code) FILTER (WHERE z = 1) AS occupation_code,
  max(visa_type) FILTER (WHERE z = 1) AS visa_type
FROM f GROUP BY eoi_id""")

MONTHLY_INVITATIONS_SQL = _with("""
, f AS (SELECT *, row_number() OVER (PARTITION BY eoi_id ORDER BY as_at_month) AS rn
        FROM snap WHERE eoi_status = 'INVITED')
SELECT as_at_month AS invitation_month, visa_type, nominated_state, count(*) AS n_invited,
  min(points) AS min_points
FROM f WHERE rn = 1 GROUP BY ALL""")

POINTS_RANK_SQL = _with("""
, q AS (SELECT * FROM snap WHERE eoi_status = 'SUBMITTED' AND points IS NOT NULL
        AND occupation_code IS NOT NULL)
SELECT eoi_id, as_at_month, visa_type, occupation_code, points,
  count(*) OVER (PARTITION BY as_at_month, visa_type, occupation_code ORDER BY points DESC
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
   - count(*) OVER (PARTITION BY as_at_month, visa_type, occupation_code, points) AS n_ahead,
  count(*) OVER (PARTITION BY as_at_month, visa_type, occupation_code, points) - 1 AS n_tied,
  count(*) OVER (PARTITION BY as_at_month, visa_type, occupation_code) AS queue_size,
  (count(*) OVER (PARTITION BY as_at_month, visa_type, occupation_code ORDER BY points DESC
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
   - count(*) OVER (PARTITION BY as_at_month, visa_type, occupation_code, points))
   / count(*) OVER (PARTITION BY as_at_month, visa_type, occupation_code) AS pct_ahead
FROM q""")

LIST_DEMAND_SQL = _with("""
SELECT s.as_at_month,
  CASE WHEN s.occupation_code IS NULL OR o.occupation_code IS NULL THEN 'UNKNOWN'
       ELSE coalesce(o.occupation_list, 'NONE') END AS occupation_list,
  count(*) AS n_pool, count(*) FILTER (WHERE s.eoi_status = 'INVITED') AS n_invited,
  count(DISTINCT s.occupation_code) AS n_occupations
FROM snap s LEFT JOIN occupations o ON s.occupation_code = o.occupation_code GROUP BY ALL""")

LATE_CORRECTIONS_SQL = f"""
SELECT as_at_month, extract_file, count(*) AS n_late, count(DISTINCT eoi_id) AS n_eois,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM eoi_records
WHERE date_diff('day', last_day({_MONTH_START.format(c='as_at_month')}), CAST(loaded_at AS DATE)) >= 15
GROUP BY ALL"""

DATA_QUALITY_SQL = r"""
WITH d AS (SELECT extract_file, count(*) AS n_distinct
           FROM (SELECT DISTINCT * FROM eoi_records) GROUP BY extract_file)
SELECT e.extract_file, count(*) AS n_rows, count(*) - any_value(d.n_distinct) AS n_repeats,
  count(*) FILTER (WHERE occupation IS NULL) AS n_null_occupation,
  count(*) FILTER (WHERE points IS NULL) AS n_null_points,
  count(*) FILTER (WHERE visa_type IS NULL OR visa_type NOT IN ('subclass 189', 'subclass 190', 'subclass 491')) AS n_visa_noncanonical,
  count(*) FILTER (WHERE eoi_status IS NULL OR eoi_status NOT IN ('SUBMITTED', 'INVITED', 'LODGED', 'CLOSED', 'HOLD')) AS n_status_noncanonical,
  count(*) FILTER (WHERE occupation IS NOT NULL AND o.occupation_code IS NULL) AS n_unknown_code
FROM eoi_records e JOIN d USING (extract_file)
LEFT JOIN occupations o ON o.occupation_code = regexp_extract(trim(e.occupation), '^(\d{6})', 1)
GROUP BY e.extract_file"""

UNKNOWN_OCCUPATIONS_SQL = f"""
WITH c AS (SELECT *, NULLIF(regexp_extract(trim(occupation), '^(\\d{{6}})', 1), '') AS code
           FROM eoi_records WHERE occupation IS NOT NULL)
SELECT code AS occupation_code, count(*) AS n_rows, count(DISTINCT eoi_id) AS n_eois,
  min({_MONTH_START.format(c='as_at_month')}) AS first_month,
  max({_MONTH_START.format(c='as_at_month')}) AS last_month,
  min(occupation) AS sample_text
FROM c WHERE code IS NOT NULL AND code NOT IN (SELECT occupation_code FROM occupations)
GROUP BY code"""

MONTH_OVER_MONTH_SQL = _with("""
, n AS (SELECT occupation_code, visa_type, as_at_month, count(*) AS c FROM snap GROUP BY ALL),
b AS (SELECT min(as_at_month) AS lo, max(as_at_month) AS hi FROM snap),
k AS (SELECT occupation_code, visa_type, as_at_month FROM n
      UNION SELECT occupation_code, visa_type, as_at_month + INTERVAL 1 MONTH FROM n)
SELECT k.occupation_code, k.visa_type, CAST(k.as_at_month AS DATE) AS as_at_month,
  coalesce(cur.c, 0) AS count, coalesce(prv.c, 0) AS prev_count,
  coalesce(cur.c, 0) - coalesce(prv.c, 0) AS change,
  CASE WHEN coalesce(prv.c, 0) <> 0 THEN (coalesce(cur.c, 0) - prv.c) / prv.c END AS pct_change
FROM k CROSS JOIN b
LEFT JOIN n cur ON cur.occupation_code IS NOT DISTINCT FROM k.occupation_code
  AND cur.visa_type = k.visa_type AND cur.as_at_month = k.as_at_month
LEFT JOIN n prv ON prv.occupation_code IS NOT DISTINCT FROM k.occupation_code
  AND prv.visa_type = k.visa_type AND prv.as_at_month + INTERVAL 1 MONTH = k.as_at_month
WHERE k.as_at_month > b.lo AND k.as_at_month <= b.hi""")

TIME_TO_INVITATION_SQL = _with("""
, e AS (
  SELECT eoi_id, min(as_at_month) AS first_month,
    min(as_at_month) FILTER (WHERE eoi_status = 'INVITED') AS inv_month
  FROM snap GROUP BY eoi_id),
w AS (
  SELECT s.occupation_code, s.visa_type, date_diff('month', e.first_month, e.inv_month) AS wait
  FROM e JOIN snap s ON s.eoi_id = e.eoi_id AND s.as_at_month = e.inv_month)
SELECT occupation_code, visa_type, count(*) AS n_invited, avg(wait) AS mean_wait,
  CAST(quantile_disc(wait, 0.5) AS INT) AS median_wait, CAST(max(wait) AS INT) AS max_wait
FROM w GROUP BY ALL""")

EXPORT_NAMES_SQL = _with("""
, s AS (SELECT DISTINCT as_at_month, occupation_title FROM snap
        UNION SELECT DISTINCT as_at_month, NULL FROM snap)
SELECT as_at_month, occupation_title,
  'eoi_' || strftime(as_at_month, '%m-%Y') || '_' ||
  coalesce(replace(replace(replace(occupation_title, '/', '-'), '\\', '-'), ' ', '_'), 'All')
  || '_20260305.csv' AS file_name
FROM s""")

DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM eoi_records"

POOL_COUNTS_SQL = _with("""
SELECT as_at_month, visa_type, count(DISTINCT eoi_id) AS n_eoi FROM snap GROUP BY ALL""")

POINTS_CUTOFF_TREND_SQL = _with("""
, c AS (
  SELECT as_at_month, visa_type, occupation_code,
    min(points) FILTER (WHERE eoi_status = 'INVITED' AND points IS NOT NULL) AS cutoff,
    count(points) FILTER (WHERE eoi_status = 'INVITED') AS n_invited, count(*) AS n_pool
  FROM snap GROUP BY ALL
  HAVING count(points) FILTER (WHERE eoi_status = 'INVITED') > 0)
SELECT as_at_month, visa_type, occupation_code, cutoff,
  lag(cutoff) OVER w AS prev_cutoff, cutoff - lag(cutoff) OVER w AS cutoff_change,
  CAST(date_diff('month', lag(as_at_month) OVER w, as_at_month) AS INT) AS months_since_prev,
  n_invited, n_pool
FROM c WINDOW w AS (PARTITION BY visa_type, occupation_code ORDER BY as_at_month)""")

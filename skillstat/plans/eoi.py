"""EOI snapshot jobs.

Monthly Expression of Interest (EOI) extracts land as raw rows: repeated
deliveries, late corrections and text variants included.  ``clean_snapshot``
turns them into one row per EOI and month; the reports below read it.

Scale notes: the snapshot's de-duplication shuffles every landed row once, as
few are repeats, and sorts it once, by month and EOI: an order that also serves
the month-partitioned write.  The occupation catalogue is broadcast for it: its
codes have six digits, so it is small however many rows land.  Per-EOI reports shuffle
once on ``eoi_id``; no group key in them is hot, because the hot occupation is
always combined with month and visa or pre-aggregated first.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import (leading_code, month_text, months_between_whole, parse_month,
                              squash_ws, strip_ws, visa_subclass)
from ..operators.cube import (field_values, latest_only, requested_frame, slice_sizes,
                              snapshot_cube)
from ..operators.selection import apply_selections, pick_dimensions, select_match, select_values
from ..sinks.csv import write_single_csv
from .. import fs
from ..session import run_dir, work_dir
from ..sources.tables import gathered, read_table

SNAPSHOT_COLUMNS = ["eoi_id", "as_at_month", "visa_type", "occupation_code", "occupation_title",
                    "eoi_status", "points", "nominated_state", "submitted_on", "loaded_at",
                    "extract_file"]

RAW_COLUMNS = ["eoi_id", "as_at_month", "visa_type", "occupation", "eoi_status", "points",
               "nominated_state", "submitted_on", "loaded_at", "extract_file"]

# Canonical values of the snapshot's coded fields.
VISA_TYPES = ["subclass 189", "subclass 190", "subclass 491"]
EOI_STATUSES = ["SUBMITTED", "INVITED", "LODGED", "CLOSED", "HOLD"]
ACTIVE_STATUSES = ["SUBMITTED", "HOLD"]

# Dimension order of the snapshot cube, by position.
CUBE_DIMENSION_ORDER = ["as_at_month", "visa_type", "occupation_code", "occupation_title",
                        "eoi_status", "points", "nominated_state", "submitted_on"]


# ---------------------------------------------------------------------------
# Loading and cleaning
# ---------------------------------------------------------------------------

def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """The landed EOI rows, schema-checked, columns as delivered."""
    return read_table(spark, folder, "eoi_records").select(*RAW_COLUMNS)


def occupation_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "occupations")


def visa_of(visa_type: Column) -> Column:
    """The visa subclass; only texts that are not in canonical form yet are searched for it."""
    return F.when(visa_type.isin(VISA_TYPES), visa_type).otherwise(visa_subclass(visa_type))


def normalised(raw: DataFrame) -> DataFrame:
    """Parse and normalise raw rows; adds ``reason`` (NULL for usable rows)."""
    occ = squash_ws(F.col("occupation"))
    month = parse_month(F.col("as_at_month"))
    visa = visa_of(F.col("visa_type"))
    return raw.select(
        "eoi_id",
        month.alias("month"),
        visa.alias("visa"),
        occ.alias("occ"),
        F.upper(strip_ws("eoi_status")).alias("status"),
        "points",
        F.upper(strip_ws("nominated_state")).alias("state"),
        "submitted_on", "loaded_at", "extract_file",
        F.when(month.isNull(), F.lit("unreadable month"))
         .when(visa.isNull(), F.lit("unreadable visa")).alias("reason"),
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot enter the snapshot, with the reason."""
    reason = (F.when(parse_month("as_at_month").isNull(), F.lit("unreadable month"))
              .when(visa_of(F.col("visa_type")).isNull(), F.lit("unreadable visa")))
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def snapshot_from(raw: DataFrame, occupations: DataFrame) -> DataFrame:
    """One row per (eoi_id, month): the latest landed version of each EOI-month.

    Among rows of one EOI and month the greatest (loaded_at, extract_file)
    wins, remaining fields breaking exact ties so the result never depends on
    input order.  The result is sorted by month within its partitions.
    """
    rows = gathered(normalised(raw).filter(F.col("reason").isNull()).drop("reason"), "eoi_id", "month")
    latest = (rows.groupBy("month", "eoi_id")
              .agg(F.max(F.struct("loaded_at", "extract_file", "visa", "occ", "status", "points",
                                  "state", "submitted_on")).alias("r"))
              .select("eoi_id", "month", "r.*"))
    code = leading_code(F.col("occ"))
    after_code = F.regexp_extract(F.col("occ"), r"^\d{6}\s*(.*)$", 1)
    latest = latest.withColumn("occupation_code", F.when(F.col("occ").isNotNull(), code))
    cat = occupations.select(F.col("occupation_code"), F.col("occupation_title").alias("cat_title"))
    # Only six-digit codes can match: a million at most, which every executor can hold.
    joined = latest.join(F.broadcast(cat.filter(F.col("occupation_code").rlike(r"^\d{6}$"))), "occupation_code", "left")
    fallback = F.when(F.col("occupation_code").isNull(), F.col("occ")).otherwise(after_code)
    title = F.coalesce(F.col("cat_title"), F.when(fallback != "", fallback))
    return joined.select(
        "eoi_id", F.col("month").alias("as_at_month"), F.col("visa").alias("visa_type"),
        "occupation_code", title.alias("occupation_title"), F.col("status").alias("eoi_status"),
        "points", F.col("state").alias("nominated_state"), "submitted_on", "loaded_at",
        "extract_file")


def clean_snapshot(spark: SparkSession, folder: str, materialize: bool = True) -> DataFrame:
    """The clean snapshot of the extracts landed in ``folder``.

    Ingest once, report many: the snapshot is written (partitioned by month)
    below the shared work folder under a fingerprint of the input files and
    read back by every report until an input file changes.  Reports then scan
    a clean, month-partitioned table, so month filters prune partitions.
    With ``materialize=False`` the snapshot stays a lazy plan.
    """
    if not materialize:
        return snapshot_from(raw_records(spark, folder), occupation_catalogue(spark, folder))
    path = latest_version(spark, snapshot_home(spark, folder)) or new_version(spark, folder)
    return spark.read.parquet(f"{path}/snapshot").select(*SNAPSHOT_COLUMNS)


def latest_version(spark: SparkSession, home: str) -> str | None:
    """Folder of the newest complete snapshot below ``home``; one left half-written has no commit."""
    versions = [name for name in fs.list_names(spark, f"{home}/commits") if name.isdigit()]
    return f"{home}/{max(versions)}" if versions else None


def new_version(spark: SparkSession, folder: str) -> str:
    """Write the snapshot and its quarantine to a folder of their own, then commit it."""
    home = snapshot_home(spark, folder)
    version = f"{time.time_ns():020d}"
    raw = raw_records(spark, folder)
    write_snapshot(snapshot_from(raw, occupation_catalogue(spark, folder)), quarantine(raw),
                   f"{home}/{version}/snapshot", f"{home}/{version}/quarantine")
    fs.mkdirs(spark, f"{home}/commits")
    fs.commit_text(spark, f"{home}/commits/{version}", version)
    return f"{home}/{version}"


def snapshot_home(spark: SparkSession, folder: str) -> str:
    """Where the snapshot of the extracts in ``folder`` lives: below the shared
    work folder, under a fingerprint of the input files."""
    base = folder.rstrip("/")
    key = fs.fingerprint(spark, [f"{base}/eoi_records.parquet", f"{base}/occupations.parquet"])
    return f"{work_dir(spark)}/snapshots/{key}"


def write_snapshot(snapshot: DataFrame, rejected: DataFrame, table_path: str,
                   quarantine_path: str) -> None:
    """Write the snapshot partitioned by month and its quarantine.

    Rows stay in the partitions of the de-duplicating aggregation (hashed on
    EOI and month), so every task writes a slice of each month: no month ever
    funnels through one task.  They are in order of months there already, so
    the sort asked for here costs nothing.  ``overwrite`` replaces the whole table, so a
    rerun never appends.
    """
    (snapshot.sortWithinPartitions("as_at_month")
     .write.mode("overwrite").partitionBy("as_at_month").parquet(table_path))
    rejected.write.mode("overwrite").parquet(quarantine_path)


def eoi_snapshot_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the clean snapshot table from the landed extracts and return it.

    The landed schema is checked first; unreadable rows go to a quarantine
    table with a reason; the snapshot is written partitioned by month under
    ``out_dir`` and read back, which also cuts the lineage for whatever runs
    next.  By default it becomes the newest version of the snapshot for these
    inputs, which the reports that follow read; an interrupted run changes
    nothing for them.
    """
    if not out_dir:
        return spark.read.parquet(f"{new_version(spark, folder)}/snapshot").select(*SNAPSHOT_COLUMNS)
    raw = raw_records(spark, folder)
    write_snapshot(snapshot_from(raw, occupation_catalogue(spark, folder)), quarantine(raw),
                   f"{out_dir}/snapshot", f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/snapshot").select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------------------
# Selection and cube
# ---------------------------------------------------------------------------

def occupation_text(df: DataFrame) -> Column:
    return F.concat(F.col("occupation_code"), F.lit(" "), F.col("occupation_title"))


def cube_rows(snap: DataFrame, occupation: str | None = None, visa: str | None = None,
              points: int | None = None, state: str | None = None) -> DataFrame:
    """EOI counts by month, visa, occupation, status, points and state under
    the optional filters; month shown as MM/yyyy, occupation as code + title."""
    filtered = apply_selections(snap, occupation, visa, points, state,
                                occupation_col=occupation_text(snap))
    shaped = filtered.select(month_text("as_at_month").alias("as_at_month"), "visa_type",
                             occupation_text(filtered).alias("occupation"), "eoi_status",
                             "points", "nominated_state")
    return snapshot_cube(shaped, ["as_at_month", "visa_type", "occupation", "eoi_status",
                                  "points", "nominated_state"])


def cube_file_name(months: Sequence[str] | None, occupation: str | None,
                   run_date: _dt.date) -> str:
    """``eoi_{month or All-Months}_{occupation or All}_{yyyyMMdd}.csv``."""
    if months and len(months) == 1:
        month_part = months[0].replace("/", "-").replace("\\", "-")
    else:
        month_part = "All-Months"
    occ = (occupation or "").strip()
    occ_part = occ.replace("/", "-").replace("\\", "-").replace(" ", "_") if occ else "All"
    return f"eoi_{month_part}_{occ_part}_{run_date:%Y%m%d}.csv"


def eoi_cube_export(spark: SparkSession, folder: str, occupation: str | None = "engineer",
                    visa: str | None = "190", points: int | None = None,
                    state: str | None = None, months: Sequence[str] | None = None,
                    run_date: _dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Count EOIs over the six cube dimensions and export the cube as one CSV.

    ``months`` (MM/yyyy texts) restricts the snapshot months; None means all.
    The file is named from the month, occupation and run date and the export
    fails if it already exists.
    """
    snap = clean_snapshot(spark, folder)
    if months:
        snap = snap.filter(month_text("as_at_month").isin(list(months)))
    cube = cube_rows(snap, occupation, visa, points, state)
    run_date = run_date or _dt.date.today()
    out_dir = out_dir or run_dir(spark, "eoi_cube_export")
    write_single_csv(cube, f"{out_dir}/{cube_file_name(months, occupation, run_date)}")
    return cube


def eoi_latest_cube(spark: SparkSession, folder: str, occupation: str | None = None,
                    visa: str | None = "subclass 190", points: int | None = None,
                    state: str | None = None) -> DataFrame:
    """The cube of the newest snapshot month, chosen before any filter applies."""
    return cube_rows(latest_only(clean_snapshot(spark, folder), "as_at_month"),
                     occupation, visa, points, state)


def eoi_cube_by_position(spark: SparkSession, folder: str,
                         positions: Sequence[int] = (0, 1, 6, 12)) -> DataFrame:
    """EOI counts grouped by dimensions picked by position; the month is always
    included and positions past the last dimension are skipped."""
    dims = pick_dimensions(CUBE_DIMENSION_ORDER, positions=positions, always=["as_at_month"])
    return snapshot_cube(clean_snapshot(spark, folder), dims)


def eoi_occupation_search(spark: SparkSession, folder: str, text: str = " DEVELOPER ") -> DataFrame:
    """Snapshot rows whose 'code title' contains the trimmed text, ignoring case."""
    snap = clean_snapshot(spark, folder)
    cols = ["eoi_id", "as_at_month", "visa_type", "occupation_code", "occupation_title",
            "eoi_status", "points", "nominated_state"]
    needle = (text or "").strip().lower()
    if not needle:
        return snap.select(*cols)
    return snap.filter(F.lower(occupation_text(snap)).contains(needle)).select(*cols)


def eoi_exact_selection(spark: SparkSession, folder: str,
                        selections: Sequence[tuple[str, Sequence]] = (
                            ("visa_type", ["subclass 190", "subclass 491"]),
                            ("nominated_state", ["VIC", "NSW"]),
                            ("eoi_status", ["INVITED"]),
                            ("nominated_state", ["QLD"]))) -> DataFrame:
    """Apply exact value selections in order; a later one on a field replaces
    the earlier one."""
    snap = clean_snapshot(spark, folder)
    return select_values(snap, selections).select(
        "eoi_id", "as_at_month", "visa_type", "occupation_code", "eoi_status", "points",
        "nominated_state")


def eoi_pattern_select(spark: SparkSession, folder: str, aliases: Sequence[str] = ("job", "occup"),
                       pattern: str = "*develop?r*") -> DataFrame:
    """Raw rows whose alias-resolved field matches a wildcard pattern."""
    return select_match(raw_records(spark, folder), aliases, pattern)


def eoi_field_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty values of each filterable field, with row counts."""
    return field_values(raw_records(spark, folder),
                        ["as_at_month", "visa_type", "occupation", "eoi_status", "points",
                         "nominated_state"])


def eoi_slice_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """EOIs per (month, nominated state) and per month."""
    return slice_sizes(clean_snapshot(spark, folder), "as_at_month", "nominated_state")


def month_catalogue(raw: DataFrame) -> DataFrame:
    """Distinct trimmed non-empty month texts with their first day."""
    text = strip_ws("as_at_month")
    return (raw.select(text.alias("as_at_month")).filter(F.col("as_at_month") != "")
            .distinct().withColumn("month_start", parse_month("as_at_month")))


def eoi_recent_months(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` newest snapshot months, newest first, ordered by date."""
    months = month_catalogue(raw_records(spark, folder)).filter(F.col("month_start").isNotNull())
    top = months.orderBy(F.desc("month_start"), "as_at_month").limit(n)
    # At most n rows remain, so ranking them in one partition is bounded.
    return top.withColumn("recency", F.row_number().over(
        Window.orderBy(F.desc("month_start"), "as_at_month")).cast("int"))


def eoi_month_match(spark: SparkSession, folder: str,
                    requested: Sequence[str] = ("01/2024", "1/2024", "12/2026", "13/2025",
                                                "02/2030", "01/2024")) -> DataFrame:
    """Check requested month texts against the available ones (text match after
    trimming); ``month_start`` parses the request leniently."""
    req = requested_frame(spark, requested).select("requested")
    available = (raw_records(spark, folder).select(strip_ws("as_at_month").alias("m"))
                 .distinct())
    # The request list is a parameter of bounded size, so it is the build side.
    req_key = strip_ws("requested")
    flagged = req.join(F.broadcast(req.select(req_key.alias("m")).distinct())
                       .join(available, "m", "left_semi").withColumn("hit", F.lit(True)),
                       req_key == F.col("m"), "left")
    return flagged.select("requested", F.coalesce("hit", F.lit(False)).alias("available"),
                          parse_month("requested").alias("month_start"))


def merge_months(raw: DataFrame, requested: Sequence[str]) -> DataFrame:
    """Rows of the requested months (trimmed text match) with the 1-based
    position of their month in the request; months without rows are skipped."""
    req = requested_frame(raw.sparkSession, requested, "m")
    merged = raw.join(F.broadcast(req), strip_ws(raw["as_at_month"]) == req["m"], "inner")
    return merged.select("request_pos", *RAW_COLUMNS)


def eoi_extract_merge(spark: SparkSession, folder: str,
                      requested: Sequence[str] = ("12/2026", "01/2025", "13/2025", "06/2024"),
                      out_path: str | None = None) -> DataFrame:
    """Raw rows of the requested months, unchanged and not de-duplicated, with
    the 1-based position of their month in the request, also written as one
    CSV file with a single header line (rows in request order)."""
    merged = merge_months(raw_records(spark, folder), requested)
    out_path = out_path or f"{run_dir(spark, 'eoi_extract_merge')}/eoi_merged.csv"
    write_single_csv(merged, out_path, order_by=["request_pos", "extract_file", "eoi_id"])
    return merged


def read_extract_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Landed extract CSV files as raw rows, with the file each row came from.

    Every file's header is checked against the expected columns
    (``enforceSchema`` off), so a file with other or reordered columns raises
    instead of being read under the wrong names.
    """
    schema = ("eoi_id bigint, as_at_month string, visa_type string, occupation string, "
              "eoi_status string, points int, nominated_state string, submitted_on date, "
              "loaded_at timestamp_ntz, extract_file string")
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("escape", '"').option("mode", "FAILFAST").csv(list(paths))
            .withColumn("source_file", F.col("_metadata.file_path")))


# ---------------------------------------------------------------------------
# Reports over the clean snapshot
# ---------------------------------------------------------------------------

def eoi_invitation_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest points of invited EOIs per month, visa and occupation."""
    snap = clean_snapshot(spark, folder)
    invited = (F.col("eoi_status") == "INVITED") & F.col("points").isNotNull()
    pts = F.when(invited, F.col("points"))
    return (snap.groupBy("as_at_month", "visa_type", "occupation_code")
            .agg(F.min(pts).alias("min_points"), F.max(pts).alias("max_points"),
                 F.count(pts).alias("n_invited"), F.count(F.lit(1)).alias("n_pool"))
            .filter(F.col("n_invited") > 0))


def eoi_points_cutoff_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Movement of the invitation cut-off per visa and occupation.

    The cut-off of a month is the lowest points among that month's invited
    EOIs (rows with points).  Each month with invitations is set beside the
    previous month with invitations for the same visa and occupation:
    ``prev_cutoff``, ``cutoff_change`` and the months between them, plus the
    month's whole pool, so a rising cut-off can be read against demand.
    """
    cut = eoi_invitation_cutoffs(spark, folder)
    w = Window.partitionBy("visa_type", "occupation_code").orderBy("as_at_month")
    prev_month = F.lag("as_at_month").over(w)
    prev_cutoff = F.lag("min_points").over(w)
    return cut.select(
        "as_at_month", "visa_type", "occupation_code", F.col("min_points").alias("cutoff"),
        prev_cutoff.alias("prev_cutoff"), (F.col("min_points") - prev_cutoff).alias("cutoff_change"),
        months_between_whole("as_at_month", prev_month).alias("months_since_prev"),
        "n_invited", "n_pool")


def eoi_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status pairs of consecutive snapshot rows of each EOI, counted."""
    snap = clean_snapshot(spark, folder).select("eoi_id", "as_at_month", "eoi_status")
    w = Window.partitionBy("eoi_id").orderBy("as_at_month")
    pairs = snap.select(F.lag("as_at_month").over(w).alias("from_month"),
                        F.col("as_at_month").alias("to_month"),
                        F.lag("eoi_status").over(w).alias("from_status"),
                        F.col("eoi_status").alias("to_status"))
    return (pairs.filter(F.col("from_month").isNotNull())
            .groupBy("from_month", "to_month", "from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("n_eoi"))
            .select("from_month", "to_month",
                    months_between_whole("to_month", "from_month").alias("gap_months"),
                    "from_status", "to_status", "n_eoi"))


def _lower_median_from_histogram(hist: DataFrame, keys: Sequence[str], value: str,
                                 count: str) -> DataFrame:
    """Exact lower median per group from a (keys, value, count) histogram.

    Working on the histogram keeps every group's sort as small as its number
    of distinct values, however many rows the group has.
    """
    w = Window.partitionBy(*keys).orderBy(value)
    with_cum = (hist.withColumn("_cum", F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_n", F.sum(count).over(Window.partitionBy(*keys))))
    return with_cum.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") * 2 >= F.col("_n"), F.col(value))).alias("median"))


def eoi_time_to_invitation(spark: SparkSession, folder: str) -> DataFrame:
    """Months from first snapshot to first invitation, per occupation and visa."""
    snap = clean_snapshot(spark, folder)
    invited = F.col("eoi_status") == "INVITED"
    per_eoi = snap.groupBy("eoi_id").agg(
        F.min("as_at_month").alias("first_month"),
        F.min(F.when(invited, F.struct("as_at_month", "occupation_code", "visa_type"))).alias("inv"))
    waits = per_eoi.filter(F.col("inv").isNotNull()).select(
        F.col("inv.occupation_code").alias("occupation_code"),
        F.col("inv.visa_type").alias("visa_type"),
        months_between_whole("inv.as_at_month", "first_month").alias("wait"))
    keys = ["occupation_code", "visa_type"]
    hist = waits.groupBy(*keys, "wait").agg(F.count(F.lit(1)).alias("n"))
    stats = hist.groupBy(*keys).agg(
        F.sum("n").alias("n_invited"),
        (F.sum(F.col("wait") * F.col("n")) / F.sum("n")).alias("mean_wait"),
        F.max("wait").alias("max_wait"))
    med = _lower_median_from_histogram(hist, keys, "wait", "n")
    return stats.join(med, [stats[k].eqNullSafe(med[k]) for k in keys]).select(
        stats["occupation_code"], stats["visa_type"], "n_invited",
        F.col("mean_wait").cast("double"), F.col("median").cast("int").alias("median_wait"),
        F.col("max_wait").cast("int"))


def eoi_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """EOI pool per occupation and visa against the previous snapshot month.

    Instead of a self-join, each month's counts are also emitted one month
    later as the previous count, and one aggregation lines them up.
    """
    snap = clean_snapshot(spark, folder)
    keys = ["occupation_code", "visa_type"]
    counts = snap.groupBy(*keys, "as_at_month").agg(F.count(F.lit(1)).alias("n"))
    bounds = snap.agg(F.min("as_at_month").alias("lo"), F.max("as_at_month").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return counts.select(*keys, "as_at_month", F.col("n").alias("count"),
                             F.col("n").alias("prev_count"), F.col("n").alias("change"),
                             F.lit(None).cast("double").alias("pct_change")).limit(0)
    cur = counts.select(*keys, "as_at_month", F.col("n").alias("count"), F.lit(0).cast("bigint").alias("prev"))
    nxt = counts.select(*keys, F.add_months("as_at_month", 1).alias("as_at_month"),
                        F.lit(0).cast("bigint").alias("count"), F.col("n").alias("prev"))
    both = (cur.unionByName(nxt)
            .filter((F.col("as_at_month") > F.lit(bounds["lo"])) &
                    (F.col("as_at_month") <= F.lit(bounds["hi"])))
            .groupBy(*keys, "as_at_month")
            .agg(F.sum("count").alias("count"), F.sum("prev").alias("prev_count")))
    change = F.col("count") - F.col("prev_count")
    return both.select(*keys, "as_at_month", "count", "prev_count", change.alias("change"),
                       F.when(F.col("prev_count") != 0, change / F.col("prev_count"))
                       .alias("pct_change"))


def eoi_top_occupations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` occupations with the most active EOIs per month."""
    snap = clean_snapshot(spark, folder)
    active = snap.filter(F.col("eoi_status").isin(ACTIVE_STATUSES) &
                         F.col("occupation_code").isNotNull())
    counts = active.groupBy("as_at_month", "occupation_code").agg(
        F.min("occupation_title").alias("occupation_title"),
        F.count(F.lit(1)).alias("n_active"))
    w = Window.partitionBy("as_at_month").orderBy(F.desc("n_active"), "occupation_code")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("as_at_month", "rank", "occupation_code", "occupation_title", "n_active"))


def eoi_points_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Points distribution per month and visa with the count at or above each score."""
    snap = clean_snapshot(spark, folder).filter(F.col("points").isNotNull())
    hist = snap.groupBy("as_at_month", "visa_type", "points").agg(F.count(F.lit(1)).alias("n_eoi"))
    w = (Window.partitionBy("as_at_month", "visa_type").orderBy(F.desc("points"))
         .rowsBetween(Window.unboundedPreceding, 0))
    return hist.withColumn("n_at_or_above", F.sum("n_eoi").over(w))


def eoi_state_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's share of state-nominated EOIs per month and visa."""
    snap = clean_snapshot(spark, folder).filter(
        F.col("visa_type").isin("subclass 190", "subclass 491") &
        F.col("nominated_state").isNotNull())
    counts = snap.groupBy("as_at_month", "visa_type", "nominated_state").agg(
        F.count(F.lit(1)).alias("n_eoi"))
    total = F.sum("n_eoi").over(Window.partitionBy("as_at_month", "visa_type"))
    return counts.withColumn("share", F.col("n_eoi") / total)


def eoi_pool_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """EOI counts per month with (visa, state), (visa) and month-total levels."""
    snap = clean_snapshot(spark, folder)
    rolled = snap.rollup("as_at_month", "visa_type", "nominated_state").agg(
        F.count(F.lit(1)).alias("n_eoi"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)).cast("int")
    return (rolled.filter(F.col("_gid") < 7)
            .select("as_at_month", level.alias("level"), "visa_type", "nominated_state", "n_eoi"))


def eoi_cohort_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Invited, lodged, closed and waiting counts of each monthly cohort."""
    snap = clean_snapshot(spark, folder)
    per_eoi = snap.groupBy("eoi_id").agg(
        F.min(F.struct("as_at_month", "visa_type")).alias("first"),
        F.max(F.struct("as_at_month", "eoi_status")).alias("last"))
    status = F.col("last.eoi_status")
    outcome = F.when(status.isin("INVITED", "LODGED", "CLOSED"), status).otherwise("WAITING")
    cohorts = per_eoi.select(F.col("first.as_at_month").alias("cohort_month"),
                             F.col("first.visa_type").alias("visa_type"), outcome.alias("o"))
    out = cohorts.groupBy("cohort_month", "visa_type").agg(
        F.count(F.lit(1)).alias("n_eoi"),
        F.count_if(F.col("o") == "INVITED").alias("n_invited"),
        F.count_if(F.col("o") == "LODGED").alias("n_lodged"),
        F.count_if(F.col("o") == "CLOSED").alias("n_closed"),
        F.count_if(F.col("o") == "WAITING").alias("n_waiting"))
    return out.withColumn("invited_share", F.col("n_invited") / F.col("n_eoi"))


def eoi_lifecycle_spells(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per EOI over its snapshot history."""
    snap = clean_snapshot(spark, folder)
    per_eoi = snap.groupBy("eoi_id").agg(
        F.min(F.struct("as_at_month", "points")).alias("first"),
        F.max(F.struct("as_at_month", "points", "eoi_status", "occupation_code",
                       "visa_type")).alias("last"),
        F.count(F.lit(1)).alias("n"))
    span = months_between_whole("last.as_at_month", "first.as_at_month")
    return per_eoi.select(
        "eoi_id", F.col("first.as_at_month").alias("first_month"),
        F.col("last.as_at_month").alias("last_month"), F.col("n").cast("int").alias("n_months"),
        (span + 1 - F.col("n")).cast("int").alias("n_gaps"),
        F.col("first.points").alias("first_points"), F.col("last.points").alias("last_points"),
        F.col("last.eoi_status").alias("final_status"),
        F.col("last.occupation_code").alias("occupation_code"),
        F.col("last.visa_type").alias("visa_type"))


def eoi_monthly_invitations(spark: SparkSession, folder: str) -> DataFrame:
    """EOIs invited for the first time per month, visa and state."""
    snap = clean_snapshot(spark, folder).filter(F.col("eoi_status") == "INVITED")
    first = snap.groupBy("eoi_id").agg(
        F.min(F.struct("as_at_month", "visa_type", "nominated_state", "points")).alias("f"))
    return (first.select("f.*").groupBy(
        F.col("as_at_month").alias("invitation_month"), "visa_type", "nominated_state")
        .agg(F.count(F.lit(1)).alias("n_invited"), F.min("points").alias("min_points")))


def eoi_points_rank(spark: SparkSession, folder: str) -> DataFrame:
    """For each waiting EOI: competitors with more points, ties and queue size.

    Ranks come from a per-queue points histogram (small), joined back to the
    EOIs on (queue, points), so no queue is ever sorted row by row.
    """
    snap = clean_snapshot(spark, folder).filter(
        (F.col("eoi_status") == "SUBMITTED") & F.col("points").isNotNull() &
        F.col("occupation_code").isNotNull())
    queue = ["as_at_month", "visa_type", "occupation_code"]
    hist = snap.groupBy(*queue, "points").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*queue).orderBy(F.desc("points"))
    hist = (hist.withColumn("at_or_above", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("queue_size", F.sum("n").over(Window.partitionBy(*queue))))
    ranked = snap.select("eoi_id", *queue, "points").join(hist, [*queue, "points"])
    n_ahead = F.col("at_or_above") - F.col("n")
    return ranked.select("eoi_id", *queue, "points", n_ahead.alias("n_ahead"),
                         (F.col("n") - 1).alias("n_tied"), "queue_size",
                         (n_ahead / F.col("queue_size")).alias("pct_ahead"))


def eoi_export_names(spark: SparkSession, folder: str,
                     run_date: _dt.date = _dt.date(2026, 3, 5)) -> DataFrame:
    """Export file name of each (month, occupation) slice, plus an all-occupations
    slice per month."""
    snap = clean_snapshot(spark, folder)
    slices = snap.select("as_at_month", "occupation_title").unionByName(
        snap.select("as_at_month", F.lit(None).cast("string").alias("occupation_title"))).distinct()
    occ = F.coalesce(F.translate("occupation_title", "/\\ ", "--_"), F.lit("All"))
    name = F.concat(F.lit("eoi_"), F.date_format("as_at_month", "MM-yyyy"), F.lit("_"), occ,
                    F.lit(f"_{run_date:%Y%m%d}.csv"))
    return slices.withColumn("file_name", name)


def eoi_list_demand(spark: SparkSession, folder: str) -> DataFrame:
    """EOI pool and invitations per skilled occupation list and month."""
    snap = clean_snapshot(spark, folder)
    lists = occupation_catalogue(spark, folder).select(
        "occupation_code", F.coalesce("occupation_list", F.lit("NONE")).alias("lst"))
    joined = snap.join(lists, "occupation_code", "left")
    lst = F.when(F.col("occupation_code").isNull() | F.col("lst").isNull(), "UNKNOWN").otherwise(F.col("lst"))
    return (joined.groupBy("as_at_month", lst.alias("occupation_list"))
            .agg(F.count(F.lit(1)).alias("n_pool"),
                 F.count_if(F.col("eoi_status") == "INVITED").alias("n_invited"),
                 F.countDistinct("occupation_code").alias("n_occupations")))


def eoi_approx_points_quantiles(spark: SparkSession, folder: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of points per month and occupation.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; with
    accuracy 10000 its rank error is at most n/10000, so small groups come
    out exact.
    """
    snap = clean_snapshot(spark, folder).filter(
        F.col("points").isNotNull() & F.col("occupation_code").isNotNull())
    out = snap.groupBy("as_at_month", "occupation_code").agg(
        F.count(F.lit(1)).alias("n_eoi"),
        F.percentile_approx("points", [0.5, 0.9], accuracy).alias("q"))
    return out.select("as_at_month", "occupation_code", "n_eoi",
                      F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


# ---------------------------------------------------------------------------
# Reports over the raw landed rows
# ---------------------------------------------------------------------------

def eoi_approx_distinct(spark: SparkSession, folder: str, log_entries: int = 14) -> DataFrame:
    """Approximate distinct EOIs per occupation code across all landed rows, in one scan.

    A theta sketch per code keeps up to ``2 ** log_entries`` hashed ids: as
    many different EOIs are counted exactly, and beyond that the relative
    standard error is one over its root (0.8 per cent for 14).
    """
    raw = raw_records(spark, folder).filter(F.col("occupation").isNotNull())
    return raw.groupBy(leading_code("occupation").alias("occupation_code")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("eoi_id", log_entries)).cast("bigint").alias("approx_eois"))


def eoi_heavy_occupations(spark: SparkSession, folder: str, share: float = 0.02) -> DataFrame:
    """Occupation codes holding at least ``share`` of all landed rows.

    One scan: per-code counts are partially aggregated on every partition (a
    bounded table per task, one entry per code), and the total N comes from
    the same small result.
    """
    raw = raw_records(spark, folder)
    counts = raw.groupBy(leading_code("occupation").alias("occupation_code")).agg(
        F.count(F.lit(1)).alias("approx_rows"))
    # The counts have one row per code, so this global window is small.
    total = F.sum("approx_rows").over(Window.partitionBy())
    return (counts.withColumn("_n", total)
            .filter(F.col("occupation_code").isNotNull() &
                    (F.col("approx_rows") >= F.lit(share) * F.col("_n")))
            .select("occupation_code", "approx_rows"))


def eoi_late_corrections(spark: SparkSession, folder: str, late_days: int = 15) -> DataFrame:
    """Rows landed ``late_days`` or more after their month ended, per month and file."""
    raw = raw_records(spark, folder)
    month_end = F.last_day(parse_month("as_at_month"))
    late = raw.filter(F.datediff(F.to_date("loaded_at"), month_end) >= late_days)
    return late.groupBy("as_at_month", "extract_file").agg(
        F.count(F.lit(1)).alias("n_late"), F.countDistinct("eoi_id").alias("n_eois"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))


def eoi_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Validation summary per extract file: missing values, non-canonical text,
    unknown occupation codes and repeated rows.

    The counts are one partial aggregate per file over per-row flags.  Repeats
    use the landing promise that rows equal in (month text, EOI, file) are
    copies: distinct rows of a file are its distinct (month text, EOI) pairs,
    so only those two columns are shuffled, never whole rows, and a task holds
    the pairs of a small partition only.
    """
    raw = raw_records(spark, folder)
    codes = occupation_catalogue(spark, folder).select(
        "occupation_code", F.lit(True).alias("_known"))
    tagged = raw.join(codes, leading_code("occupation") == codes["occupation_code"], "left")
    counts = tagged.groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("occupation").isNull()).alias("n_null_occupation"),
        F.count_if(F.col("points").isNull()).alias("n_null_points"),
        F.count_if(~F.coalesce(F.col("visa_type").isin(VISA_TYPES), F.lit(False))).alias("n_visa_noncanonical"),
        F.count_if(~F.coalesce(F.col("eoi_status").isin(EOI_STATUSES), F.lit(False))).alias("n_status_noncanonical"),
        F.count_if(F.col("occupation").isNotNull() & F.col("_known").isNull()).alias("n_unknown_code"))
    distinct = (gathered(raw.select("extract_file", "as_at_month", "eoi_id"), "eoi_id", "as_at_month").distinct()
                .groupBy("extract_file").agg(F.count(F.lit(1)).alias("_distinct")))
    return counts.join(distinct, "extract_file").select(
        "extract_file", "n_rows", (F.col("n_rows") - F.col("_distinct")).alias("n_repeats"),
        "n_null_occupation", "n_null_points", "n_visa_noncanonical", "n_status_noncanonical",
        "n_unknown_code")


def eoi_unknown_occupations(spark: SparkSession, folder: str) -> DataFrame:
    """Occupation codes in the landed rows that the catalogue does not know."""
    raw = raw_records(spark, folder).filter(F.col("occupation").isNotNull())
    coded = raw.withColumn("occupation_code", leading_code("occupation")).filter(
        F.col("occupation_code").isNotNull())
    codes = occupation_catalogue(spark, folder).select("occupation_code")
    unknown = coded.join(codes, "occupation_code", "left_anti")
    month = parse_month("as_at_month")
    return unknown.groupBy("occupation_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("eoi_id").alias("n_eois"),
        F.min(month).alias("first_month"), F.max(month).alias("last_month"),
        F.min("occupation").alias("sample_text"))

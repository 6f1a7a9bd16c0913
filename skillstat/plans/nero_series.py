"""Employment figures across releases: one long series, its revisions, and each state's share.

Releases of a series repeat earlier months with revised figures.  A cell is
one region, occupation and month; a release is told by its own month.  All
reports reduce lines to cells in partial aggregates before the one shuffle on
the cell, so that a code with many lines is spread over its regions and months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir
from ..sinks.derived import derived_by_file
from ..sources.archives import land_archive_rows, typed_rows
from ..sources.tables import read_table
from . import nero

CELL = ["dataset", "sa4_code", "occupation_code", "month"]


def series_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed series archive unpacked once (``archive_id`` is the release_id)."""
    return derived_by_file(spark, "series_rows", f"{folder.rstrip('/')}/employment_series.parquet",
                           land=lambda rows, path: land_archive_rows(rows.withColumnRenamed("release_id", "archive_id"), path))


def current_releases(listing: DataFrame) -> DataFrame:
    """The landing that counts for each dataset and release month: the latest (ties: greatest id)."""
    best = listing.groupBy("dataset", "release_month").agg(
        F.max(F.struct("landed_at", "release_id")).alias("best"))
    return best.select("dataset", "release_month", F.col("best.release_id").alias("archive_id"))


def series_lines(landed: DataFrame, listing: DataFrame) -> DataFrame:
    """Usable lines (cell, release_month, employed) of all current releases that can be read in full."""
    releases = current_releases(listing).join(landed.where("row_kind = 'error'").select("archive_id").distinct(),
                                              "archive_id", "left_anti")
    return (typed_rows(landed).dropna(subset=["sa4_code", "occupation_code", "month"])
            .join(releases, "archive_id").select(*CELL, "release_month", "employed"))


def series_of(lines: DataFrame) -> DataFrame:
    """One row per cell with its newest and its first figure.

    Lines that a release repeats count once, with the greatest figure.
    """
    known = F.col("employed").isNotNull()
    newest = F.max(F.when(known, F.struct("release_month", "employed")))
    first = F.min(F.when(known, F.struct("release_month", (-F.col("employed")).alias("lowered"))))
    cells = lines.groupBy(*CELL).agg(newest.alias("newest"), first.alias("first"),
                                     F.size(F.collect_set("release_month")).cast("bigint").alias("n_releases"))
    return cells.select(*CELL, F.col("newest.employed").alias("employed"), F.col("newest.release_month").alias("as_of"),
                        (-F.col("first.lowered")).alias("first_employed"), "n_releases")


def nero_series_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stitch all releases into one series table, each month with its newest figure.

    Releases that cannot be read are listed in ``errors`` beside the table; a
    run with the same ``out_dir`` replaces both.
    """
    out_dir = out_dir or run_dir(spark, "nero_series_build")
    listing, landed = read_table(spark, folder, "employment_series"), series_landed(spark, folder)
    series_of(series_lines(landed, listing)).write.mode("overwrite").parquet(f"{out_dir}/series")
    (landed.where("row_kind = 'error'").join(current_releases(listing), "archive_id")
     .select("dataset", "release_month", F.col("archive_id").alias("release_id"), "member", "error")
     .write.mode("overwrite").parquet(f"{out_dir}/errors"))
    return spark.read.parquet(f"{out_dir}/series")


def revisions_of(lines: DataFrame) -> DataFrame:
    """Changes of each month's figures against the latest earlier release that lists the month.

    Only cells with a figure in both releases are compared.
    """
    cells = lines.groupBy(*CELL, "release_month").agg(F.max("employed").alias("employed"))
    by_month = Window.partitionBy("dataset", "month").orderBy("release_month")
    listed = (lines.select("dataset", "month", "release_month").distinct()
              .withColumn("prev_release", F.lag("release_month").over(by_month)))
    # A cell's own previous release is the month's previous one, unless that one lacks the cell.
    by_cell = Window.partitionBy(*CELL).orderBy("release_month")
    pairs = (cells.withColumn("prev_release", F.lag("release_month").over(by_cell))
             .withColumn("before", F.lag("employed").over(by_cell))
             .where("employed is not null and before is not null")
             .join(listed, ["dataset", "month", "release_month", "prev_release"], "left_semi"))
    return pairs.groupBy("dataset", "month", "release_month", "prev_release").agg(
        F.count("*").alias("n_cells"), F.count_if(F.col("employed") != F.col("before")).alias("n_revised"),
        F.sum("before").alias("prev_employed"), F.sum("employed").alias("employed")).withColumn(
        "revision", F.col("employed") - F.col("prev_employed"))


def nero_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's employment figures moved from one release to the next."""
    lines = series_lines(series_landed(spark, folder), read_table(spark, folder, "employment_series"))
    return revisions_of(lines).select("dataset", "month", "release_month", "prev_release", "n_cells", "n_revised",
                                      "prev_employed", "employed", "revision")


def state_shares_of(rows: DataFrame) -> DataFrame:
    """Each state's share of a dataset's employment per month, beside its share in the month before.

    ``rows`` has dataset, month, state_name and employed.  A state without
    rows had a share of 0 in a month that the dataset has rows for.
    """
    states = rows.where("month is not null").groupBy("dataset", "month", "state_name").agg(
        F.coalesce(F.sum("employed"), F.lit(0)).alias("employed"))
    total = F.sum("employed").over(Window.partitionBy("dataset", "month"))
    shares = states.withColumn("total", total).withColumn("share", F.try_divide("employed", "total"))
    next_month = F.add_months("month", 1).alias("month")
    before = shares.select("dataset", next_month, F.col("state_name").alias("_state"), F.col("share").alias("_share"))
    totals = shares.select("dataset", next_month, F.col("total").alias("_total")).distinct()
    prev = F.when(F.col("_total") != 0, F.coalesce("_share", F.lit(0.0)))
    return (shares.join(totals, ["dataset", "month"], "left").alias("s")
            .join(before.alias("b"), (F.col("s.dataset") == F.col("b.dataset")) & (F.col("s.month") == F.col("b.month"))
                  & F.col("state_name").eqNullSafe(F.col("_state")), "left")
            .select("s.dataset", "s.month", "state_name", "employed", "share", prev.alias("prev_share"),
                    (F.col("share") - prev).alias("share_change")))


def nero_state_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's share of employment per dataset and month over all main releases."""
    main = nero.latest_landing(nero.archives(spark, folder).select(*nero.LISTING_COLUMNS).where("kind = 'main'"))
    rows = typed_rows(nero.landed_rows(spark, folder)).join(main.select("archive_id", "dataset"), "archive_id")
    return state_shares_of(rows)

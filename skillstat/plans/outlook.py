"""One decision sheet per state and visa: nomination status, places, queue and last invitation round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import portal
from .eoi import ACTIVE_STATUSES, clean_snapshot
from .quota import NOMINATED_VISAS, latest_allocations


def invitation_state_of(snapshot: DataFrame) -> DataFrame:
    """Queue and last round per nominated state and visa.

    ``n_waiting`` counts waiting EOIs of the newest month of the whole
    snapshot; ``last_round`` is the latest month with an invitation,
    ``n_invited`` and ``cutoff_points`` are that month's.
    """
    invited = F.col("eoi_status") == "INVITED"
    months = snapshot.groupBy(F.col("nominated_state").alias("state"), "visa_type", "as_at_month").agg(
        F.count_if(F.col("eoi_status").isin(ACTIVE_STATUSES)).alias("waiting"), F.count_if(invited).alias("invited"),
        F.min(F.when(invited, F.col("points"))).alias("cutoff"))
    newest = snapshot.agg(F.max("as_at_month").alias("newest"))         # one row
    last = F.max(F.when(F.col("invited") > 0, F.struct("as_at_month", "invited", "cutoff")))
    return months.filter("state is not null").join(F.broadcast(newest)).groupBy("state", "visa_type").agg(
        F.sum(F.when(F.col("as_at_month") == F.col("newest"), F.col("waiting"))).alias("n_waiting"),
        last.alias("round")).select(
        "state", "visa_type", "n_waiting", F.col("round.as_at_month").alias("last_round"),
        F.col("round.invited").alias("n_invited"), F.col("round.cutoff").alias("cutoff_points"))


def outlook_of(report: DataFrame, allocations: DataFrame, rounds: DataFrame) -> DataFrame:
    """Join the status report of all states with their places and rounds, per nominated visa."""
    visas = F.explode(F.array(*[F.lit(visa) for visa in NOMINATED_VISAS]))
    sheet = report.select("state", "status", "link", "fetched", visas.alias("visa_type"))
    none = F.lit(0).cast("bigint")
    return (sheet.join(allocations, ["state", "visa_type"], "left").join(rounds, ["state", "visa_type"], "left")
            .select("state", "visa_type", "status", "link", "fetched", "allocated",
                    F.coalesce("n_waiting", none).alias("n_waiting"), "last_round",
                    F.coalesce("n_invited", none).alias("n_invited"), "cutoff_points"))


def state_nomination_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and visa: is nomination open, how many places exist, who waits and what points were invited."""
    report = portal.status_report_of(portal.fetches(spark, folder), portal.sources(spark, folder),
                                     portal.rules(spark, folder))
    return outlook_of(report, latest_allocations(spark, folder), invitation_state_of(clean_snapshot(spark, folder)))

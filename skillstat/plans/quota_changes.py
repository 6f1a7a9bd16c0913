"""Changes in published quotas from one fetched page to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .harvest import web_pages
from .quota import NOMINATED_VISAS, allocation_rows, landed_planning, planning_rows

SERIES = ["site", "program_year"]        # pages of one series follow each other
FIGURE = ["group_name", "item"]


def quota_figures(planning: DataFrame, allocations: DataFrame) -> DataFrame:
    """All published figures in one shape: site, program_year, page_id, group_name, item, places.

    A figure that a page repeats counts once, with its greatest number.
    """
    national = planning.filter(F.col("error").isNull()).select(
        F.lit("planning").alias("site"), "program_year", "page_id", F.col("visa_stream").alias("group_name"),
        F.col("category").alias("item"), "places")
    per_visa = F.array(*[F.struct(F.lit(visa).alias("item"), F.col(visa.replace(" ", "_"))
                                  .alias("places")) for visa in NOMINATED_VISAS])
    states = allocations.select(F.lit("allocations").alias("site"), F.lit(None).cast("string").alias("program_year"),
                                "page_id", F.col("state").alias("group_name"), F.inline(per_visa))
    return national.unionByName(states).groupBy(*SERIES, "page_id", *FIGURE).agg(F.max("places").alias("places"))


def page_order(figures: DataFrame, pages: DataFrame) -> DataFrame:
    """Each page with the page before it in its series; the first page of a series has none and is left out.

    Pages are ordered within months, and every month hands its last page to
    the next one, so no task orders a whole series.
    """
    fetched = pages.groupBy("page_id").agg(F.max("fetched_at").alias("fetched_at"))
    listed = figures.select(*SERIES, "page_id").distinct().join(fetched, "page_id").withColumn(
        "month", F.coalesce(F.date_format("fetched_at", "yyyy-MM"), F.lit("")))
    place = F.struct("fetched_at", "page_id")
    last = listed.groupBy(*SERIES, "month").agg(F.max(place).alias("last")).withColumn(
        "carried", F.lag("last.page_id").over(Window.partitionBy(*SERIES).orderBy("month")))
    within = listed.withColumn("prev", F.lag("page_id").over(
        Window.partitionBy(*SERIES, "month").orderBy("fetched_at", "page_id"))).alias("page")
    same = [F.col(f"page.{c}").eqNullSafe(F.col(f"block.{c}")) for c in (*SERIES, "month")]
    return (within.join(last.alias("block"), same)
            .select(*[f"page.{c}" for c in SERIES], "page.page_id",
                    F.coalesce("page.prev", "block.carried").alias("prev_page_id"))
            .filter(F.col("prev_page_id").isNotNull()))


def change_log_of(figures: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per figure that a page adds, removes or changes against the page before it."""
    order = page_order(figures, pages)

    def seen_from(page: str, side: str) -> DataFrame:
        """Figures of the page in column ``page`` of the order, told apart by ``side``."""
        same = [F.col(f"f.{c}").eqNullSafe(F.col(f"o.{c}")) for c in SERIES]
        return figures.alias("f").join(order.alias("o"), [F.col("f.page_id") == F.col(f"o.{page}"), *same]).select(
            *[f"f.{c}" for c in (*SERIES, *FIGURE)], "o.page_id", "o.prev_page_id", F.lit(side).alias("side"), "f.places")

    def only(side: str, value) -> Column:
        return F.max(F.when(F.col("side") == side, value))

    both = seen_from("page_id", "now").unionByName(seen_from("prev_page_id", "before"))
    pairs = both.groupBy(*SERIES, "page_id", "prev_page_id", *FIGURE).agg(
        only("before", F.lit(True)).alias("was"), only("now", F.lit(True)).alias("is"),
        only("before", F.col("places")).alias("prev_places"), only("now", F.col("places")).alias("places"))
    change = (F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed")
              .when(~F.col("places").eqNullSafe(F.col("prev_places")), "changed"))
    return pairs.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *SERIES, "page_id", "prev_page_id", *FIGURE, "change", "prev_places", "places")


def quota_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of national places per category and nomination places per state, page by page."""
    pages = web_pages(spark, folder)
    planning = planning_rows(*landed_planning(spark, folder))
    return change_log_of(quota_figures(planning, allocation_rows(pages)), pages)

"""How waiting EOIs fare from month to month, from the merged extract files.

An EOI waits in a month if all its rows of that month say SUBMITTED.  The
waiting curve counts what happened to it in the next month; the backtest learns
the chance of an invitation from earlier months and tries it on later ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import leading_code, months_between_whole, parse_month
from ..session import run_dir
from .eoi_files import eoi_csv_merge

LEARNED_UNTIL = _dt.date(2025, 12, 1)       # last month whose rows a model may see
LEAST_CHANCE = 1e-6
REGULARISATION = 0.01
CATEGORIES = ["visa_type", "state", "occupation"]


def monthly_eois(lines: DataFrame) -> DataFrame:
    """One row per EOI and month of extract lines, repeats counting once.

    Lines without an id or a readable month are left out.  ``waits`` tells
    whether every line says SUBMITTED, ``next_month`` the EOI's next month with
    lines and ``invited_next`` whether one of those says INVITED.  Other fields
    are the greatest non-NULL value of the month.
    """
    rows = lines.withColumn("month", parse_month("as_at_month")).filter("eoi_id is not null and month is not null")
    months = rows.groupBy("eoi_id", "month").agg(
        F.bool_and(F.coalesce(F.col("eoi_status") == "SUBMITTED", F.lit(False))).alias("waits"),
        F.bool_or(F.coalesce(F.col("eoi_status") == "INVITED", F.lit(False))).alias("invited"),
        *[F.max(c).alias(c) for c in ("visa_type", "occupation", "points", "nominated_state", "submitted_on")])
    later = Window.partitionBy("eoi_id").orderBy("month")
    return months.withColumn("next_month", F.lead("month").over(later)).withColumn(
        "invited_next", F.lead("invited").over(later))


def _follows() -> Column:
    return F.coalesce(F.col("next_month") == F.add_months("month", 1), F.lit(False))


def waiting_curve_of(lines: DataFrame) -> DataFrame:
    """Share of EOIs still uninvited after each month of waiting, per visa and points.

    An EOI counts in every month in which it waits and after which it is seen
    again; those that only stop being seen thus never count as uninvited.
    """
    seen = monthly_eois(lines).filter(F.col("waits") & _follows()).dropna(subset=["visa_type", "points", "submitted_on"])
    steps = seen.groupBy("visa_type", "points", months_between_whole("month", F.trunc("submitted_on", "month")).alias("wait")).agg(
        F.count("*").alias("n_waiting"), F.count_if("invited_next").alias("n_invited"))
    steps = steps.withColumn("chance", F.col("n_invited") / F.col("n_waiting"))
    # One row per month of waiting, so each window is short.
    so_far = Window.partitionBy("visa_type", "points").orderBy("wait")
    chances = F.collect_list("chance").over(so_far)
    return steps.withColumn("still_waiting", F.aggregate(chances, F.lit(1.0), lambda left, chance: left * (1 - chance)))


def eoi_waiting_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How long invitations take, by visa and points."""
    return waiting_curve_of(eoi_csv_merge(spark, folder))


def waiting_rows(lines: DataFrame) -> DataFrame:
    """Waiting EOIs per month with what is known of them then; ``invited`` is NULL for the last month of all."""
    months = monthly_eois(lines)
    last = months.agg(F.max("month").alias("last"))         # one row
    so_far = Window.partitionBy("eoi_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    known = months.select("*", *[F.last(c, ignorenulls=True).over(so_far).alias(f"known_{c}") for c in (
        "points", "visa_type", "nominated_state", "occupation", "submitted_on")])
    invited = F.when(F.col("month") < F.col("last"), _follows() & F.coalesce("invited_next", F.lit(False)))
    wait = months_between_whole("month", F.trunc("known_submitted_on", "month"))
    none = F.lit("none")
    return known.filter("waits").join(F.broadcast(last)).select(
        "eoi_id", "month", invited.alias("invited"), F.col("known_points").cast("double").alias("points"),
        wait.cast("double").alias("wait"), F.coalesce("known_visa_type", none).alias("visa_type"),
        F.coalesce("known_nominated_state", none).alias("state"),
        F.coalesce(leading_code("known_occupation"), none).alias("occupation"))


def backtest(rows: DataFrame, until: _dt.date = LEARNED_UNTIL) -> tuple[DataFrame, DataFrame]:
    """Learn from months before ``until`` and score the months after it.

    The outcome of a month is seen in the next one, so ``until`` itself only
    supplies outcomes.  Returns eoi_id, as_at_month, chance and invited, and
    one row with the mean log loss of the model and of a constant chance.
    """
    known = rows.filter(F.col("month") < F.lit(until)).withColumn("label", F.col("invited").cast("double"))
    usual = known.agg(F.avg("label").alias("label"), F.avg("points").alias("points"), F.avg("wait").alias("wait")).first()
    if usual.label is None:
        raise ValueError(f"no EOI waited before {until}")
    missing = {"points": usual.points or 0.0, "wait": usual.wait or 0.0}
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_number", handleInvalid="keep") for c in CATEGORIES]
    stages += [OneHotEncoder(inputCols=[f"{c}_number" for c in CATEGORIES], outputCols=[f"{c}_flags" for c in CATEGORIES]),
               VectorAssembler(inputCols=["points", "wait", *[f"{c}_flags" for c in CATEGORIES]], outputCol="features"),
               LogisticRegression(maxIter=50, regParam=REGULARISATION)]
    model = Pipeline(stages=stages).fit(known.fillna(missing))
    chance = F.least(F.greatest(vector_to_array("probability")[1], F.lit(LEAST_CHANCE)), F.lit(1 - LEAST_CHANCE))
    later = rows.filter(F.col("month") > F.lit(until)).fillna(missing)
    scored = model.transform(later).select("eoi_id", F.col("month").alias("as_at_month"), chance.alias("chance"), "invited")

    def loss(p: Column) -> Column:
        return F.avg(-F.log(F.when(F.col("invited"), p).otherwise(1 - p)))

    report = scored.filter("invited is not null").agg(
        loss(F.col("chance")).alias("model_log_loss"), loss(F.lit(usual.label)).alias("constant_log_loss"))
    return scored, report


def eoi_invite_backtest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Chances of waiting EOIs in later months by a model of earlier ones, with what happened.

    The log losses land beside the rows, in ``report``.
    """
    out_dir = out_dir or run_dir(spark, "eoi_invite_backtest")
    waiting_rows(eoi_csv_merge(spark, folder)).write.parquet(f"{out_dir}/waiting")
    scored, report = backtest(spark.read.parquet(f"{out_dir}/waiting"))
    report.write.parquet(f"{out_dir}/report")
    return scored

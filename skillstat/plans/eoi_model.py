"""Chance that a waiting EOI is invited in the next snapshot month.

Training rows are snapshot rows of waiting EOIs (SUBMITTED or HOLD) whose EOI
also appears in the following month; the label says whether that next row is
INVITED.  Features: points, months waited since the first snapshot, visa,
nominated state and occupation code (one-hot).  The model is an MLlib
logistic regression trained on all but the last ``holdout_months`` months
with labels and scored on those held-out months, so the result carries its
own out-of-time check (``label`` beside ``p_invite``).

Everything runs on Spark: the features come from one window over each EOI's
months, and MLlib fits the model with distributed gradient steps.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import months_between_whole
from .eoi import ACTIVE_STATUSES, clean_snapshot


def training_rows(snap: DataFrame) -> DataFrame:
    """Waiting EOI-months with features and the next month's outcome."""
    w = Window.partitionBy("eoi_id").orderBy("as_at_month")
    rows = (snap.withColumn("first_month", F.min("as_at_month").over(w))
            .withColumn("next_month", F.lead("as_at_month").over(w))
            .withColumn("next_status", F.lead("eoi_status").over(w)))
    waiting = rows.filter(F.col("eoi_status").isin(ACTIVE_STATUSES) & F.col("points").isNotNull())
    return waiting.select(
        "eoi_id", "as_at_month", "points", "visa_type",
        F.coalesce("nominated_state", F.lit("NONE")).alias("state"),
        F.coalesce("occupation_code", F.lit("UNKNOWN")).alias("occupation_code"),
        months_between_whole("as_at_month", "first_month").alias("wait_months"),
        F.when(F.add_months("as_at_month", 1) == F.col("next_month"),
               (F.col("next_status") == "INVITED").cast("double")).alias("label"))


def invite_model(train: DataFrame):
    cats = ["visa_type", "state", "occupation_code"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats],
                                outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=["points", "wait_months", *[f"{c}_oh" for c in cats]],
                                  outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                                     regParam=0.01))
    return Pipeline(stages=stages).fit(train)


def eoi_invite_likelihood(spark: SparkSession, folder: str, holdout_months: int = 3) -> DataFrame:
    """Held-out months scored with the invitation probability learnt from earlier months."""
    return invite_likelihood_of(clean_snapshot(spark, folder), holdout_months)


def invite_likelihood_of(snap: DataFrame, holdout_months: int = 3) -> DataFrame:
    """Fit on a snapshot's earlier months and score its last ``holdout_months``."""
    rows = training_rows(snap).filter(F.col("label").isNotNull())
    months = [r["as_at_month"] for r in rows.select("as_at_month").distinct()
              .orderBy(F.desc("as_at_month")).limit(holdout_months).collect()]
    if not months:
        raise ValueError("no labelled months to learn from")
    cutoff = min(months)
    train = rows.filter(F.col("as_at_month") < cutoff)
    test = rows.filter(F.col("as_at_month") >= cutoff)
    model = invite_model(train)
    scored = model.transform(test)
    return scored.select("eoi_id", "as_at_month", "points", "visa_type", "state", "occupation_code",
                         "wait_months", F.col("label").cast("int").alias("invited_next"),
                         vector_to_array("probability")[1].alias("p_invite"))

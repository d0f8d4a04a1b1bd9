"""How likely each listener is to stop playing, learned from who stopped in earlier weeks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import matched_email
from encore.sources.workspace import stored

_FEATURES = ["rate", "latest", "before", "quiet"]
#: Earlier cutoffs that the model learns from, each one horizon before the next.
_LESSONS = 3


def churn_risk(replays: DataFrame, horizon: dt.timedelta = dt.timedelta(days=7), cutoff: dt.datetime | None = None) -> DataFrame:
    """(email, stopped, risk) for each listener with a play up to ``cutoff``, by default one horizon before the last play.

    ``stopped`` says whether no play follows within ``horizon``; it is null if the plays end before that.
    ``risk`` comes from a logistic model of how often and how lately someone plays.  The model sees the same
    figures as of earlier cutoffs, where it is known who stopped, and nothing later than ``cutoff``.
    With less than two horizons of plays, or if all or none stopped earlier, everyone gets the smoothed share of
    those who did.
    """
    length = horizon // dt.timedelta(microseconds=1)
    plays = (replays.select(matched_email("user_email").alias("email"), F.unix_micros("played_at").alias("at"))
             .where((F.col("email") != "") & F.col("at").isNotNull()))
    first, last = plays.agg(F.min("at"), F.max("at")).first()
    if last is None:
        return plays.select("email", F.lit(None).cast("boolean").alias("stopped"), F.lit(0.5).alias("risk"))
    if cutoff is None:
        end = last - length
    else:
        end = replays.sparkSession.range(1).select(F.unix_micros(F.lit(cutoff).cast("timestamp"))).first()[0]
    oldest = (end - first) // length  # the slot of the first play, counted back from the cutoff
    lessons = [s for s in range(1, _LESSONS + 1) if oldest - s >= 1] or [1]

    slots = (plays.withColumn("slot", F.floor((F.lit(end) - F.col("at")) / F.lit(length))).where("slot >= -1")
             .groupBy("email", "slot").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("at")))
    back = F.explode(F.array(*map(F.lit, [0, *lessons]))).alias("back")
    ago = F.col("slot") - F.col("back")
    known = ago >= 0
    seen = (slots.select("*", back).where(ago >= -1).groupBy("email", "back").agg(
        F.log1p(F.sum(F.when(known, F.col("n"))) / F.greatest(F.lit(oldest + 1) - F.col("back"), F.lit(1))).alias("rate"),
        F.log1p(F.coalesce(F.sum(F.when(ago == 0, F.col("n"))), F.lit(0))).alias("latest"),
        F.log1p(F.coalesce(F.sum(F.when(ago == 1, F.col("n"))), F.lit(0))).alias("before"),
        F.least((F.lit(end) - F.max(F.when(known, F.col("at")))) / F.lit(length) - F.col("back"), F.lit(2.0)).alias("quiet"),
        F.min(ago).alias("next")).where(F.col("rate").isNotNull())
        .withColumn("stopped", (F.col("next") >= 0).cast("double")))
    seen = stored(seen, "churn")
    lesson, today = seen.where("back > 0"), seen.where("back = 0")
    told = F.when(F.lit(last >= end + length), F.col("stopped") == 1).alias("stopped")
    n, stopped = lesson.agg(F.count(F.lit(1)), F.coalesce(F.sum("stopped"), F.lit(0.0))).first()
    if not 0 < stopped < n:
        return today.select("email", told, F.lit((stopped + 1) / (n + 2)).alias("risk"))
    model = Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"),
                             LogisticRegression(labelCol="stopped", regParam=0.001)]).fit(lesson).stages[-1]
    # written out, so that tasks get five numbers and not the fitted model with all that hangs on it
    margin = reduce(Column.__add__, (F.col(c) * float(w) for c, w in zip(_FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return today.select("email", told, (1 / (1 + F.exp(-margin))).alias("risk"))

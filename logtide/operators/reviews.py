"""Analyst reviews of alerts: the current verdict per alert, alert precision and the thresholds that reach it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.monitors import CRITICAL, DEGRADED, HEALTHY, ts_lit

PRECISION_TARGET = 0.6
SCORE_BINS = 4096  # slices of the score range that are counted on their own

REVIEW_COLUMNS = ["alert_id", "alerted_at", "reviewed_at", "reviewer", "model_version", "anomaly_score",
                  "confirmed"]


def latest_review_per_alert(reviews: DataFrame) -> DataFrame:
    """One row per alert: its latest review (ties: greatest reviewer, then true > false > null)
    and the number of distinct review rows. A single grouped aggregation."""
    verdict_rank = F.when(F.col("confirmed"), F.lit(2)).when(~F.col("confirmed"), F.lit(1)).otherwise(F.lit(0))
    best = F.max_by(F.struct(*[F.col(c) for c in REVIEW_COLUMNS]),
                    F.struct(F.col("reviewed_at").alias("__t"), F.col("reviewer").alias("__r"), verdict_rank.alias("__v"),
                             *[F.col(c).alias(f"__{c}") for c in REVIEW_COLUMNS]))
    agg = reviews.groupBy("alert_id").agg(
        best.alias("__best"),
        F.count_distinct(F.struct(*[F.col(c) for c in REVIEW_COLUMNS])).alias("reviews"))
    return agg.select(*[F.col(f"__best.{c}").alias(c) for c in REVIEW_COLUMNS], "reviews")


def anomaly_precision(reviews: DataFrame, as_of, target: float = PRECISION_TARGET) -> DataFrame:
    """Confirmed over decided alerts at ``as_of``; disagreeing reviews tied at the latest time count as
    not confirmed. Degraded with a null precision when nothing has been decided."""
    decided = reviews.where((F.col("reviewed_at") <= ts_lit(as_of)) & F.col("confirmed").isNotNull())
    per_alert = decided.groupBy("alert_id").agg(
        F.max(F.struct(F.col("reviewed_at"), (~F.col("confirmed")).alias("__rejected"))).alias("__last"))
    agg = per_alert.agg(F.count(F.lit(1)).alias("alerts"),
                        F.count_if(~F.col("__last.__rejected")).alias("confirmed"))
    precision = F.when(F.col("alerts") > 0, F.col("confirmed") / F.col("alerts"))
    return agg.select("alerts", "confirmed", precision.alias("precision"),
                      F.when(precision.isNull(), F.lit(DEGRADED)).when(precision >= target, F.lit(HEALTHY))
                       .otherwise(F.lit(CRITICAL)).alias("severity"))


def alert_thresholds(reviews: DataFrame, as_of=None, target: float = PRECISION_TARGET) -> DataFrame:
    """Per model version, the lowest alert score from which on at least ``target`` of the alerts are confirmed.

    Alerts and verdicts are those of :func:`anomaly_precision`; an alert has the greatest version and score of its rows.
    ``missed`` counts confirmed alerts below the threshold, those without a score included. Where no score reaches
    the target, threshold and precision are null. Counts run over slices of the score range first, so that no task
    sorts all scores of a version.
    """
    counts = F.col("reviewed_at").isNotNull() & F.col("confirmed").isNotNull()
    if as_of is not None:
        counts &= F.col("reviewed_at") <= ts_lit(as_of)
    alerts = reviews.groupBy("alert_id").agg(
        F.max("model_version").alias("model_version"), F.max("anomaly_score").alias("threshold"),
        F.max(F.when(counts, F.struct("reviewed_at", (~F.col("confirmed")).alias("rejected")))).alias("last")).where("last is not null")
    place = F.floor(F.greatest(F.least("threshold", F.lit(1.0)), F.lit(0.0)) * SCORE_BINS)
    scores = alerts.groupBy("model_version", "threshold", place.alias("bin")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(~F.col("last.rejected")).alias("confirmed"))
    scored = scores.where("threshold is not null")

    higher = Window.partitionBy("model_version").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    bins = scored.groupBy("model_version", "bin").agg(F.sum("alerts").alias("alerts"), F.sum("confirmed").alias("confirmed"))
    bins = bins.select(F.col("model_version").alias("version"), F.col("bin").alias("slice"),
                       *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_above") for c in ("alerts", "confirmed")])
    within = Window.partitionBy("model_version", "bin").orderBy(F.desc("threshold"))
    reached = scored.join(bins, F.col("model_version").eqNullSafe(F.col("version")) & (F.col("bin") == F.col("slice"))).select(
        "version", "threshold", *[(F.sum(c).over(within) + F.col(f"{c}_above")).alias(c) for c in ("alerts", "confirmed")])
    best = reached.where(F.col("confirmed") / F.col("alerts") >= target).groupBy("version").agg(
        F.min(F.struct("threshold", "alerts", "confirmed")).alias("best"))

    versions = scores.groupBy("model_version").agg(F.sum("confirmed").alias("all"))
    found = versions.join(best, F.col("model_version").eqNullSafe(F.col("version")), "left")
    confirmed = F.coalesce("best.confirmed", F.lit(0))
    return found.select("model_version", "best.threshold", F.coalesce("best.alerts", F.lit(0)).alias("alerts"), confirmed.alias("confirmed"),
                        (F.col("best.confirmed") / F.col("best.alerts")).alias("precision"), (F.col("all") - confirmed).alias("missed"))

"""Anomaly-score distributions per model version and the drift between versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_BINS = 10
DECAY_THRESHOLD = 0.15


def score_bin(score: Column, bins: int = N_BINS) -> Column:
    """Bin of a score clamped to [0, 1]: min(floor(bins * s), bins - 1)."""
    clamped = F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))
    return F.least(F.floor(clamped * bins), F.lit(bins - 1)).cast("int")


def histogram_arrays(scored: DataFrame, version_col: str = "model_version", score_col: str = "anomaly_score",
                     bins: int = N_BINS) -> DataFrame:
    """One row per version: ``n`` non-null scores, ``counts`` and ``shares`` arrays of length ``bins``.

    A single grouped aggregation with one conditional count per bin.
    """
    b = score_bin(F.col(score_col), bins)
    per_bin = [F.count_if(F.col(score_col).isNotNull() & (b == i)) for i in range(bins)]
    agg = scored.groupBy(F.col(version_col).alias("model_version")).agg(
        F.count(score_col).alias("n"), F.array(*per_bin).alias("counts"))
    shares = F.transform("counts", lambda c: F.when(F.col("n") > 0, c / F.col("n")).otherwise(F.lit(0.0)))
    return agg.withColumn("shares", shares)


def score_histogram(scored: DataFrame, bins: int = N_BINS) -> DataFrame:
    """Ten rows per model version: rows and share of non-null scores per bin."""
    hist = histogram_arrays(scored, bins=bins)
    return hist.select(
        "model_version",
        F.posexplode(F.arrays_zip(F.col("counts").alias("rows"), F.col("shares").alias("share"))).alias("bin", "z"),
    ).select("model_version", F.col("bin").cast("int").alias("bin"),
             F.col("z.rows").cast("long").alias("rows"), F.col("z.share").alias("share"))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance sqrt((KL(p, m) + KL(q, m)) / 2), m = (p + q) / 2, natural log.

    Terms with a zero share contribute nothing.
    """
    def kl_term(a, m):
        return F.when(a > 0, a * F.ln(a / m)).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: kl_term(a, (a + b) / 2) + kl_term(b, (a + b) / 2))
    total = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _all_zero(shares: Column) -> Column:
    return F.coalesce(F.forall(shares, lambda s: s == 0), F.lit(True))


def model_decay(versions: DataFrame, scored: DataFrame, threshold: float = DECAY_THRESHOLD) -> DataFrame:
    """Drift between the score histograms of the two newest versions.

    ``versions`` holds ``rank`` and ``version`` (rank 1 is the newest).
    """
    pair = versions.agg(
        F.max(F.when(F.col("rank") == 2, F.col("version"))).alias("previous_version"),
        F.max(F.when(F.col("rank") == 1, F.col("version"))).alias("latest_version"))
    hist = histogram_arrays(scored).select("model_version", "shares")
    prev = hist.select(F.col("model_version").alias("__pv"), F.col("shares").alias("__ps"))
    last = hist.select(F.col("model_version").alias("__lv"), F.col("shares").alias("__ls"))
    joined = (pair.join(prev, pair["previous_version"] == prev["__pv"], "left")
              .join(last, pair["latest_version"] == last["__lv"], "left"))
    usable = (F.col("previous_version").isNotNull() & F.col("latest_version").isNotNull()
              & ~_all_zero(F.col("__ps")) & ~_all_zero(F.col("__ls")))
    distance = F.when(usable, js_distance(F.col("__ps"), F.col("__ls")))
    return joined.select(
        "previous_version", "latest_version", distance.alias("js_distance"),
        F.when(~usable, F.lit("degraded")).when(distance > threshold, F.lit("critical"))
         .otherwise(F.lit("healthy")).alias("severity"))


def consecutive_version_drift(scored: DataFrame, threshold: float = DECAY_THRESHOLD) -> DataFrame:
    """Distance between each version's histogram and that of the next smaller version.

    The ordering window runs over one summary row per version, never over events.
    """
    hist = histogram_arrays(scored).where(F.col("n") > 0).select("model_version", "shares")
    w = Window.orderBy("model_version")
    paired = hist.select("model_version", "shares",
                         F.lag("model_version").over(w).alias("previous_version"),
                         F.lag("shares").over(w).alias("__prev"))
    dist = js_distance(F.col("__prev"), F.col("shares"))
    return (paired.where(F.col("previous_version").isNotNull())
            .select("previous_version", "model_version", dist.alias("js_distance"),
                    (dist > threshold).alias("drifted")))


def score_quantile_threshold(scored: DataFrame, quantile: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """Per version, the number of non-null scores and an estimate of their ``quantile``.

    ``percentile_approx`` keeps a mergeable sketch per task, so no version's scores
    are ever gathered in one place; the estimate is always one of the scores.
    """
    return scored.groupBy("model_version").agg(
        F.count("anomaly_score").alias("n"),
        F.percentile_approx("anomaly_score", quantile, accuracy).alias("threshold"))

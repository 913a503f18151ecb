"""SLO error budgets, burn rates and bounded observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.monitors import CRITICAL, DEGRADED, HEALTHY, minutes, ts_lit

# SLO targets, in percent.
DEFAULT_SLO_TARGETS = {
    "pipeline_freshness": 99.5,
    "contract_compliance": 99.0,
    "ml_anomaly_precision": 60.0,
    "spark_batch_latency": 95.0,
}

# Largest target table shipped to every task as a broadcast.
TARGETS_BROADCAST_MAX_ROWS = 100_000


def _targets(targets: DataFrame) -> DataFrame:
    t = targets.select("slo_name", "target")
    return F.broadcast(t) if t.count() <= TARGETS_BROADCAST_MAX_ROWS else t


def _recent(observations: DataFrame, as_of, days: int = 7) -> DataFrame:
    as_of_c = ts_lit(as_of)
    return observations.where((F.col("ts") >= as_of_c - F.make_dt_interval(F.lit(days)))
                              & (F.col("ts") <= as_of_c))


def slo_error_budget(observations: DataFrame, targets: DataFrame, as_of, days: int = 7) -> DataFrame:
    """100 * max(0, success_ratio - (100 - target) / 100) per declared SLO with observations."""
    recent = _recent(observations, as_of, days).join(_targets(targets), "slo_name")
    agg = recent.groupBy("slo_name", "target").agg(
        F.count(F.lit(1)).alias("observations"),
        (F.count_if(F.col("success")) / F.count(F.lit(1))).alias("success_ratio"))
    budget = F.lit(100.0) * F.greatest(F.lit(0.0), F.col("success_ratio") - (100.0 - F.col("target")) / 100.0)
    return agg.select("slo_name", "target", "observations", "success_ratio", budget.alias("budget_remaining"))


def slo_burn_rates(observations: DataFrame, targets: DataFrame, as_of, days: int = 7,
                   fast_hours: int = 1, slow_hours: int = 6,
                   fast_limit: float = 0.2, slow_limit: float = 0.05) -> DataFrame:
    """Failure share over the last hour (fast) and six hours (slow) per declared SLO."""
    as_of_c = ts_lit(as_of)
    recent = _recent(observations, as_of, days).join(_targets(targets), "slo_name")

    def burn(hours: int):
        inside = F.col("ts") >= as_of_c - minutes(60 * hours)
        n = F.count_if(inside)
        failed = F.count_if(inside & ~F.col("success"))
        return F.when(n > 0, failed / n).otherwise(F.lit(0.0))

    agg = recent.groupBy("slo_name").agg(burn(fast_hours).alias("fast_burn"), burn(slow_hours).alias("slow_burn"))
    severity = (F.when(F.col("fast_burn") > fast_limit, F.lit(CRITICAL))
                .when(F.col("slow_burn") > slow_limit, F.lit(DEGRADED)).otherwise(F.lit(HEALTHY)))
    return agg.select("slo_name", "fast_burn", "slow_burn", severity.alias("severity"))


def retain_last_observations(observations: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` newest observations of each SLO.

    The row-number filter is planned with a per-task group limit before the
    shuffle, so each SLO ships at most ``n`` rows per task however large it is.
    """
    w = Window.partitionBy("slo_name").orderBy(F.col("ts").desc())
    return (observations.select("slo_name", "ts", "success", F.row_number().over(w).alias("__rn"))
            .where(F.col("__rn") <= n).drop("__rn"))

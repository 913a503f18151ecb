"""Jobs over the scored (enriched) rows: alerts, score distributions and per-batch quality."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import drift, quality, scoring, traffic
from logtide.session import work_dir
from logtide.sources import audit, sinks
from logtide.sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_events")


def select_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert records with replay-safe ids for rows scoring above 0.8."""
    return scoring.select_alerts(_scored(spark, data_dir))


def upsert_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every batch's alerts into an alert table keyed by alert id; returns the table.

    Batches are merged in ``batch_id`` order semantics: an id already stored is
    never written again, so the final table is the same whether batches are
    merged one at a time, all at once, or replayed.
    """
    path = f"{out_dir or work_dir(spark, 'upsert_alerts')}/alerts"
    sinks.upsert_new_keys(scoring.select_alerts(_scored(spark, data_dir)), path, key="alert_id")
    return spark.read.parquet(path).select(*scoring.ALERT_COLUMNS)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin anomaly-score histogram per model version."""
    return drift.score_histogram(_scored(spark, data_dir))


def consecutive_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between each version's score histogram and its predecessor's."""
    return drift.consecutive_version_drift(_scored(spark, data_dir))


def score_quantile_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version, the anomaly score above which the top 5% lie."""
    return drift.score_quantile_threshold(_scored(spark, data_dir))


def quality_expectations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The expectation suite per scored batch, written as quality reports by hour."""
    scored = _scored(spark, data_dir)
    report = quality.quality_expectations(scored)
    hours = scored.groupBy("batch_id").agg(F.max("processed_at").alias("__t"))
    path = f"{out_dir or work_dir(spark, 'quality_expectations')}/quality"
    sinks.write_hour_partitioned(report.join(hours, "batch_id"), path, time_col="__t", fmt="json")
    return report


def quality_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per batch: expectations evaluated, failed share and error-status rule failures. The run audit gets the totals."""
    out, run, scored = out_dir or work_dir(spark, "quality_summary"), uuid.uuid4().hex, _scored(spark, data_dir)
    source = [audit.dataset_facet("scored_events", scored)]
    audit.record_run(spark, f"{out}/audit", "quality_summary", run, "START", source)
    quality.quality_summary(quality.quality_expectations(scored)).write.mode("overwrite").parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    totals = [F.sum(c).alias(c) for c in ("row_count", "evaluated", "failed", "implication_failures")]
    metrics = summary.agg(F.count("*").alias("batches"), *totals).first().asDict()
    audit.record_run(spark, f"{out}/audit", "quality_summary", run, "COMPLETE", source,
                     [audit.dataset_facet("quality_summary", summary, metrics["batches"])], metrics)
    return summary


def enriched_replay_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches whose rows were appended more than once."""
    return traffic.enriched_replay_duplicates(_scored(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above.

# Per version and bin: rows and share of non-null anomaly scores, ten bins always.
SCORE_HISTOGRAM_SQL = """
WITH v AS (SELECT DISTINCT model_version FROM scored_events),
b AS (SELECT model_version, CAST(least(floor(10 * least(greatest(anomaly_score, 0.0), 1.0)), 9) AS INT) AS bin
      FROM scored_events WHERE anomaly_score IS NOT NULL),
n AS (SELECT model_version, count(*) AS total FROM b GROUP BY ALL),
c AS (SELECT model_version, bin, count(*) AS rows FROM b GROUP BY ALL)
SELECT v.model_version, CAST(g.bin AS INT) AS bin, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
  CASE WHEN coalesce(n.total, 0) > 0 THEN coalesce(c.rows, 0) / n.total ELSE 0.0 END AS share
FROM v CROSS JOIN range(10) g(bin)
LEFT JOIN c ON c.model_version = v.model_version AND c.bin = g.bin
LEFT JOIN n ON n.model_version = v.model_version
"""

# Jensen-Shannon distance between each version's histogram and the next smaller version's.
CONSECUTIVE_VERSION_DRIFT_SQL = """
WITH h AS (""" + SCORE_HISTOGRAM_SQL + """),
nonempty AS (SELECT model_version FROM h GROUP BY model_version HAVING sum(rows) > 0),
pairs AS (SELECT lag(model_version) OVER (ORDER BY model_version) AS previous_version, model_version
          FROM nonempty),
terms AS (
  SELECT p.previous_version, p.model_version,
    CASE WHEN a.share > 0 THEN a.share * ln(a.share / ((a.share + b.share) / 2)) ELSE 0 END
    + CASE WHEN b.share > 0 THEN b.share * ln(b.share / ((a.share + b.share) / 2)) ELSE 0 END AS t
  FROM pairs p JOIN h a ON a.model_version = p.previous_version JOIN h b ON b.model_version = p.model_version
   AND a.bin = b.bin
  WHERE p.previous_version IS NOT NULL)
SELECT previous_version, model_version, sqrt(greatest(sum(t) / 2, 0)) AS js_distance,
  sqrt(greatest(sum(t) / 2, 0)) > 0.15 AS drifted
FROM terms GROUP BY previous_version, model_version
"""

# Per batch: rows minus distinct rows, for batches appended more than once.
ENRICHED_REPLAY_DUPLICATES_SQL = """
WITH a AS (SELECT batch_id, count(*) AS rows FROM scored_events GROUP BY batch_id),
d AS (SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM scored_events) GROUP BY batch_id)
SELECT batch_id, rows, distinct_rows, rows - distinct_rows AS extra_rows
FROM a JOIN d USING (batch_id) WHERE rows > distinct_rows
"""

# The expectation suite per batch, one row per expectation.
QUALITY_EXPECTATIONS_SQL = """
WITH a AS (
  SELECT batch_id, count(*) AS n,
    count(*) FILTER (WHERE user_id IS NULL) AS nn_user, count(*) FILTER (WHERE ip IS NULL) AS nn_ip,
    count(*) FILTER (WHERE status_code IS NULL) AS nn_status,
    count(*) FILTER (WHERE anomaly_score < 0 OR anomaly_score > 1) AS bt_anomaly,
    count(*) FILTER (WHERE bot_score < 0 OR bot_score > 1) AS bt_bot,
    count(*) FILTER (WHERE status_code < 100 OR status_code > 599) AS bt_status,
    count(*) FILTER (WHERE length(user_id) < 8 OR length(user_id) > 20) AS len_user,
    count(*) FILTER (WHERE NOT coalesce(anomaly_score >= CASE WHEN status_code >= 400 THEN 0.3 ELSE 0.0 END, false))
      AS pair,
    count(*) FILTER (WHERE status_code >= 400 AND anomaly_score <= 0.3) AS impl
  FROM scored_events GROUP BY batch_id)
SELECT batch_id, e AS expectation, c AS "column", s AS success, CAST(el AS BIGINT) AS element_count,
  CAST(u AS BIGINT) AS unexpected_count
FROM a, LATERAL (VALUES
  ('expect_column_to_exist', 'timestamp', true, NULL, NULL),
  ('expect_column_to_exist', 'anomaly_score', true, NULL, NULL),
  ('expect_column_to_exist', 'bot_score', true, NULL, NULL),
  ('expect_column_to_exist', 'country', true, NULL, NULL),
  ('expect_column_values_to_not_be_null', 'user_id', nn_user = 0, n, nn_user),
  ('expect_column_values_to_not_be_null', 'ip', nn_ip = 0, n, nn_ip),
  ('expect_column_values_to_not_be_null', 'status_code', nn_status = 0, n, nn_status),
  ('expect_column_values_to_be_between', 'anomaly_score', bt_anomaly = 0, n, bt_anomaly),
  ('expect_column_values_to_be_between', 'bot_score', bt_bot = 0, n, bt_bot),
  ('expect_column_values_to_be_between', 'status_code', bt_status = 0, n, bt_status),
  ('expect_column_value_lengths_to_be_between', 'user_id', len_user = 0, n, len_user),
  ('expect_table_row_count_to_be_between', NULL, n BETWEEN 50 AND 50000, n, NULL),
  ('expect_column_pair_values_a_to_be_greater_than_b', 'anomaly_score', pair = 0, n, pair),
  ('error_status_implies_score', 'anomaly_score', impl = 0, n, impl)
) t(e, c, s, el, u)
"""

# Per batch: suite expectations evaluated and failed, failed share and the rule's failures.
QUALITY_SUMMARY_SQL = """
WITH q AS (""" + QUALITY_EXPECTATIONS_SQL + """)
SELECT batch_id,
  max(element_count) FILTER (WHERE expectation = 'expect_table_row_count_to_be_between') AS row_count,
  CAST(count(*) FILTER (WHERE expectation <> 'error_status_implies_score') AS INT) AS evaluated,
  CAST(count(*) FILTER (WHERE expectation <> 'error_status_implies_score' AND NOT success) AS INT) AS failed,
  count(*) FILTER (WHERE expectation <> 'error_status_implies_score' AND NOT success)
    / greatest(count(*) FILTER (WHERE expectation <> 'error_status_implies_score'), 1) AS failed_share,
  max(unexpected_count) FILTER (WHERE expectation = 'error_status_implies_score') AS implication_failures,
  count(*) FILTER (WHERE expectation <> 'error_status_implies_score' AND NOT success) = 0 AS success
FROM q GROUP BY batch_id
"""

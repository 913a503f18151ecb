"""Monitoring jobs over the object listing, SLO observations and alert reviews.

Checks take an explicit ``as_of``; when it is not given, a job uses the newest
time in its input (the moment the listing or history was taken), and a check
that compares with a previous run assumes that run happened five minutes
earlier, as a monitor on a five-minute schedule does.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logtide.operators import drift, monitors, reviews, slo
from logtide.plans.common import latest_time
from logtide.session import work_dir
from logtide.sources import audit
from logtide.sources.tables import read_table

CHECK_INTERVAL_MINUTES = 5


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_listing")


def _as_of(listing: DataFrame, as_of):
    return as_of if as_of is not None else latest_time(listing, "modified_at")


def list_files(spark: SparkSession, data_dir: str, dataset: str = "raw", prefix: str = "", suffix: str = "",
               minutes_back: int | None = None, as_of=None) -> DataFrame:
    """Files of a data set filtered by key prefix, suffix and age."""
    listing = _listing(spark, data_dir)
    return monitors.list_files(listing, dataset, _as_of(listing, as_of), prefix, suffix, minutes_back)


def file_schema_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-name to type map of each raw Parquet file's footer."""
    cols = read_table(spark, data_dir, "file_columns").select("key", "column_name", "type_name").distinct()
    return (cols.groupBy("key")
            .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "type_name"))).alias("columns"))
            .withColumn("column_count", F.size("columns").cast("int")))


def unseen_files(spark: SparkSession, data_dir: str, dataset: str = "raw", as_of=None,
                 previous_check=None) -> DataFrame:
    """Files of a data set that appeared since the previous check."""
    listing = _listing(spark, data_dir)
    as_of = _as_of(listing, as_of)
    return monitors.unseen_files(listing, dataset, as_of, monitors.seen_keys_at(listing, dataset, previous_check))


def update_seen_files(spark: SparkSession, data_dir: str, dataset: str = "raw", as_of=None, cap: int = 5000,
                      out_dir: str | None = None) -> DataFrame:
    """The bounded seen-key set after the check at ``as_of``, stored for the next check."""
    listing = _listing(spark, data_dir)
    as_of = _as_of(listing, as_of)
    keys = monitors.list_files(listing, dataset, as_of).select("key")
    seen = monitors.update_seen_files(keys.where(F.lit(False)), keys, cap)
    path = f"{out_dir or work_dir(spark, 'update_seen_files')}/seen_{dataset}"
    seen.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingestion_health(spark: SparkSession, data_dir: str, as_of=None, previous_check=None) -> DataFrame:
    """New raw files in the last five minutes: healthy at ten or more. Without a previous check, none was seen."""
    listing = _listing(spark, data_dir)
    as_of = _as_of(listing, as_of)
    return monitors.ingestion_health(listing, as_of, monitors.seen_keys_at(listing, "raw", previous_check))


def _record(spark: SparkSession, observation: DataFrame, out_dir: str | None, job: str,
            tables: dict[str, DataFrame]) -> None:
    """Append a check's SLO observation to the observation table under ``out_dir``, and its run over ``tables`` to the audit."""
    root, run_id, counts = out_dir or work_dir(spark, job), uuid.uuid4().hex, Observation()
    source = [audit.dataset_facet(name, frame) for name, frame in tables.items()]
    audit.record_run(spark, f"{root}/audit", job, run_id, "START", source)
    counted = observation.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("success")).alias("unmet"))
    counted.write.mode("append").parquet(f"{root}/slo_observations")
    audit.record_run(spark, f"{root}/audit", job, run_id, "COMPLETE", source,
                     [audit.dataset_facet("slo_observations", observation, counts.get["rows"])], {"unmet": counts.get["unmet"]})


def partition_freshness(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Did the current hour's enriched partition get a file within 15 minutes? Records a
    pipeline_freshness observation."""
    listing = _listing(spark, data_dir)
    as_of = _as_of(listing, as_of)
    check = monitors.partition_freshness(listing, as_of)
    _record(spark, monitors.slo_observation(check, "pipeline_freshness", as_of, F.col("fresh")), out_dir,
            "partition_freshness", {"object_listing": listing})
    return check


def schema_drift(spark: SparkSession, data_dir: str, as_of=None, previous_check=None) -> DataFrame:
    """Added, missing and retyped columns of raw Parquet files seen since ``previous_check``."""
    listing = _listing(spark, data_dir)
    return monitors.schema_drift(listing, read_table(spark, data_dir, "file_columns"), _as_of(listing, as_of),
                                 previous_check)


def contract_compliance(spark: SparkSession, data_dir: str, as_of=None, weighting: str = "files",
                        out_dir: str | None = None) -> DataFrame:
    """Clean versus quarantined files over the last hour. Records a contract_compliance observation."""
    listing = _listing(spark, data_dir)
    as_of = _as_of(listing, as_of)
    check = monitors.contract_compliance(listing, as_of, weighting)
    _record(spark, monitors.slo_observation(check, "contract_compliance", as_of, F.col("severity") == "healthy"),
            out_dir, "contract_compliance", {"object_listing": listing})
    return check


def batch_latency(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Lag between the newest raw and the newest enriched file. Records a spark_batch_latency
    observation unless degraded."""
    listing = _listing(spark, data_dir)
    as_of = _as_of(listing, as_of)
    check = monitors.batch_latency(listing, as_of)
    _record(spark, monitors.slo_observation(check, "spark_batch_latency", as_of, F.col("severity") == "healthy",
                                            unless_degraded=True), out_dir, "batch_latency", {"object_listing": listing})
    return check


def quality_report_presence(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Quality reports written in the last hour."""
    listing = _listing(spark, data_dir)
    return monitors.quality_report_presence(listing, _as_of(listing, as_of))


def cost_sentinel(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Bytes landed in the current raw hour partition."""
    listing = _listing(spark, data_dir)
    return monitors.cost_sentinel(listing, _as_of(listing, as_of))


def latest_model_versions(spark: SparkSession, data_dir: str, as_of=None, k: int = 2) -> DataFrame:
    """The newest saved model versions named by model file keys."""
    return monitors.latest_model_versions(_listing(spark, data_dir), as_of, k)


def health_backfill_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly health checks replayed over the whole listing."""
    return monitors.health_backfill_hourly(_listing(spark, data_dir))


def model_decay(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Jensen-Shannon distance between the score histograms of the two newest versions."""
    versions = monitors.latest_model_versions(_listing(spark, data_dir), as_of, 2)
    return drift.model_decay(versions, read_table(spark, data_dir, "scored_events"))


def health_report(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """All health checks at one ``as_of`` as ``(check, severity, value, message)`` rows. Records the outcomes that
    service levels are measured by."""
    listing = _listing(spark, data_dir)
    as_of = _as_of(listing, as_of)
    previous = None if as_of is None else as_of - dt.timedelta(minutes=CHECK_INTERVAL_MINUTES)
    seen = monitors.seen_keys_at(listing, "raw", previous)
    checks = {
        "ingestion_health": monitors.ingestion_health(listing, as_of, seen),
        "partition_freshness": monitors.partition_freshness(listing, as_of),
        "schema_drift": monitors.schema_drift_severity(
            monitors.schema_drift(listing, read_table(spark, data_dir, "file_columns"), as_of, previous)),
        "contract_compliance": monitors.contract_compliance(listing, as_of).withColumn("value", F.col("compliance")),
        "batch_latency": monitors.batch_latency(listing, as_of).withColumn("value", F.col("latency_seconds")),
        "quality_report_presence": monitors.quality_report_presence(listing, as_of),
        "cost_sentinel": monitors.cost_sentinel(listing, as_of).withColumn("value", F.col("megabytes")),
        "model_decay": model_decay(spark, data_dir, as_of).withColumn("value", F.col("js_distance")),
        "anomaly_precision": reviews.anomaly_precision(_reviews(spark, data_dir), as_of).withColumn("value", F.col("precision")),
    }
    healthy = F.col("severity") == "healthy"
    outcomes = [
        monitors.slo_observation(checks["partition_freshness"], "pipeline_freshness", as_of, F.col("fresh")),
        monitors.slo_observation(checks["contract_compliance"], "contract_compliance", as_of, healthy),
        monitors.slo_observation(checks["batch_latency"], "spark_batch_latency", as_of, healthy, unless_degraded=True),
        monitors.slo_observation(checks["anomaly_precision"], "ml_anomaly_precision", as_of, healthy, unless_degraded=True),
    ]
    others = {name: read_table(spark, data_dir, name) for name in ("file_columns", "scored_events", "alert_reviews")}
    _record(spark, reduce(DataFrame.unionByName, outcomes), out_dir, "health_report", {"object_listing": listing} | others)
    return monitors.health_report(checks)


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "slo_observations")


def slo_error_budget(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Remaining error budget per SLO over the last seven days."""
    obs = _observations(spark, data_dir)
    as_of = as_of if as_of is not None else latest_time(obs, "ts")
    return slo.slo_error_budget(obs, read_table(spark, data_dir, "slo_targets"), as_of)


def slo_burn_rates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fast and slow failure rates per SLO."""
    obs = _observations(spark, data_dir)
    as_of = as_of if as_of is not None else latest_time(obs, "ts")
    return slo.slo_burn_rates(obs, read_table(spark, data_dir, "slo_targets"), as_of)


def retain_last_observations(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The newest ``n`` observations per SLO."""
    return slo.retain_last_observations(_observations(spark, data_dir), n)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_reviews")


def anomaly_precision(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Precision of anomaly alerts from analyst reviews. Records an ml_anomaly_precision
    observation unless degraded."""
    r = _reviews(spark, data_dir)
    as_of = as_of if as_of is not None else latest_time(r, "reviewed_at")
    check = reviews.anomaly_precision(r, as_of)
    _record(spark, monitors.slo_observation(check, "ml_anomaly_precision", as_of, F.col("severity") == "healthy",
                                            unless_degraded=True), out_dir, "anomaly_precision", {"alert_reviews": r})
    return check


def tune_alert_threshold(spark: SparkSession, data_dir: str, as_of=None, target: float = reviews.PRECISION_TARGET) -> DataFrame:
    """From which score on should each model version raise alerts, if ``target`` of them are to be true?"""
    return reviews.alert_thresholds(_reviews(spark, data_dir), as_of, target)


def latest_review_per_alert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current verdict per alert, merged into a review table keyed by alert id."""
    from logtide.sources.keyed import merge_latest
    current = reviews.latest_review_per_alert(_reviews(spark, data_dir))
    path = f"{out_dir or work_dir(spark, 'latest_review_per_alert')}/reviews"
    return merge_latest(current, path, key="alert_id",
                        order=[F.col("reviewed_at"), F.col("reviewer"),
                               F.when(F.col("confirmed"), 2).when(~F.col("confirmed"), 1).otherwise(0)])


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above, at their
# default parameters: as_of is the newest modification time in the listing (newest observation or
# review for the SLO and review checks) and nothing has been seen before.

_AS_OF = "(SELECT max(modified_at) FROM object_listing)"

RAW_FILES_LISTED_SQL = f"""
SELECT key, dataset, modified_at, size, records FROM object_listing
WHERE dataset = 'raw' AND modified_at <= {_AS_OF}
"""

UNSEEN_RAW_FILES_SQL = RAW_FILES_LISTED_SQL

SEEN_RAW_KEYS_SQL = f"""
SELECT key FROM (SELECT DISTINCT key FROM object_listing WHERE dataset = 'raw' AND modified_at <= {_AS_OF})
ORDER BY encode(key) DESC LIMIT 5000
"""

INGESTION_HEALTH_SQL = f"""
SELECT count(*) AS new_files, CAST(count(*) AS DOUBLE) AS value,
  CASE WHEN count(*) >= 10 THEN 'healthy' ELSE 'critical' END AS severity
FROM object_listing
WHERE dataset = 'raw' AND modified_at <= {_AS_OF} AND modified_at >= {_AS_OF} - INTERVAL 5 MINUTE
"""

_HOUR_PREFIX = "strftime(date_trunc('hour', timezone('UTC', {t})), 'year=%Y/month=%m/day=%d/hour=%H/')"

PARTITION_FRESHNESS_SQL = f"""
WITH f AS (
  SELECT * FROM object_listing
  WHERE dataset = 'enriched' AND modified_at <= {_AS_OF}
    AND starts_with(CASE WHEN starts_with(key, 'enriched/') THEN key[10:] ELSE key END,
                    {_HOUR_PREFIX.format(t=_AS_OF)}))
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', {_AS_OF}))) AS hour_start, count(*) AS files,
  coalesce(bool_or(modified_at <= timezone('UTC', date_trunc('hour', timezone('UTC', {_AS_OF})))
                   + INTERVAL 15 MINUTE), false) AS fresh,
  CASE WHEN coalesce(bool_or(modified_at <= timezone('UTC', date_trunc('hour', timezone('UTC', {_AS_OF})))
                   + INTERVAL 15 MINUTE), false) THEN 1.0 ELSE 0.0 END AS value,
  CASE WHEN coalesce(bool_or(modified_at <= timezone('UTC', date_trunc('hour', timezone('UTC', {_AS_OF})))
                   + INTERVAL 15 MINUTE), false) THEN 'healthy' ELSE 'degraded' END AS severity
FROM f
"""

CONTRACT_COMPLIANCE_SQL = f"""
WITH w AS (
  SELECT CAST(count(*) FILTER (WHERE dataset = 'raw') AS BIGINT) AS raw_weight,
    CAST(count(*) FILTER (WHERE dataset = 'quarantine') AS BIGINT) AS quarantine_weight
  FROM object_listing WHERE modified_at >= {_AS_OF} - INTERVAL 60 MINUTE AND modified_at <= {_AS_OF})
SELECT raw_weight, quarantine_weight,
  1.0 - quarantine_weight / greatest(raw_weight + quarantine_weight, 1) AS compliance,
  CASE WHEN 1.0 - quarantine_weight / greatest(raw_weight + quarantine_weight, 1) >= 0.99 THEN 'healthy'
       ELSE 'critical' END AS severity
FROM w
"""

BATCH_LATENCY_SQL = f"""
WITH m AS (
  SELECT max(modified_at) FILTER (WHERE dataset = 'raw') AS r, max(modified_at) FILTER (WHERE dataset = 'enriched') AS e
  FROM object_listing WHERE modified_at >= {_AS_OF} - INTERVAL 180 MINUTE AND modified_at <= {_AS_OF})
SELECT (epoch_us(e) - epoch_us(r)) / 1e6 AS latency_seconds, (epoch_us(e) - epoch_us(r)) < 0 AS backlog,
  CASE WHEN e IS NULL OR r IS NULL THEN 'degraded' WHEN (epoch_us(e) - epoch_us(r)) / 1e6 <= 180 THEN 'healthy'
       ELSE 'critical' END AS severity
FROM m
"""

QUALITY_REPORT_PRESENCE_SQL = f"""
SELECT count(*) AS reports, CAST(count(*) AS DOUBLE) AS value,
  CASE WHEN count(*) > 0 THEN 'healthy' ELSE 'degraded' END AS severity
FROM object_listing
WHERE dataset = 'quality' AND modified_at >= {_AS_OF} - INTERVAL 60 MINUTE AND modified_at <= {_AS_OF}
"""

COST_SENTINEL_SQL = f"""
WITH f AS (
  SELECT * FROM object_listing
  WHERE dataset = 'raw' AND modified_at <= {_AS_OF}
    AND starts_with(CASE WHEN starts_with(key, 'raw/') THEN key[5:] ELSE key END, {_HOUR_PREFIX.format(t=_AS_OF)}))
SELECT count(*) AS files, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
  coalesce(sum(size), 0) / 1048576.0 AS megabytes,
  CASE WHEN coalesce(sum(size), 0) > 524288000 THEN 'critical' ELSE 'healthy' END AS severity
FROM f
"""

LATEST_MODEL_VERSIONS_SQL = """
WITH v AS (
  SELECT DISTINCT try_cast(substr(regexp_extract(key, '^models/([^/]*)', 1), 2) AS INT) AS version
  FROM object_listing
  WHERE dataset = 'models' AND regexp_full_match(regexp_extract(key, '^models/([^/]*)', 1), 'v[0-9]+'))
SELECT CAST(row_number() OVER (ORDER BY version DESC) AS INT) AS rank, version
FROM v WHERE version IS NOT NULL ORDER BY version DESC LIMIT 2
"""

MODEL_DECAY_SQL = """
WITH v AS (""" + LATEST_MODEL_VERSIONS_SQL + """),
pair AS (SELECT max(version) FILTER (WHERE rank = 2) AS previous_version,
                max(version) FILTER (WHERE rank = 1) AS latest_version FROM v),
b AS (SELECT model_version, CAST(least(floor(10 * least(greatest(anomaly_score, 0.0), 1.0)), 9) AS INT) AS bin
      FROM scored_events WHERE anomaly_score IS NOT NULL),
n AS (SELECT model_version, count(*) AS total FROM b GROUP BY ALL),
h AS (SELECT p.model_version, g.bin,
        CASE WHEN coalesce(n.total, 0) > 0 THEN count(b.bin) / n.total ELSE 0.0 END AS share
      FROM (SELECT previous_version AS model_version FROM pair UNION SELECT latest_version FROM pair) p
      CROSS JOIN range(10) g(bin)
      LEFT JOIN b ON b.model_version = p.model_version AND b.bin = g.bin
      LEFT JOIN n ON n.model_version = p.model_version
      GROUP BY p.model_version, g.bin, n.total),
d AS (
  SELECT sum(CASE WHEN a.share > 0 THEN a.share * ln(a.share / ((a.share + c.share) / 2)) ELSE 0 END
           + CASE WHEN c.share > 0 THEN c.share * ln(c.share / ((a.share + c.share) / 2)) ELSE 0 END) AS t,
    sum(a.share) AS sa, sum(c.share) AS sc
  FROM pair JOIN h a ON a.model_version = pair.previous_version JOIN h c ON c.model_version = pair.latest_version
   AND a.bin = c.bin)
SELECT previous_version, latest_version,
  CASE WHEN previous_version IS NOT NULL AND latest_version IS NOT NULL AND sa > 0 AND sc > 0
       THEN sqrt(greatest(t / 2, 0)) END AS js_distance,
  CASE WHEN previous_version IS NULL OR latest_version IS NULL OR coalesce(sa, 0) = 0 OR coalesce(sc, 0) = 0
       THEN 'degraded' WHEN sqrt(greatest(t / 2, 0)) > 0.15 THEN 'critical' ELSE 'healthy' END AS severity
FROM pair, d
"""

SCHEMA_DRIFT_SQL = f"""
WITH files AS (SELECT key FROM object_listing
               WHERE dataset = 'raw' AND ends_with(key, '.parquet') AND modified_at <= {_AS_OF}),
cols AS (SELECT DISTINCT c.key, c.column_name, c.type_name FROM file_columns c SEMI JOIN files f ON c.key = f.key),
base(column_name, type_name) AS (VALUES ('timestamp', 'string'), ('method', 'string'), ('endpoint', 'string'),
  ('status_code', 'int32'), ('response_time_ms', 'double'), ('user_id', 'string'), ('ip', 'string'),
  ('session_id', 'string'), ('user_agent', 'string'), ('country', 'string'), ('is_vpn', 'bool'),
  ('pipeline_version', 'string'), ('processed_at', 'string'), ('lane', 'string'), ('is_bot', 'int32')),
k AS (SELECT DISTINCT key FROM cols),
added AS (SELECT c.key, list_sort(list(c.column_name)) AS l FROM cols c ANTI JOIN base b ON c.column_name = b.column_name
          GROUP BY c.key),
missing AS (SELECT k.key, list_sort(list(b.column_name)) AS l FROM k CROSS JOIN base b
            ANTI JOIN cols c ON c.key = k.key AND c.column_name = b.column_name GROUP BY k.key),
retyped AS (SELECT c.key, list_sort(list(DISTINCT c.column_name)) AS l FROM cols c JOIN base b
            ON c.column_name = b.column_name AND c.type_name <> b.type_name GROUP BY c.key)
SELECT k.key, coalesce(added.l, []) AS added, coalesce(missing.l, []) AS missing, coalesce(retyped.l, []) AS retyped,
  len(coalesce(added.l, [])) > 0 OR len(coalesce(missing.l, [])) > 0 AS drifted
FROM k LEFT JOIN added USING (key) LEFT JOIN missing USING (key) LEFT JOIN retyped USING (key)
"""

HEALTH_BACKFILL_HOURLY_SQL = r"""
WITH span AS (SELECT date_trunc('hour', timezone('UTC', min(modified_at))) AS lo,
                     date_trunc('hour', timezone('UTC', max(modified_at))) AS hi FROM object_listing),
hours AS (SELECT unnest(range(lo, hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h FROM span),
parsed AS (
  SELECT *, timezone('UTC', modified_at) AS m,
    CASE WHEN regexp_matches(CASE WHEN starts_with(key, dataset || '/') THEN key[length(dataset) + 2:] ELSE key END,
                             '^year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/hour=[0-9]{2}/')
         THEN try_strptime(regexp_extract(CASE WHEN starts_with(key, dataset || '/') THEN key[length(dataset) + 2:]
                                                ELSE key END,
                           '^year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/', 0),
                           'year=%Y/month=%m/day=%d/hour=%H/') END AS ph
  FROM object_listing),
fresh AS (SELECT ph AS h, bool_or(m <= ph + INTERVAL 15 MINUTE) AS fresh FROM parsed
          WHERE dataset = 'enriched' AND ph IS NOT NULL AND m < ph + INTERVAL 1 HOUR GROUP BY ph),
bytes AS (SELECT ph AS h, sum(size) AS raw_bytes FROM parsed
          WHERE dataset = 'raw' AND ph IS NOT NULL AND m < ph + INTERVAL 1 HOUR GROUP BY ph),
win AS (SELECT h.h, count(*) FILTER (WHERE p.dataset = 'raw') AS r, count(*) FILTER (WHERE p.dataset = 'quarantine') AS q,
          count(*) FILTER (WHERE p.dataset = 'quality') AS reports
        FROM hours h JOIN parsed p ON p.m >= h.h - INTERVAL 1 MICROSECOND AND p.m < h.h + INTERVAL 1 HOUR
        GROUP BY h.h)
SELECT timezone('UTC', hours.h) AS hour_start, coalesce(fresh.fresh, false) AS fresh,
  1.0 - coalesce(win.q, 0) / greatest(coalesce(win.r, 0) + coalesce(win.q, 0), 1) AS compliance,
  CASE WHEN 1.0 - coalesce(win.q, 0) / greatest(coalesce(win.r, 0) + coalesce(win.q, 0), 1) >= 0.99 THEN 'healthy'
       ELSE 'critical' END AS compliance_severity,
  CAST(coalesce(win.reports, 0) AS BIGINT) AS reports, CAST(coalesce(bytes.raw_bytes, 0) AS BIGINT) AS raw_bytes
FROM hours LEFT JOIN fresh ON fresh.h = hours.h LEFT JOIN bytes ON bytes.h = hours.h LEFT JOIN win ON win.h = hours.h
"""

_OBS_AS_OF = "(SELECT max(ts) FROM slo_observations)"

SLO_ERROR_BUDGET_SQL = f"""
SELECT o.slo_name, t.target, count(*) AS observations, count(*) FILTER (WHERE o.success) / count(*) AS success_ratio,
  100 * greatest(0, count(*) FILTER (WHERE o.success) / count(*) - (100 - t.target) / 100) AS budget_remaining
FROM slo_observations o JOIN slo_targets t ON o.slo_name = t.slo_name
WHERE o.ts >= {_OBS_AS_OF} - INTERVAL 7 DAY AND o.ts <= {_OBS_AS_OF}
GROUP BY o.slo_name, t.target
"""

SLO_BURN_RATES_SQL = f"""
WITH r AS (SELECT o.* FROM slo_observations o JOIN slo_targets t ON o.slo_name = t.slo_name
           WHERE o.ts >= {_OBS_AS_OF} - INTERVAL 7 DAY AND o.ts <= {_OBS_AS_OF}),
b AS (SELECT slo_name,
  coalesce(count(*) FILTER (WHERE ts >= {_OBS_AS_OF} - INTERVAL 1 HOUR AND NOT success)
    / nullif(count(*) FILTER (WHERE ts >= {_OBS_AS_OF} - INTERVAL 1 HOUR), 0), 0.0) AS fast_burn,
  coalesce(count(*) FILTER (WHERE ts >= {_OBS_AS_OF} - INTERVAL 6 HOUR AND NOT success)
    / nullif(count(*) FILTER (WHERE ts >= {_OBS_AS_OF} - INTERVAL 6 HOUR), 0), 0.0) AS slow_burn
  FROM r GROUP BY slo_name)
SELECT slo_name, fast_burn, slow_burn,
  CASE WHEN fast_burn > 0.2 THEN 'critical' WHEN slow_burn > 0.05 THEN 'degraded' ELSE 'healthy' END AS severity
FROM b
"""

ANOMALY_PRECISION_SQL = """
WITH d AS (SELECT * FROM alert_reviews
           WHERE reviewed_at <= (SELECT max(reviewed_at) FROM alert_reviews) AND confirmed IS NOT NULL),
last AS (SELECT alert_id, max(reviewed_at) AS t FROM d GROUP BY alert_id),
verdict AS (SELECT d.alert_id, bool_and(d.confirmed) AS ok FROM d JOIN last ON d.alert_id = last.alert_id
            AND d.reviewed_at = last.t GROUP BY d.alert_id),
a AS (SELECT count(*) AS alerts, count(*) FILTER (WHERE ok) AS confirmed FROM verdict)
SELECT alerts, confirmed, CASE WHEN alerts > 0 THEN confirmed / alerts END AS precision,
  CASE WHEN alerts = 0 THEN 'degraded' WHEN confirmed / alerts >= 0.6 THEN 'healthy' ELSE 'critical' END AS severity
FROM a
"""

ALERT_THRESHOLDS_SQL = """
WITH a AS (SELECT alert_id, max(model_version) AS v, max(anomaly_score) AS s,
             max(reviewed_at) FILTER (WHERE confirmed IS NOT NULL) AS t FROM alert_reviews GROUP BY alert_id),
x AS (SELECT a.alert_id, a.v, a.s, bool_and(r.confirmed) AS ok FROM a JOIN alert_reviews r
        ON r.alert_id IS NOT DISTINCT FROM a.alert_id AND r.reviewed_at = a.t AND r.confirmed IS NOT NULL GROUP BY ALL),
c AS (SELECT t.v, t.s, count(*) AS alerts, count(*) FILTER (WHERE x.ok) AS confirmed
      FROM (SELECT DISTINCT v, s FROM x) t JOIN x ON x.v IS NOT DISTINCT FROM t.v AND x.s >= t.s GROUP BY ALL),
best AS (SELECT * FROM c WHERE confirmed / alerts >= 0.6 QUALIFY row_number() OVER (PARTITION BY v ORDER BY s) = 1),
versions AS (SELECT v, count(*) FILTER (WHERE ok) AS confirmed FROM x GROUP BY v)
SELECT versions.v AS model_version, best.s AS threshold, coalesce(best.alerts, 0) AS alerts, coalesce(best.confirmed, 0) AS confirmed,
  best.confirmed / best.alerts AS precision, versions.confirmed - coalesce(best.confirmed, 0) AS missed
FROM versions LEFT JOIN best ON versions.v IS NOT DISTINCT FROM best.v
"""

LATEST_REVIEW_PER_ALERT_SQL = """
WITH r AS (SELECT DISTINCT * FROM alert_reviews),
ranked AS (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY reviewed_at DESC, reviewer DESC,
             CASE WHEN confirmed THEN 2 WHEN NOT confirmed THEN 1 ELSE 0 END DESC) AS rn,
           count(*) OVER (PARTITION BY alert_id) AS reviews FROM r)
SELECT alert_id, alerted_at, reviewed_at, reviewer, model_version, anomaly_score, confirmed, reviews
FROM ranked WHERE rn = 1
"""

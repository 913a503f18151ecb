"""Batch jobs over the landed raw events: reading, features, heuristic scoring and traffic reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import enrich, features, scoring, traffic
from logtide.operators.quality import quality_expectations
from logtide.session import spread, work_dir
from logtide.sources import sinks
from logtide.sources.tables import read_raw_events as read_raw_table
from logtide.sources.tables import read_table, table_path


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, table_path(data_dir, "raw_events"))


def _raw_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_raw(spark, data_dir))


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table with its fixed schema and text partition values."""
    return _raw(spark, data_dir)


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events with parsed event time and filled defaults."""
    return features.normalize_events(_raw(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour, weekday, weekend and server-error flags of each normalized event."""
    return features.calendar_features(features.normalize_events(_raw(spark, data_dir)))


def sample_events(spark: SparkSession, data_dir: str, rate: float = 1.0) -> DataFrame:
    """A repeatable Bernoulli sample of raw events (rate 1.0 keeps every row)."""
    return features.sample_events(_raw(spark, data_dir), rate)


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per address per one-minute window."""
    return features.requests_per_minute(features.normalize_events(_raw(spark, data_dir)))


def error_rate_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server-error share per address per five-minute window."""
    cal = features.add_calendar_features(features.normalize_events(_raw(spark, data_dir)))
    return features.error_rate_5min(cal)


def avg_latency_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latency per address per fifteen-minute window."""
    return features.avg_latency_15min(features.normalize_events(_raw(spark, data_dir)))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring feature frame of all raw events."""
    return features.engineer_features(_raw(spark, data_dir))


def _heuristic(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_heuristic(features.engineer_features(_raw(spark, data_dir)))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its window features, heuristic anomaly score and alert flag."""
    return _heuristic(spark, data_dir)


def flag_anomalous_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose heuristic anomaly score is above 0.8."""
    return scoring.flag_anomalous_requests(_heuristic(spark, data_dir))


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country of each raw event from the address-range table."""
    return enrich.geo_enrich(_raw(spark, data_dir), read_table(spark, data_dir, "geo_ranges"))


def serialize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw event as a JSON document of its fourteen stored fields."""
    return enrich.serialize_events(_raw(spark, data_dir))


def country_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, VPN share, server errors and users per country per hour."""
    events = features.normalize_events(_raw(spark, data_dir))
    located = enrich.attach_country(events, read_table(spark, data_dir, "geo_ranges")).drop("__ipnum")
    return traffic.country_traffic_hourly(located)


def top_talkers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest addresses of each hour."""
    return traffic.top_talkers_hourly(features.normalize_events(_raw(spark, data_dir)))


def endpoint_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is slow, and when? Median and tail latency and server-error share of each endpoint per hour."""
    return traffic.endpoint_latency_hourly(features.normalize_events(_raw(spark, data_dir)))


def summarize_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long do visitors stay, what fails, and do they check out? One row per visit of a session."""
    return traffic.summarize_visits(features.normalize_events(_raw(spark, data_dir)))


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One access-log event per web request record."""
    return enrich.normalize_requests(read_table(spark, data_dir, "http_requests"))


def score_batch(raw: DataFrame, out_dir: str, batch_id: int = 0, sample_rate: float = 1.0, extra: tuple[str, ...] = ()) -> DataFrame:
    """Heuristic scoring of one batch of raw events with its three sinks.

    Writes the enriched rows partitioned by the hour the batch is first processed
    in and the batch id, the alerts keyed by replay-safe ids, and the batch's
    quality report. All writes replace what an earlier run of the same batch
    wrote, also in a later hour. ``extra`` names further columns to keep. Returns the scored rows.
    """
    processed = F.lit(sinks.processing_time(raw.sparkSession, out_dir, batch_id)).cast("timestamp")
    carried = ("session_id", "country", "is_vpn", *extra)
    feats = features.engineer_features(raw, sample_rate=sample_rate, extra=carried)
    scored = scoring.score_heuristic(feats).persist()
    try:
        sinks.write_hour_partitioned(scored.withColumn("processed_at", processed), f"{out_dir}/enriched",
                                     time_col="processed_at", batch_id=batch_id)
        as_scored = scored.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        alerts = scoring.select_alerts(as_scored.drop("is_alert"))
        sinks.upsert_new_keys(alerts, f"{out_dir}/alerts", key="alert_id")
        report = quality_expectations(as_scored)
        sinks.write_hour_partitioned(report.withColumn("__t", processed), f"{out_dir}/quality",
                                     time_col="__t", batch_id=batch_id, fmt="json")
        return scored
    finally:
        scored.unpersist()


def heuristic_scoring_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score all raw events heuristically and write enriched rows, alerts and a quality report.

    Returns the enriched table as written and read back.
    """
    out = out_dir or work_dir(spark, "heuristic_scoring_batch", uuid.uuid4().hex[:12])
    score_batch(_raw_spread(spark, data_dir), out, batch_id=0)
    enriched = spark.read.parquet(f"{out}/enriched")
    return enriched.select(*features.FEATURE_COLUMNS, "anomaly_score", "anomaly_mode", "is_alert")


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above.

# Raw events whose ISO timestamp is a real instant, with that instant as event_time (UTC).
NORMALIZED_EVENTS_SQL = r"""
WITH __parts AS (
  SELECT *, regexp_extract("timestamp",
      '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|([+-])(\d{2}):(\d{2}))?)?$',
      ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z', 'sg', 'oh', 'om']) AS __p
  FROM raw_events
), __valid AS (
  SELECT *,
    epoch_us(try_strptime(__p.y || '-' || __p.mo || '-' || __p.d, '%Y-%m-%d')) AS __day_us,
    coalesce(try_cast(nullif(__p.h, '') AS BIGINT), 0) AS __h,
    coalesce(try_cast(nullif(__p.mi, '') AS BIGINT), 0) AS __mi,
    coalesce(try_cast(nullif(__p.s, '') AS BIGINT), 0) AS __s,
    coalesce(try_cast(rpad(__p.f, 6, '0') AS BIGINT), 0) AS __f,
    coalesce(try_cast(nullif(__p.oh, '') AS BIGINT), 0) AS __oh,
    coalesce(try_cast(nullif(__p.om, '') AS BIGINT), 0) AS __om
  FROM __parts
  WHERE regexp_full_match("timestamp",
      '(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|([+-])(\d{2}):(\d{2}))?)?')
), normalized_events AS (
  SELECT "timestamp",
    timezone('UTC', make_timestamp(__day_us + ((__h * 60 + __mi) * 60 + __s) * 1000000 + __f
        - (CASE WHEN __p.sg = '-' THEN -1 ELSE 1 END) * (__oh * 60 + __om) * 60000000)) AS event_time,
    coalesce(method, 'UNKNOWN') AS http_method, coalesce(endpoint, '/unknown') AS endpoint,
    status_code, response_time_ms, user_id, ip, session_id, country, is_vpn,
    coalesce(CAST(is_bot AS DOUBLE), 0.0) AS is_bot
  FROM __valid
  WHERE __day_us IS NOT NULL AND try_cast(__p.y AS INT) >= 1 AND __h <= 23 AND __mi <= 59 AND __s <= 59
    AND __oh <= 23 AND __om <= 59
)
"""

NORMALIZE_EVENTS_SQL = NORMALIZED_EVENTS_SQL + "SELECT * FROM normalized_events"

CALENDAR_FEATURES_SQL = NORMALIZED_EVENTS_SQL + """
SELECT "timestamp", event_time, user_id, ip, status_code,
  CAST(hour(timezone('UTC', event_time)) AS INT) AS hour_of_day,
  CAST(dayofweek(timezone('UTC', event_time)) + 1 AS INT) AS day_of_week,
  CASE WHEN dayofweek(timezone('UTC', event_time)) IN (0, 6) THEN 1.0 ELSE 0.0 END AS is_weekend,
  CASE WHEN status_code >= 500 THEN 1.0 ELSE 0.0 END AS is_server_error
FROM normalized_events
"""


def _window_sql(minutes: int, value: str, name: str) -> str:
    width = minutes * 60000000
    return NORMALIZED_EVENTS_SQL + f"""
SELECT ip, timezone('UTC', make_timestamp(__ws)) AS window_start,
  timezone('UTC', make_timestamp(__ws + {width})) AS window_end, {value} AS {name}
FROM (SELECT *, CAST(floor(epoch_us(event_time) / {width}) AS BIGINT) * {width} AS __ws
      FROM normalized_events WHERE ip IS NOT NULL)
GROUP BY ip, __ws
"""


REQUESTS_PER_MINUTE_SQL = _window_sql(1, "count(*)", "requests")
ERROR_RATE_5MIN_SQL = _window_sql(5, "avg(CASE WHEN status_code >= 500 THEN 1.0 ELSE 0.0 END)", "error_rate")
AVG_LATENCY_15MIN_SQL = _window_sql(15, "avg(response_time_ms)", "avg_latency")

# Engineered features: each event joined to its three per-address window aggregates.
ENGINEERED_FEATURES_SQL = NORMALIZED_EVENTS_SQL + """
, __keyed AS (
  SELECT *, CAST(floor(epoch_us(event_time) / 60000000) AS BIGINT) AS __m1,
    CAST(floor(epoch_us(event_time) / 300000000) AS BIGINT) AS __m5,
    CAST(floor(epoch_us(event_time) / 900000000) AS BIGINT) AS __m15
  FROM normalized_events
), __w1 AS (SELECT ip, __m1, count(*) AS n FROM __keyed WHERE ip IS NOT NULL GROUP BY ALL),
__w5 AS (SELECT ip, __m5, avg(CASE WHEN status_code >= 500 THEN 1.0 ELSE 0.0 END) AS e
         FROM __keyed WHERE ip IS NOT NULL GROUP BY ALL),
__w15 AS (SELECT ip, __m15, avg(response_time_ms) AS l FROM __keyed WHERE ip IS NOT NULL GROUP BY ALL),
engineered_features AS (
  SELECT k."timestamp", k.event_time, k.http_method, k.endpoint, k.status_code, k.response_time_ms, k.user_id,
    k.ip, k.is_bot,
    CAST(hour(timezone('UTC', k.event_time)) AS INT) AS hour_of_day,
    CAST(dayofweek(timezone('UTC', k.event_time)) + 1 AS INT) AS day_of_week,
    CASE WHEN dayofweek(timezone('UTC', k.event_time)) IN (0, 6) THEN 1.0 ELSE 0.0 END AS is_weekend,
    CASE WHEN k.status_code >= 500 THEN 1.0 ELSE 0.0 END AS is_server_error,
    CAST(coalesce(w1.n, 0) AS BIGINT) AS req_per_minute_per_ip,
    coalesce(w5.e, 0.0) AS error_rate_5min,
    coalesce(w15.l, 0.0) AS avg_latency_15min
  FROM __keyed k
  LEFT JOIN __w1 w1 ON k.ip = w1.ip AND k.__m1 = w1.__m1
  LEFT JOIN __w5 w5 ON k.ip = w5.ip AND k.__m5 = w5.__m5
  LEFT JOIN __w15 w15 ON k.ip = w15.ip AND k.__m15 = w15.__m15
)
"""

ENGINEER_FEATURES_SQL = ENGINEERED_FEATURES_SQL + "SELECT * FROM engineered_features"

SCORED_REQUESTS_SQL = ENGINEERED_FEATURES_SQL + """
SELECT *, 'heuristic_proxy' AS anomaly_mode, anomaly_score > 0.8 AS is_alert
FROM (SELECT *, least(1.0, (req_per_minute_per_ip / 50.0 + 1.5 * error_rate_5min + avg_latency_15min / 3000.0)
                      / 3.5) AS anomaly_score FROM engineered_features)
"""

ANOMALOUS_REQUESTS_SQL = ENGINEERED_FEATURES_SQL + """
SELECT "timestamp", event_time, user_id, ip, endpoint, status_code, response_time_ms, req_per_minute_per_ip,
  error_rate_5min, avg_latency_15min, __score AS anomaly_score
FROM (SELECT *, least(1.0, (req_per_minute_per_ip / 50.0 + 1.5 * error_rate_5min + avg_latency_15min / 3000.0)
                      / 3.5) AS __score FROM engineered_features)
WHERE __score > 0.8
"""

RAW_EVENTS_SQL = "SELECT * FROM raw_events"

GEO_ENRICHED_SQL = r"""
SELECT r."timestamp", r.user_id, r.ip, r.__n AS ip_number, g.country
FROM (SELECT *, CASE WHEN regexp_full_match(ip,
        '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')
      THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
           + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS __n
      FROM raw_events) r
LEFT JOIN geo_ranges g ON r.__n BETWEEN g.ip_start AND g.ip_end
"""

COUNTRY_TRAFFIC_HOURLY_SQL = NORMALIZED_EVENTS_SQL + r"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', e.event_time))) AS hour_start, g.country,
  count(*) AS requests, count(*) FILTER (WHERE e.is_vpn) AS vpn_requests,
  count(*) FILTER (WHERE e.status_code >= 500) AS server_errors, count(DISTINCT e.user_id) AS users
FROM (SELECT *, CASE WHEN regexp_full_match(ip,
        '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')
      THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
           + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS __n
      FROM normalized_events) e
LEFT JOIN geo_ranges g ON e.__n BETWEEN g.ip_start AND g.ip_end
GROUP BY ALL
"""

TOP_TALKERS_HOURLY_SQL = NORMALIZED_EVENTS_SQL + """
, __per_ip AS (
  SELECT date_trunc('hour', timezone('UTC', event_time)) AS __h, ip, count(*) AS requests
  FROM normalized_events WHERE ip IS NOT NULL GROUP BY ALL
)
SELECT timezone('UTC', __h) AS hour_start, CAST(rank AS INT) AS rank, ip, requests, share FROM (
  SELECT __h, ip, requests, row_number() OVER (PARTITION BY __h ORDER BY requests DESC, ip ASC) AS rank,
    requests / sum(requests) OVER (PARTITION BY __h) AS share
  FROM __per_ip)
WHERE rank <= 10
"""

NORMALIZED_REQUESTS_SQL = """
WITH h AS (
  SELECT *,
    list_filter(map_entries(headers), lambda e: lower(e.key) = 'x-forwarded-for')[1].value AS __xff,
    list_filter(map_entries(headers), lambda e: lower(e.key) = 'x-session-id')[1].value AS __sid,
    list_filter(map_entries(headers), lambda e: lower(e.key) = 'x-user-id')[1].value AS __uid,
    list_filter(map_entries(headers), lambda e: lower(e.key) = 'user-agent')[1].value AS __ua,
    CASE WHEN cookies IS NULL THEN NULL ELSE cookies['session_id'] END AS __cookie
  FROM http_requests
)
SELECT request_id,
  strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS "timestamp",
  method, path AS endpoint, CAST(coalesce(status, 500) AS INT) AS status_code,
  round_even(elapsed_ms, 2) AS response_time_ms,
  coalesce(__uid, 'usr_guest001') AS user_id,
  CASE WHEN __xff IS NOT NULL AND __xff <> '' THEN trim(split_part(__xff, ',', 1), E' \\t\\n\\r\\f\\x0B')
       ELSE coalesce(peer, 'unknown') END AS ip,
  CASE WHEN __cookie IS NOT NULL AND __cookie <> '' THEN __cookie
       WHEN __sid IS NOT NULL AND __sid <> '' THEN __sid ELSE 'anonymous-session' END AS session_id,
  coalesce(__ua, 'unknown') AS user_agent
FROM h
"""

# Visits: a session's requests, cut where more than 30 minutes pass without one.
VISITS_SQL = """
WITH e AS (""" + NORMALIZE_EVENTS_SQL + """),
marked AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time) > INTERVAL 30 MINUTE AS later
  FROM e WHERE session_id IS NOT NULL),
numbered AS (
  SELECT *, sum(coalesce(later, false)::INT) OVER (PARTITION BY session_id ORDER BY event_time) AS visit FROM marked)
SELECT session_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS requests,
  count(DISTINCT user_id) AS users, count(*) FILTER (status_code >= 500) AS server_errors,
  count(*) FILTER (endpoint = '/checkout' AND status_code < 400) AS checkouts
FROM numbered GROUP BY session_id, visit
"""

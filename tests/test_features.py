"""Feature building and heuristic scoring: golden rows and window boundaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtide.operators import features
from logtide.sources.tables import RAW_TABLE_SCHEMA

# The events built below are made up for these tests.


def raw_rows(spark, rows):
    """Raw events from (timestamp, status, latency, ip) tuples; other columns fixed."""
    full = []
    for ts, status, latency, ip in rows:
        full.append((ts, "GET", "/api/data", status, latency, "usr_aaaaaaaa", ip, "s1", "pytest", "US", False, "1.0",
                     ts, "normal", 0, None, "2026", "03", "16", "14"))
    return spark.createDataFrame(full, RAW_TABLE_SCHEMA)


def test_minute_boundary_and_null_address(spark):
    raw = raw_rows(spark, [("2026-03-16T14:00:59.999Z", 200, 10.0, "1.1.1.1"),
                           ("2026-03-16T14:01:00Z", 200, 20.0, "1.1.1.1"),
                           ("2026-03-16T14:01:10Z", 200, None, None),
                           ("not a time", 200, 20.0, "1.1.1.1")])
    rows = {r.timestamp: r for r in features.engineer_features(raw).collect()}
    assert set(rows) == {"2026-03-16T14:00:59.999Z", "2026-03-16T14:01:00Z", "2026-03-16T14:01:10Z"}
    assert rows["2026-03-16T14:00:59.999Z"].req_per_minute_per_ip == 1
    assert rows["2026-03-16T14:01:00Z"].req_per_minute_per_ip == 1
    assert rows["2026-03-16T14:01:00Z"].avg_latency_15min == 15.0
    none = rows["2026-03-16T14:01:10Z"]
    assert (none.req_per_minute_per_ip, none.error_rate_5min, none.avg_latency_15min) == (0, 0.0, 0.0)


def test_offsets_and_weekend(spark):
    raw = raw_rows(spark, [("2026-03-15T01:30:00+02:00", 200, 1.0, "a"),  # Saturday 23:30 UTC
                           ("2026-03-15 12:00", 503, 1.0, "b")])  # Sunday, no offset means UTC
    rows = {r.ip: r for r in features.calendar_features(features.normalize_events(raw)).collect()}
    assert rows["a"].event_time == dt.datetime(2026, 3, 14, 23, 30)
    assert (rows["a"].day_of_week, rows["a"].is_weekend, rows["a"].hour_of_day) == (7, 1.0, 23)
    assert (rows["b"].day_of_week, rows["b"].is_weekend, rows["b"].is_server_error) == (1, 1.0, 1.0)


def test_sample_is_repeatable_and_nested(spark):
    raw = spark.range(20000).select(F.col("id").cast("string").alias("timestamp"))
    small = features.sample_events(raw, 0.1)
    large = features.sample_events(raw, 0.3)
    a = {r[0] for r in small.collect()}
    assert a == {r[0] for r in features.sample_events(raw, 0.1).collect()}
    assert a <= {r[0] for r in large.collect()}
    n, k = 20000, len(a)
    assert abs(k - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1
    assert features.sample_events(raw, 0.0).count() == 0
    assert features.sample_events(raw, 1.5).count() == n


def test_sample_bound_on_raw_events(spark):
    from conftest import data_dir

    from logtide.plans import events
    d = data_dir("sf0.1")
    n = events.read_raw_events(spark, d).count()
    for rate in (0.1, 0.5):
        k = events.sample_events(spark, d, rate).count()
        assert abs(k - rate * n) <= 4 * (n * rate * (1 - rate)) ** 0.5 + 1


def test_window_starts_are_exact_in_far_years(spark):
    from logtide.operators.features import window_start
    row = spark.sql("select timestamp'2290-01-01 00:07:59.999999' as t").select(window_start(F.col("t"), 5).cast("string")).first()
    assert row[0] == "2290-01-01 00:05:00"


def test_endpoint_latency_quantiles_lie_at_their_rank(spark):
    from logtide.operators.traffic import endpoint_latency_hourly
    hour = "2026-03-16T14:00:00+00:00"
    latencies = [float(i % 701) for i in range(3000)] + [None, float("nan")]
    raw = raw_rows(spark, [(hour, 500 if i % 4 == 0 else 200, ms, "127.0.0.1") for i, ms in enumerate(latencies)])
    untimed = raw_rows(spark, [("2026-03-16T15:00:00+00:00", None, None, "127.0.0.1")])
    full, empty = endpoint_latency_hourly(features.normalize_events(raw.union(untimed))).orderBy("hour_start").collect()
    assert (full.requests, full.timed_requests, full.error_share) == (3002, 3000, 751 / 3002)
    for share, value in ((0.5, full.p50), (0.95, full.p95), (0.99, full.p99)):
        below = sum(x < value for x in latencies[:3000]) / 3000
        upto = sum(x <= value for x in latencies[:3000]) / 3000
        assert value in latencies and below <= share + 0.01 and upto >= share - 0.01
    assert (empty.requests, empty.timed_requests, empty.error_share, empty.p50, empty.p99) == (1, 0, 0.0, None, None)

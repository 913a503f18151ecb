"""Health checks, histograms, drift and SLO arithmetic on hand-built inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtide.operators import drift, monitors, reviews, slo

# The listings, scores, observations and reviews built below are made up for these tests.

UTC = dt.timezone.utc


def listing(spark, rows):
    return spark.createDataFrame(rows, "key string, dataset string, modified_at timestamp, size long, records long")


def t(h, m=0, s=0):
    return dt.datetime(2026, 3, 16, h, m, s, tzinfo=UTC)


def test_partition_freshness_boundary(spark):
    at = t(14, 30)
    for landed, fresh in [(t(14, 15), True), (t(14, 15, 1), False)]:
        files = listing(spark, [("enriched/year=2026/month=03/day=16/hour=14/part-0.parquet", "enriched", landed, 1, 1),
                                ("enriched/year=2026/month=03/day=16/hour=13/part-0.parquet", "enriched", t(13, 1), 1, 1)])
        row = monitors.partition_freshness(files, at).first()
        assert (row.files, row.fresh, row.severity) == (1, fresh, "healthy" if fresh else "degraded")


def test_cost_sentinel_exact_limit_is_healthy(spark):
    files = listing(spark, [("raw/year=2026/month=03/day=16/hour=14/a", "raw", t(14, 1), 300 * 1048576, 1),
                            ("raw/year=2026/month=03/day=16/hour=14/b", "raw", t(14, 2), 200 * 1048576, 1)])
    row = monitors.cost_sentinel(files, t(14, 30)).first()
    assert (row.bytes, row.megabytes, row.severity) == (524288000, 500.0, "healthy")


def test_compliance_weights(spark):
    empty = listing(spark, [("x", "models", t(1), 1, 1)])
    assert monitors.contract_compliance(empty, t(14)).first().compliance == 1.0
    rows = [(f"raw/{i}", "raw", t(14, 10), 1, None) for i in range(100)] + [("quarantine/q", "quarantine", t(14, 20), 1, 5)]
    row = monitors.contract_compliance(listing(spark, rows), t(14, 30)).first()
    assert row.compliance == pytest.approx(100 / 101) and row.severity == "healthy"
    by_records = monitors.contract_compliance(listing(spark, rows), t(14, 30), weighting="records").first()
    assert (by_records.raw_weight, by_records.quarantine_weight) == (100, 5)


def test_latest_versions_skip_junk(spark):
    files = listing(spark, [(k, "models", t(1), 1, 1) for k in
                            ["models/v2/a", "models/v10/a", "models/vx/a", "models/tmp/a", "models/V3/a",
                             "models/v2b/a", "models/v07/b"]])
    assert [tuple(r) for r in monitors.latest_model_versions(files).collect()] == [(1, 10), (2, 7)]


def test_batch_latency_backlog_and_degraded(spark):
    files = listing(spark, [("raw/a", "raw", t(14, 10), 1, 1), ("enriched/b", "enriched", t(14, 5), 1, 1)])
    row = monitors.batch_latency(files, t(14, 30)).first()
    assert (row.latency_seconds, row.backlog, row.severity) == (-300.0, True, "healthy")
    only_raw = listing(spark, [("raw/a", "raw", t(14, 10), 1, 1)])
    row = monitors.batch_latency(only_raw, t(14, 30)).first()
    assert row.latency_seconds is None and row.severity == "degraded"


def scores(spark, rows):
    return spark.createDataFrame(rows, "model_version int, anomaly_score double")


def test_histogram_bins(spark):
    hist = drift.score_histogram(scores(spark, [(1, -0.2), (1, 0.1), (1, 1.0), (1, 1.7), (1, None), (2, None)]))
    got = {(r.model_version, r.bin): (r.rows, r.share) for r in hist.collect()}
    assert len(got) == 20
    assert got[(1, 0)] == (1, 0.25) and got[(1, 1)] == (1, 0.25) and got[(1, 9)] == (2, 0.5)
    assert all(v == (0, 0.0) for (m, _), v in got.items() if m == 2)


@pytest.mark.parametrize("p,q,expected", [
    ([0.5, 0.5], [0.6, 0.4], 0.071129), ([0.5, 0.5], [0.75, 0.25], 0.183908), ([1.0, 0.0], [0.0, 1.0], 0.832555),
])
def test_js_distance(spark, p, q, expected):
    df = spark.createDataFrame([(p, q)], "p array<double>, q array<double>")
    d1 = df.select(drift.js_distance(F.col("p"), F.col("q"))).first()[0]
    d2 = df.select(drift.js_distance(F.col("q"), F.col("p"))).first()[0]
    assert d1 == pytest.approx(expected, abs=1e-6) and d2 == pytest.approx(d1)


def test_model_decay_needs_two_versions(spark):
    versions = spark.createDataFrame([(1, 3)], "rank int, version int")
    row = drift.model_decay(versions, scores(spark, [(3, 0.5)])).first()
    assert (row.latest_version, row.previous_version, row.js_distance, row.severity) == (3, None, None, "degraded")
    versions = spark.createDataFrame([(1, 3), (2, 2)], "rank int, version int")
    row = drift.model_decay(versions, scores(spark, [(3, 0.05), (2, 0.95)])).first()
    assert row.js_distance == pytest.approx(0.832555, abs=1e-6) and row.severity == "critical"


def test_slo_budget_and_burn(spark):
    at = t(14)
    obs = [("contract_compliance", at - dt.timedelta(minutes=5 * i), i != 3) for i in range(10)]
    obs += [("legacy_uptime", at, False), ("pipeline_freshness", at - dt.timedelta(days=8), False)]
    observations = spark.createDataFrame(obs, "slo_name string, ts timestamp, success boolean")
    targets = spark.createDataFrame([("contract_compliance", 99.0), ("pipeline_freshness", 99.5)],
                                    "slo_name string, target double")
    budget = slo.slo_error_budget(observations, targets, at).collect()
    assert len(budget) == 1 and budget[0].budget_remaining == pytest.approx(89.0)
    burn = slo.slo_burn_rates(observations, targets, at).first()
    assert (burn.fast_burn, burn.slow_burn, burn.severity) == (pytest.approx(0.1), pytest.approx(0.1), "degraded")


def test_retain_last_observations_keeps_exact_counts(spark):
    rows = [("a", t(0) + dt.timedelta(minutes=i), True) for i in range(30)] + [("b", t(1), False)] * 3
    df = spark.createDataFrame(rows, "slo_name string, ts timestamp, success boolean")
    kept = slo.retain_last_observations(df, n=10)
    counts = {r.slo_name: r["count"] for r in kept.groupBy("slo_name").count().collect()}
    assert counts == {"a": 10, "b": 3}
    assert kept.where("slo_name = 'a'").agg(F.min("ts")).first()[0] == (t(0) + dt.timedelta(minutes=20)).replace(tzinfo=None)


def test_review_verdicts(spark):
    r = [("a1", t(1), t(2), "x", 1, 0.9, True), ("a1", t(1), t(3), "x", 1, 0.9, False),
         ("a1", t(1), t(3), "x", 1, 0.9, False),
         ("a2", t(1), t(2), "x", 1, 0.9, True), ("a2", t(1), t(2), "y", 1, 0.9, False),
         ("a3", t(1), t(2), "x", 1, 0.9, None)]
    df = spark.createDataFrame(r, "alert_id string, alerted_at timestamp, reviewed_at timestamp, reviewer string, "
                                  "model_version int, anomaly_score double, confirmed boolean")
    latest = {x.alert_id: (x.reviewer, x.confirmed, x.reviews) for x in reviews.latest_review_per_alert(df).collect()}
    assert latest == {"a1": ("x", False, 2), "a2": ("y", False, 2), "a3": ("x", None, 1)}
    row = reviews.anomaly_precision(df, t(5)).first()
    assert (row.alerts, row.confirmed, row.precision, row.severity) == (2, 0, 0.0, "critical")
    row = reviews.anomaly_precision(df, t(2, 30)).first()
    assert (row.alerts, row.confirmed) == (2, 1)


def test_default_time_is_utc_in_any_driver_time_zone(spark, monkeypatch):
    import time

    from conftest import data_dir

    from logtide.plans import monitoring

    def checks():
        frames = [check(spark, data_dir("sf0.001")) for check in (monitoring.partition_freshness, monitoring.batch_latency)]
        return [frame.selectExpr("to_json(struct(*))").collect() for frame in frames]

    expected = checks()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert checks() == expected
    finally:
        monkeypatch.undo()
        time.tzset()


def test_health_report_stacks_every_check(spark, out_dir):
    from conftest import data_dir

    from logtide.plans import monitoring
    rows = monitoring.health_report(spark, data_dir("sf0.001"), out_dir=out_dir).collect()
    assert sorted(r.check for r in rows) == sorted([
        "ingestion_health", "partition_freshness", "schema_drift", "contract_compliance", "batch_latency",
        "quality_report_presence", "cost_sentinel", "model_decay", "anomaly_precision"])
    recorded = {r.slo_name: r.success for r in spark.read.parquet(f"{out_dir}/slo_observations").collect()}
    by_name = {r.check: r.severity for r in rows}
    assert recorded["contract_compliance"] == (by_name["contract_compliance"] == "healthy")
    assert {"pipeline_freshness", "contract_compliance"} <= set(recorded)
    for slo, check in (("spark_batch_latency", "batch_latency"), ("ml_anomaly_precision", "anomaly_precision")):
        assert (slo in recorded) == (by_name[check] != "degraded")
    assert {r.severity for r in rows} <= {"healthy", "degraded", "critical"}
    assert all(r.message.startswith("{") for r in rows)


def test_quantile_threshold_is_a_score_near_the_95th_percentile(spark):
    from conftest import data_dir

    from logtide.plans import scored
    from logtide.sources.tables import read_table
    d = data_dir("sf0.01")
    thresholds = {r.model_version: (r.n, r.threshold) for r in scored.score_quantile_threshold(spark, d).collect()}
    rows = read_table(spark, d, "scored_events").where("anomaly_score is not null")
    for version, (n, threshold) in thresholds.items():
        mine = rows.where(F.col("model_version") == version)
        assert mine.count() == n
        if n == 0:
            assert threshold is None
            continue
        share = mine.where(F.col("anomaly_score") <= threshold).count() / n
        # shares move in steps of 1/n, so a version with few scores can only come within one step
        assert abs(share - 0.95) <= 0.01 + 1.0 / n
        assert mine.where(F.col("anomaly_score") == threshold).count() > 0


def test_alert_thresholds(spark):
    at = t(9)
    rows = [("a", 1, 0.95, True), ("b", 1, 0.9, True), ("c", 1, 0.9, False), ("d", 1, 0.85, False),  # as low as 0.9
            ("e", 2, 0.9, False), ("f", 2, 0.8, True),  # never
            ("g", 3, 0.99, False), ("h", 3, 0.5, True), ("i", 3, 0.5, True), ("j", 3, 0.1, False), ("k", 3, None, True),  # only with lower scores
            ("l", 4, 0.9, None)]  # undecided
    made = spark.createDataFrame([(a, at, at, "r", v, s, ok) for a, v, s, ok in rows],
                                 "alert_id string, alerted_at timestamp, reviewed_at timestamp, reviewer string, model_version int, anomaly_score double, confirmed boolean")
    found = {r.model_version: tuple(r)[1:] for r in reviews.alert_thresholds(made).collect()}
    assert found == {1: (0.9, 3, 2, pytest.approx(2 / 3), 0), 2: (None, 0, 0, None, 1), 3: (0.5, 3, 2, pytest.approx(2 / 3), 1)}
    assert reviews.alert_thresholds(made, as_of=t(8)).isEmpty()

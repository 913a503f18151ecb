"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest
from conftest import data_dir
from oracle import compare

from logtide.plans import events, ingest, monitoring, scored

CASES = [
    (ingest.filter_program_lines, ingest.PROGRAM_LINES_SQL),
    (ingest.extract_payloads, ingest.PAYLOADS_SQL),
    (events.read_raw_events, events.RAW_EVENTS_SQL),
    (events.sample_events, events.RAW_EVENTS_SQL),
    (events.normalize_events, events.NORMALIZE_EVENTS_SQL),
    (events.calendar_features, events.CALENDAR_FEATURES_SQL),
    (events.requests_per_minute, events.REQUESTS_PER_MINUTE_SQL),
    (events.error_rate_5min, events.ERROR_RATE_5MIN_SQL),
    (events.avg_latency_15min, events.AVG_LATENCY_15MIN_SQL),
    (events.engineer_features, events.ENGINEER_FEATURES_SQL),
    (events.flag_anomalous_requests, events.ANOMALOUS_REQUESTS_SQL),
    (events.score_requests, events.SCORED_REQUESTS_SQL),
    (events.geo_enrich, events.GEO_ENRICHED_SQL),
    (events.country_traffic_hourly, events.COUNTRY_TRAFFIC_HOURLY_SQL),
    (events.top_talkers_hourly, events.TOP_TALKERS_HOURLY_SQL),
    (events.summarize_visits, events.VISITS_SQL),
    (events.normalize_requests, events.NORMALIZED_REQUESTS_SQL),
    (scored.score_histogram, scored.SCORE_HISTOGRAM_SQL),
    (scored.consecutive_version_drift, scored.CONSECUTIVE_VERSION_DRIFT_SQL),
    (scored.enriched_replay_duplicates, scored.ENRICHED_REPLAY_DUPLICATES_SQL),
    (scored.quality_expectations, scored.QUALITY_EXPECTATIONS_SQL),
    (scored.quality_summary, scored.QUALITY_SUMMARY_SQL),
    (monitoring.list_files, monitoring.RAW_FILES_LISTED_SQL),
    (monitoring.unseen_files, monitoring.UNSEEN_RAW_FILES_SQL),
    (monitoring.update_seen_files, monitoring.SEEN_RAW_KEYS_SQL),
    (monitoring.ingestion_health, monitoring.INGESTION_HEALTH_SQL),
    (monitoring.partition_freshness, monitoring.PARTITION_FRESHNESS_SQL),
    (monitoring.contract_compliance, monitoring.CONTRACT_COMPLIANCE_SQL),
    (monitoring.batch_latency, monitoring.BATCH_LATENCY_SQL),
    (monitoring.quality_report_presence, monitoring.QUALITY_REPORT_PRESENCE_SQL),
    (monitoring.cost_sentinel, monitoring.COST_SENTINEL_SQL),
    (monitoring.latest_model_versions, monitoring.LATEST_MODEL_VERSIONS_SQL),
    (monitoring.model_decay, monitoring.MODEL_DECAY_SQL),
    (monitoring.schema_drift, monitoring.SCHEMA_DRIFT_SQL),
    (monitoring.health_backfill_hourly, monitoring.HEALTH_BACKFILL_HOURLY_SQL),
    (monitoring.slo_error_budget, monitoring.SLO_ERROR_BUDGET_SQL),
    (monitoring.slo_burn_rates, monitoring.SLO_BURN_RATES_SQL),
    (monitoring.anomaly_precision, monitoring.ANOMALY_PRECISION_SQL),
    (monitoring.tune_alert_threshold, monitoring.ALERT_THRESHOLDS_SQL),
    (monitoring.latest_review_per_alert, monitoring.LATEST_REVIEW_PER_ALERT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, scale):
    d = data_dir(scale)
    ok, message = compare(job(spark, d), sql, d)
    assert ok, message

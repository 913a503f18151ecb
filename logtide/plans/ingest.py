"""Batch jobs over the collector's log lines: parsing, validation, routing and the ingest outputs.

Each job reads ``log_lines`` (and ``geo_ranges`` where it enriches) from
``data_dir`` and returns a DataFrame; the landing jobs also write their tables
under the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import contract as contract_ops
from logtide.operators import enrich, syslog
from logtide.operators.dedup import DEDUP_KEY, deduplicate, window_verdicts
from logtide.operators.traffic import lane_counts_hourly as lane_counts
from logtide.plans.flow import contract_verdicts, duplicate_letters, ingest_flow, quarantine_rows
from logtide.session import rebalance, work_dir
from logtide.sources import sinks
from logtide.sources.quarantine import read_quarantine
from logtide.sources.tables import read_table

PARSE_KEEP = ("line_id", "received_at")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance(read_table(spark, data_dir, "log_lines"))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = syslog.extract_payloads(syslog.filter_program_lines(_lines(spark, data_dir)))
    return syslog.parse_payload_fields(payloads, keep=PARSE_KEEP)


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_ops.with_contract_verdict(_parsed(spark, data_dir))


def filter_program_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Webapp syslog frames with their host and message text."""
    return syslog.filter_program_lines(_lines(spark, data_dir))


def extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON payload cut out of each webapp message."""
    return syslog.extract_payloads(syslog.filter_program_lines(_lines(spark, data_dir)))


def parse_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine producer fields of each payload as text, with a malformed flag."""
    return _parsed(spark, data_dir).drop("received_at")


def check_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which required keys each well-formed payload lacks."""
    return syslog.check_required_keys(_parsed(spark, data_dir))


def flag_private_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """VPN flag of each well-formed payload's address."""
    return enrich.flag_private_ips(_parsed(spark, data_dir))


def conform_storage_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload fields coerced to the storage types."""
    return enrich.conform_storage_schema(_parsed(spark, data_dir))


def route_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lanes of each typed payload that matches at least one."""
    return enrich.route_lanes(enrich.conform_storage_schema(_parsed(spark, data_dir)))


def lane_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane membership and stored-lane counts per arrival hour."""
    keep = ("line_id", "received_at")
    routed = enrich.route_lanes(enrich.conform_storage_schema(_parsed(spark, data_dir), keep=keep), keep=keep)
    return lane_counts(routed)


def validate_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract violations and rejection reason of every well-formed payload."""
    return _verdicts(spark, data_dir).select("line_id", "violations", "rejection_reason")


def contract_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads passing every contract rule, with their fields as text."""
    valid = _verdicts(spark, data_dir).where(F.col("rejection_reason") == "valid")
    return valid.select("line_id", *[c for c in syslog.PAYLOAD_FIELDS])


def contract_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per (field, reason) across all payloads."""
    return contract_ops.contract_violation_counts(_verdicts(spark, data_dir))


def contract_compliance_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of payloads passing the contract per arrival hour."""
    return contract_ops.contract_compliance_hourly(_verdicts(spark, data_dir))


def _complete_events(lines: DataFrame, *keep: str) -> DataFrame:
    """Arrival and deduplication key of every payload that passes the contract and carries all required keys."""
    verdicts = contract_verdicts(lines).where(F.col("rejection_reason") == "valid")
    complete = verdicts.where(F.size(syslog.missing_keys(F.col("present_keys"))) == 0)
    return complete.select("line_id", "received_at", *DEDUP_KEY, *keep)


def deduplicate_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Duplicate verdicts for contract-valid, key-complete payloads. Duplicates go to the dead letters."""
    out = out_dir or work_dir(spark, "deduplicate_events")
    deduplicate(_complete_events(_lines(spark, data_dir), "payload")).write.mode("overwrite").parquet(f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    sinks.write_dead_letters(duplicate_letters(verdicts), f"{out}/dead_letters")
    return verdicts.drop("payload")


def dedup_many_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate verdicts, with each row's window, for lines that relays deliver again for hours or days."""
    return window_verdicts(_complete_events(rebalance(read_table(spark, data_dir, "resent_lines"))))


def quarantine_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Contract rejects with reason and violations, written partitioned by arrival hour and read back."""
    out = out_dir or work_dir(spark, "quarantine_rejects")
    path = f"{out}/quarantine"
    # Writing by hour reads the rows twice, once for the borders: the lines are judged only the first time.
    rejects = quarantine_rows(contract_verdicts(_lines(spark, data_dir))).persist()
    sinks.write_hour_partitioned(rejects, path, fmt="json")
    rejects.unpersist()
    return read_quarantine(spark, path)


def dead_letters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Webapp lines neither landed nor quarantined, written partitioned by stage and read back."""
    out = out_dir or work_dir(spark, "dead_letters")
    flow = ingest_flow(_lines(spark, data_dir), read_table(spark, data_dir, "geo_ranges"))
    path = f"{out}/dead_letters"
    sinks.write_dead_letters(flow.dead_letters, path)
    return sinks.read_dead_letters(spark, path)


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter rows and distinct lines per (stage, reason)."""
    flow = ingest_flow(_lines(spark, data_dir), read_table(spark, data_dir, "geo_ranges"))
    return flow.dead_letters.groupBy("stage", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("line_id").alias("lines"))


def land_raw_partitioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed payload fields written twice to an arrival-hour partitioned table, then read back.

    The second write of the same input replaces the partitions of the first, so
    the table read back holds each input row once.
    """
    out = out_dir or work_dir(spark, "land_raw_partitioned")
    parsed = _parsed(spark, data_dir).where(~F.col("malformed"))
    events = parsed.select("line_id", "received_at", *syslog.PAYLOAD_FIELDS)
    path = f"{out}/raw"
    for _ in range(2):
        sinks.write_hour_partitioned(events, path, time_col="received_at", batch_id=0)
    table = sinks.read_hour_partitioned(spark, path)
    return table.select("line_id", *syslog.PAYLOAD_FIELDS, "year", "month", "day", "hour")


# Reference SQL (DuckDB, tables registered as views under their names) for the framing jobs above.

# RFC 5424 frames of the webapp program: host and the message after the nil SD field.
PROGRAM_LINES_SQL = r"""
SELECT line_id, received_at,
  regexp_extract(line, '(?s)^<[0-9]{1,3}>1 [^ ]+ ([^ ]+) webapp [^ ]+ [^ ]+ - (.*)$', 1) AS host,
  regexp_extract(line, '(?s)^<[0-9]{1,3}>1 [^ ]+ ([^ ]+) webapp [^ ]+ [^ ]+ - (.*)$', 2) AS msg
FROM log_lines
WHERE regexp_matches(line, '(?s)^<[0-9]{1,3}>1 [^ ]+ [^ ]+ webapp [^ ]+ [^ ]+ - ')
"""

# The payload: first '{' of the message through a final '}' (before at most one final newline).
PAYLOADS_SQL = """
WITH p AS (""" + PROGRAM_LINES_SQL + """),
b AS (SELECT line_id, received_at, CASE WHEN ends_with(msg, chr(10)) THEN msg[:-2] ELSE msg END AS body FROM p)
SELECT line_id, received_at, body[instr(body, '{'):] AS payload
FROM b WHERE ends_with(body, '}') AND instr(body, '{') > 0
"""

"""Health checks over a data-set file listing.

Every check is a query over one listing DataFrame (``key``, ``dataset``,
``modified_at``, ``size``, ``records``) at an explicit ``as_of`` time and
returns rows, with ``severity`` one of healthy, degraded or critical.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEALTHY, DEGRADED, CRITICAL = "healthy", "degraded", "critical"

MIN_NEW_RAW_FILES = 10
FRESHNESS_GRACE_MINUTES = 15
COMPLIANCE_TARGET = 0.99
LATENCY_LIMIT_SECONDS = 180.0
COST_LIMIT_BYTES = 500 * 1024 * 1024

# Column names and Parquet types of a landed raw file, in storage order.
RAW_BASELINE_SCHEMA: list[tuple[str, str]] = [
    ("timestamp", "string"), ("method", "string"), ("endpoint", "string"), ("status_code", "int32"),
    ("response_time_ms", "double"), ("user_id", "string"), ("ip", "string"), ("session_id", "string"),
    ("user_agent", "string"), ("country", "string"), ("is_vpn", "bool"), ("pipeline_version", "string"),
    ("processed_at", "string"), ("lane", "string"), ("is_bot", "int32"),
]

_HOUR_PREFIX = r"^year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/"


def ts_lit(value) -> Column:
    """A timestamp literal from a datetime, ISO text or an existing column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def relative_key(dataset: Column | str) -> Column:
    """The key without its leading '<dataset>/'."""
    ds = F.col(dataset) if isinstance(dataset, str) else dataset
    prefix = F.concat(ds, F.lit("/"))
    return F.when(F.startswith(F.col("key"), prefix), F.expr("substring(key, length(dataset) + 2)")) \
        .otherwise(F.col("key"))


def hour_prefix(ts: Column) -> Column:
    """'year=YYYY/month=MM/day=DD/hour=HH/' of a timestamp's UTC hour."""
    return F.concat(F.lit("year="), F.date_format(ts, "yyyy"), F.lit("/month="), F.date_format(ts, "MM"),
                    F.lit("/day="), F.date_format(ts, "dd"), F.lit("/hour="), F.date_format(ts, "HH"),
                    F.lit("/"))


def partition_hour(rel_key: Column) -> Column:
    """The hour a 'year=/month=/day=/hour=' key names, or null."""
    parts = [F.regexp_extract(rel_key, _HOUR_PREFIX, i).try_cast("int") for i in range(1, 5)]
    return F.when(rel_key.rlike(_HOUR_PREFIX),
                  F.try_make_timestamp(parts[0], parts[1], parts[2], parts[3], F.lit(0), F.lit(0), F.lit("UTC")))


def list_files(listing: DataFrame, dataset: str, as_of, prefix: str = "", suffix: str = "",
               minutes_back: int | None = None) -> DataFrame:
    """Files of ``dataset`` modified at or before ``as_of``, filtered by key prefix, suffix and age."""
    as_of_c = ts_lit(as_of)
    rel = relative_key("dataset")
    cond = (F.col("dataset") == dataset) & (F.col("modified_at") <= as_of_c)
    if prefix:
        cond = cond & F.startswith(rel, F.lit(prefix))
    if suffix:
        cond = cond & F.endswith(rel, F.lit(suffix))
    if minutes_back is not None:
        cond = cond & (F.col("modified_at") >= as_of_c - minutes(minutes_back))
    return listing.where(cond).select("key", "dataset", "modified_at", "size", "records")


def seen_keys_at(listing: DataFrame, dataset: str, previous_check) -> DataFrame:
    """Keys a monitor had seen at ``previous_check`` (none when it is None)."""
    if previous_check is None:
        return listing.where(F.lit(False)).select("key")
    return listing.where((F.col("dataset") == dataset)
                         & (F.col("modified_at") <= ts_lit(previous_check))).select("key")


def unseen_files(listing: DataFrame, dataset: str, as_of, seen: DataFrame) -> DataFrame:
    """Files of ``dataset`` at ``as_of`` whose key is not in ``seen`` (anti join)."""
    current = list_files(listing, dataset, as_of)
    return current.join(seen.select("key").distinct(), "key", "left_anti") \
        .select("key", "dataset", "modified_at", "size", "records")


def update_seen_files(seen: DataFrame, new_keys: DataFrame, cap: int = 5000) -> DataFrame:
    """Distinct union of old and new keys, keeping the ``cap`` greatest in byte order (a top-k)."""
    keys = seen.select("key").union(new_keys.select("key")).distinct()
    return keys.orderBy(F.col("key").desc()).limit(cap)


def _severity(ok: Column, bad: str = CRITICAL) -> Column:
    return F.when(ok, F.lit(HEALTHY)).otherwise(F.lit(bad))


def ingestion_health(listing: DataFrame, as_of, seen: DataFrame, minimum: int = MIN_NEW_RAW_FILES) -> DataFrame:
    """Unseen raw files in the last five minutes; healthy at ``minimum`` or more, else critical."""
    as_of_c = ts_lit(as_of)
    fresh = unseen_files(listing, "raw", as_of, seen).where(F.col("modified_at") >= as_of_c - minutes(5))
    return fresh.agg(F.count(F.lit(1)).alias("new_files")).select(
        "new_files", F.col("new_files").cast("double").alias("value"),
        _severity(F.col("new_files") >= minimum).alias("severity"))


def partition_freshness(listing: DataFrame, as_of, grace_minutes: int = FRESHNESS_GRACE_MINUTES) -> DataFrame:
    """Did the current hour's enriched partition get a file within ``grace_minutes`` of the hour?"""
    as_of_c = ts_lit(as_of)
    start = F.date_trunc("hour", as_of_c)
    files = listing.where((F.col("dataset") == "enriched") & (F.col("modified_at") <= as_of_c)
                          & F.startswith(relative_key("dataset"), hour_prefix(start)))
    agg = files.agg(F.count(F.lit(1)).alias("files"),
                    F.coalesce(F.bool_or(F.col("modified_at") <= start + minutes(grace_minutes)),
                               F.lit(False)).alias("fresh"))
    return agg.select(start.alias("hour_start"), "files", "fresh",
                      F.when(F.col("fresh"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
                      _severity(F.col("fresh"), DEGRADED).alias("severity"))


def _baseline_columns(baseline: list[tuple[str, str]]):
    names = F.array(*[F.lit(n) for n, _ in baseline])
    types = F.create_map(*[x for n, t in baseline for x in (F.lit(n), F.lit(t))])
    return names, types


def schema_drift(listing: DataFrame, file_columns: DataFrame, as_of, previous_check=None,
                 baseline: list[tuple[str, str]] = RAW_BASELINE_SCHEMA) -> DataFrame:
    """Added, missing and retyped columns of each newly seen raw Parquet file against ``baseline``."""
    cond = ((F.col("dataset") == "raw") & F.endswith(F.col("key"), F.lit(".parquet"))
            & (F.col("modified_at") <= ts_lit(as_of)))
    if previous_check is not None:
        cond = cond & (F.col("modified_at") > ts_lit(previous_check))
    files = listing.where(cond).select("key")
    cols = (file_columns.select("key", "column_name", "type_name").distinct()
            .join(files, "key", "left_semi"))
    per_file = cols.groupBy("key").agg(
        F.collect_list(F.struct("column_name", "type_name")).alias("__cols"))
    names, types = _baseline_columns(baseline)
    file_names = F.transform("__cols", lambda c: c["column_name"])
    retyped = F.transform(
        F.filter("__cols", lambda c: F.try_element_at(types, c["column_name"]).isNotNull()
                 & (F.try_element_at(types, c["column_name"]) != c["type_name"])),
        lambda c: c["column_name"])
    out = per_file.select(
        "key",
        F.sort_array(F.array_except(file_names, names)).alias("added"),
        F.sort_array(F.array_except(names, file_names)).alias("missing"),
        F.sort_array(F.array_distinct(retyped)).alias("retyped"))
    return out.withColumn("drifted", (F.size("added") > 0) | (F.size("missing") > 0))


def drift_findings(drift: DataFrame) -> DataFrame:
    """The files that drifted."""
    return drift.where(F.col("drifted"))


def schema_drift_severity(drift: DataFrame) -> DataFrame:
    """Critical when any checked file drifted, else healthy."""
    return drift.agg(F.coalesce(F.bool_or("drifted"), F.lit(False)).alias("drifted")).select(
        "drifted", _severity(~F.col("drifted")).alias("severity"))


def contract_compliance(listing: DataFrame, as_of, weighting: str = "files",
                        target: float = COMPLIANCE_TARGET) -> DataFrame:
    """1 - quarantined / (raw + quarantined) over the last 60 minutes, weighted by files or records."""
    as_of_c = ts_lit(as_of)
    window = listing.where((F.col("modified_at") >= as_of_c - minutes(60)) & (F.col("modified_at") <= as_of_c))
    weight = F.lit(1).cast("long") if weighting == "files" else F.coalesce(F.col("records"), F.lit(1).cast("long"))
    agg = window.agg(
        F.coalesce(F.sum(F.when(F.col("dataset") == "raw", weight)), F.lit(0).cast("long")).alias("raw_weight"),
        F.coalesce(F.sum(F.when(F.col("dataset") == "quarantine", weight)), F.lit(0).cast("long"))
         .alias("quarantine_weight"))
    compliance = F.lit(1.0) - F.col("quarantine_weight") / F.greatest(
        F.col("raw_weight") + F.col("quarantine_weight"), F.lit(1))
    return agg.select("raw_weight", "quarantine_weight", compliance.alias("compliance")).withColumn(
        "severity", _severity(F.col("compliance") >= target))


def batch_latency(listing: DataFrame, as_of, limit_seconds: float = LATENCY_LIMIT_SECONDS) -> DataFrame:
    """Newest enriched file time minus newest raw file time over the last three hours."""
    as_of_c = ts_lit(as_of)
    window = listing.where((F.col("modified_at") >= as_of_c - minutes(180)) & (F.col("modified_at") <= as_of_c))
    agg = window.agg(F.max(F.when(F.col("dataset") == "raw", F.col("modified_at"))).alias("__raw"),
                     F.max(F.when(F.col("dataset") == "enriched", F.col("modified_at"))).alias("__enr"))
    latency = (F.unix_micros("__enr") - F.unix_micros("__raw")) / F.lit(1e6)
    return agg.select(
        latency.alias("latency_seconds"),
        (latency < 0).alias("backlog"),
        F.when(latency.isNull(), F.lit(DEGRADED)).when(latency <= limit_seconds, F.lit(HEALTHY))
         .otherwise(F.lit(CRITICAL)).alias("severity"))


def quality_report_presence(listing: DataFrame, as_of) -> DataFrame:
    """Quality reports written in the last 60 minutes; degraded when there are none."""
    as_of_c = ts_lit(as_of)
    reports = listing.where((F.col("dataset") == "quality") & (F.col("modified_at") >= as_of_c - minutes(60))
                            & (F.col("modified_at") <= as_of_c))
    return reports.agg(F.count(F.lit(1)).alias("reports")).select(
        "reports", F.col("reports").cast("double").alias("value"),
        _severity(F.col("reports") > 0, DEGRADED).alias("severity"))


def cost_sentinel(listing: DataFrame, as_of, limit_bytes: int = COST_LIMIT_BYTES) -> DataFrame:
    """Bytes in the raw partition of ``as_of``'s hour; critical above ``limit_bytes``."""
    as_of_c = ts_lit(as_of)
    files = listing.where((F.col("dataset") == "raw") & (F.col("modified_at") <= as_of_c)
                          & F.startswith(relative_key("dataset"), hour_prefix(as_of_c)))
    agg = files.agg(F.count(F.lit(1)).alias("files"),
                    F.coalesce(F.sum("size"), F.lit(0).cast("long")).alias("bytes"))
    return agg.select("files", "bytes", (F.col("bytes") / F.lit(1048576.0)).alias("megabytes"),
                      _severity(F.col("bytes") <= limit_bytes).alias("severity"))


def latest_model_versions(listing: DataFrame, as_of=None, k: int = 2) -> DataFrame:
    """The ``k`` largest version numbers named by 'models/v<digits>/...' keys (v07 is 7)."""
    models = listing.where(F.col("dataset") == "models")
    if as_of is not None:
        models = models.where(F.col("modified_at") <= ts_lit(as_of))
    segment = F.regexp_extract(F.col("key"), r"^models/([^/]*)", 1)
    versions = (models.select(F.when(segment.rlike(r"^v[0-9]+\z"),
                                     F.expr("try_cast(substring(regexp_extract(key, '^models/([^/]*)', 1), 2) "
                                            "as int)")).alias("version"))
                .where(F.col("version").isNotNull()).distinct())
    top = versions.orderBy(F.col("version").desc()).limit(k)
    return top.select(F.row_number().over(_rank_window()).cast("int").alias("rank"), "version")


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy(F.col("version").desc())


def _hour_buckets(ts: Column) -> Column:
    """Hours h whose check window [h - 1us, h + 1h - 1us] holds ``ts`` (one, or two at h - 1us)."""
    return F.array_distinct(F.array(F.date_trunc("hour", ts),
                                    F.date_trunc("hour", ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                                                 F.lit(0.000001)))))


def health_backfill_hourly(listing: DataFrame, grace_minutes: int = FRESHNESS_GRACE_MINUTES,
                           target: float = COMPLIANCE_TARGET) -> DataFrame:
    """Hourly freshness, compliance, report count and raw bytes for every hour of the listing.

    Each hour is checked as of its last microsecond. Instead of re-running the
    checks hour by hour, every file is assigned to the hours whose checks see it
    and all hours are aggregated in one pass per check.
    """
    span = listing.agg(F.date_trunc("hour", F.min("modified_at")).alias("lo"),
                       F.date_trunc("hour", F.max("modified_at")).alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))

    rel = relative_key("dataset")
    ph = partition_hour(rel)
    enriched = (listing.where(F.col("dataset") == "enriched").select(ph.alias("hour_start"), "modified_at")
                .where(F.col("hour_start").isNotNull())
                .where(F.col("modified_at") < F.col("hour_start") + F.expr("INTERVAL 1 HOUR"))
                .groupBy("hour_start")
                .agg(F.bool_or(F.col("modified_at") <= F.col("hour_start") + minutes(grace_minutes)).alias("fresh")))
    raw_bytes = (listing.where(F.col("dataset") == "raw").select(ph.alias("hour_start"), "modified_at", "size")
                 .where(F.col("hour_start").isNotNull())
                 .where(F.col("modified_at") < F.col("hour_start") + F.expr("INTERVAL 1 HOUR"))
                 .groupBy("hour_start").agg(F.sum("size").alias("raw_bytes")))
    windowed = (listing.where(F.col("dataset").isin("raw", "quarantine", "quality"))
                .select("dataset", F.explode(_hour_buckets(F.col("modified_at"))).alias("hour_start"))
                .groupBy("hour_start")
                .agg(F.count_if(F.col("dataset") == "raw").alias("__raw"),
                     F.count_if(F.col("dataset") == "quarantine").alias("__q"),
                     F.count_if(F.col("dataset") == "quality").alias("reports")))
    out = hours.join(enriched, "hour_start", "left").join(raw_bytes, "hour_start", "left") \
        .join(windowed, "hour_start", "left")
    raw_n = F.coalesce(F.col("__raw"), F.lit(0))
    q_n = F.coalesce(F.col("__q"), F.lit(0))
    compliance = F.lit(1.0) - q_n / F.greatest(raw_n + q_n, F.lit(1))
    return out.select(
        "hour_start",
        F.coalesce(F.col("fresh"), F.lit(False)).alias("fresh"),
        compliance.alias("compliance"),
        _severity(compliance >= target).alias("compliance_severity"),
        F.coalesce(F.col("reports"), F.lit(0).cast("long")).alias("reports"),
        F.coalesce(F.col("raw_bytes"), F.lit(0).cast("long")).alias("raw_bytes"))


def health_report(checks: dict[str, DataFrame]) -> DataFrame:
    """Stack check results as ``(check, severity, value, message)`` rows."""
    parts = []
    for name, df in checks.items():
        value = F.col("value").cast("double") if "value" in df.columns else F.lit(None).cast("double")
        message = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        parts.append(df.select(F.lit(name).alias("check"), F.col("severity"), value.alias("value"),
                               message.alias("message")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


OBSERVATION_SCHEMA = T.StructType([
    T.StructField("slo_name", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("success", T.BooleanType()),
])


def slo_observation(check: DataFrame, slo_name: str, as_of, success: Column,
                    unless_degraded: bool = False) -> DataFrame:
    """The SLO observation a check records: ``(slo_name, ts, success)``."""
    out = check
    if unless_degraded:
        out = out.where(F.col("severity") != DEGRADED)
    return out.select(F.lit(slo_name).alias("slo_name"), ts_lit(as_of).alias("ts"), success.alias("success"))

"""Event normalization, sampling and per-address window features.

The window features are the count of requests per address per 1-minute
window, the share of server errors per 5-minute window and the mean latency per
15-minute window, all tumbling and aligned to the epoch. They are computed as
grouped aggregates (partial aggregation before the shuffle, so a hot address
costs one row per task) and attached to the events with a single equi-join on
(address, minute): the 5- and 15-minute aggregates are first folded into the
much smaller per-minute table, so the large event side shuffles only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.columns import iso_event_time

_MICROS_PER_MINUTE = 60_000_000


def window_start(ts: Column, minutes: int) -> Column:
    """Start of the tumbling ``minutes`` window (aligned to 1970-01-01 UTC) holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(minutes * _MICROS_PER_MINUTE)))


def window_end(start: Column, minutes: int) -> Column:
    return start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def normalize_events(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse event times (dropping rows that do not parse) and fill method, endpoint and label defaults.

    ``carry`` names further input columns to pass through unchanged.
    """
    return (raw.withColumn("event_time", iso_event_time(F.col("timestamp")))
            .where(F.col("event_time").isNotNull())
            .select("timestamp", "event_time",
                    F.coalesce(F.col("method"), F.lit("UNKNOWN")).alias("http_method"),
                    F.coalesce(F.col("endpoint"), F.lit("/unknown")).alias("endpoint"),
                    "status_code", "response_time_ms", "user_id", "ip", "session_id", "country", "is_vpn",
                    F.coalesce(F.col("is_bot").cast("double"), F.lit(0.0)).alias("is_bot"),
                    *[c for c in carry if c not in _NORMALIZED_COLUMNS]))


_NORMALIZED_COLUMNS = ("timestamp", "event_time", "http_method", "endpoint", "status_code", "response_time_ms",
                       "user_id", "ip", "session_id", "country", "is_vpn", "is_bot")


def server_error_flag(status: Column) -> Column:
    return F.when(status >= 500, F.lit(1.0)).otherwise(F.lit(0.0))


def add_calendar_features(events: DataFrame) -> DataFrame:
    """UTC hour, weekday (Sunday = 1), weekend flag and server-error flag."""
    return events.withColumns({
        "hour_of_day": F.hour("event_time"),
        "day_of_week": F.dayofweek("event_time"),
    }).withColumns({
        "is_weekend": F.when(F.col("day_of_week").isin(1, 7), F.lit(1.0)).otherwise(F.lit(0.0)),
        "is_server_error": server_error_flag(F.col("status_code")),
    })


def calendar_features(normalized: DataFrame) -> DataFrame:
    return add_calendar_features(normalized).select(
        "timestamp", "event_time", "user_id", "ip", "status_code",
        "hour_of_day", "day_of_week", "is_weekend", "is_server_error")


def sample_events(raw: DataFrame, rate: float = 1.0, seed: int = 42) -> DataFrame:
    """Keep each row when a hash of its content falls below ``rate`` (clamped to [0, 1]).

    The hash makes the sample repeatable on any layout, and samples nest: a row
    kept at a smaller rate is kept at every larger rate.
    """
    rate = min(1.0, max(0.0, float(rate)))
    if rate >= 1.0:
        return raw
    if rate <= 0.0:
        return raw.where(F.lit(False))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in raw.columns])
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    return raw.where(u < F.lit(rate))


def requests_per_minute(normalized: DataFrame) -> DataFrame:
    start = window_start(F.col("event_time"), 1)
    return (normalized.where(F.col("ip").isNotNull())
            .groupBy("ip", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .withColumn("window_end", window_end(F.col("window_start"), 1))
            .select("ip", "window_start", "window_end", "requests"))


def error_rate_5min(calendar: DataFrame) -> DataFrame:
    start = window_start(F.col("event_time"), 5)
    return (calendar.where(F.col("ip").isNotNull())
            .groupBy("ip", start.alias("window_start"))
            .agg(F.avg("is_server_error").alias("error_rate"))
            .withColumn("window_end", window_end(F.col("window_start"), 5))
            .select("ip", "window_start", "window_end", "error_rate"))


def avg_latency_15min(normalized: DataFrame) -> DataFrame:
    start = window_start(F.col("event_time"), 15)
    return (normalized.where(F.col("ip").isNotNull())
            .groupBy("ip", start.alias("window_start"))
            .agg(F.avg("response_time_ms").alias("avg_latency"))
            .withColumn("window_end", window_end(F.col("window_start"), 15))
            .select("ip", "window_start", "window_end", "avg_latency"))


def window_feature_table(events: DataFrame) -> DataFrame:
    """Per (ip, minute): requests in the minute, error share of its 5-minute window and mean
    latency of its 15-minute window.

    Events are reduced once to per-minute partial sums (map-side combined, so a
    hot address costs one row per task and minute). The 5- and 15-minute totals
    are window sums over those per-minute rows, partitioned by (ip, 15-minute
    window) and (ip, 15-minute window, 5-minute window): one shuffle of the
    small table, and no group holds more than fifteen rows.
    """
    keyed = (events.where(F.col("ip").isNotNull())
             .select("ip",
                     window_start(F.col("event_time"), 1).alias("__m1"),
                     server_error_flag(F.col("status_code")).alias("__err"),
                     F.col("response_time_ms").alias("__lat")))
    per_minute = keyed.groupBy("ip", "__m1").agg(
        F.count(F.lit(1)).alias("req_per_minute_per_ip"),
        F.sum("__err").alias("__err_sum"),
        F.sum("__lat").alias("__lat_sum"),
        F.count("__lat").alias("__lat_n"))
    per_minute = per_minute.withColumns({
        "__m5": window_start(F.col("__m1"), 5),
        "__m15": window_start(F.col("__m1"), 15),
    })
    w15 = Window.partitionBy("ip", "__m15")
    w5 = Window.partitionBy("ip", "__m15", "__m5")
    return per_minute.select(
        "ip", "__m1", "req_per_minute_per_ip",
        (F.sum("__err_sum").over(w5) / F.sum("req_per_minute_per_ip").over(w5)).alias("error_rate_5min"),
        F.try_divide(F.sum("__lat_sum").over(w15), F.sum("__lat_n").over(w15)).alias("avg_latency_15min"))


def attach_window_features(events: DataFrame) -> DataFrame:
    """Add ``req_per_minute_per_ip``, ``error_rate_5min`` and ``avg_latency_15min`` to every event.

    One row out per row in; events without an address (or whose window has no
    latency) get zeros.
    """
    table = window_feature_table(events)
    keyed = events.withColumn("__m1", window_start(F.col("event_time"), 1))
    joined = keyed.join(table, ["ip", "__m1"], "left").drop("__m1")
    return joined.withColumns({
        "req_per_minute_per_ip": F.coalesce(F.col("req_per_minute_per_ip"), F.lit(0).cast("long")),
        "error_rate_5min": F.coalesce(F.col("error_rate_5min"), F.lit(0.0)),
        "avg_latency_15min": F.coalesce(F.col("avg_latency_15min"), F.lit(0.0)),
    })


WINDOW_FEATURES = ["req_per_minute_per_ip", "error_rate_5min", "avg_latency_15min"]
FEATURE_COLUMNS = [
    "timestamp", "event_time", "http_method", "endpoint", "status_code", "response_time_ms", "user_id",
    "ip", "is_bot", "hour_of_day", "day_of_week", "is_weekend", "is_server_error",
    *WINDOW_FEATURES,
]


def engineer_features(raw: DataFrame, sample_rate: float = 1.0, extra: tuple[str, ...] = ()) -> DataFrame:
    """The scoring feature frame: normalized events, calendar flags and window features."""
    events = add_calendar_features(normalize_events(sample_events(raw, sample_rate), carry=extra))
    return attach_window_features(events).select(*FEATURE_COLUMNS, *extra)

"""Per-address request, error and latency totals over event-time windows with a watermark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.features import add_calendar_features, normalize_events
from logtide.sources.tables import read_raw_events

WINDOW_MINUTES = (1, 5, 15)
WINDOW_TOTALS_SCHEMA = ("window_minutes int, ip string, window_start timestamp, window_end timestamp, "
                        "requests bigint, server_errors bigint, latency_rows bigint, latency_sum double")


def window_totals(events: DataFrame, minutes: int, watermark: str = "10 minutes") -> DataFrame:
    """Tumbling-window totals of a (streaming) event frame; append mode emits a window once the
    watermark passes its end."""
    w = F.window("event_time", f"{minutes} minutes")
    return (events.where(F.col("ip").isNotNull())
            .withWatermark("event_time", watermark)
            .groupBy(w, "ip")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status_code") >= 500).alias("server_errors"),
                 F.count("response_time_ms").alias("latency_rows"),
                 F.coalesce(F.sum("response_time_ms"), F.lit(0.0)).alias("latency_sum"))
            .select(F.lit(minutes).alias("window_minutes"), "ip",
                    F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "requests", "server_errors", "latency_rows", "latency_sum"))


def watermarked_window_counts(spark: SparkSession, raw_path: str, out_dir: str,
                              max_files_per_trigger: int | None = None,
                              timeout_seconds: float | None = None, file_glob: str | None = None) -> DataFrame:
    """Run one checkpointed streaming aggregation per window size and return all closed windows.

    Each size is its own query (Spark runs one stateful aggregation per query);
    all share the raw stream definition. Restarts resume from the checkpoints,
    and the file sinks' commit logs keep a window from being emitted twice.
    """
    for minutes in WINDOW_MINUTES:
        raw = read_raw_events(spark, raw_path, stream=True, max_files_per_trigger=max_files_per_trigger,
                              file_glob=file_glob)
        events = add_calendar_features(normalize_events(raw))
        query = (window_totals(events, minutes).writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{out_dir}/_checkpoints/w{minutes}")
                 .trigger(availableNow=True).start(f"{out_dir}/w{minutes}"))
        query.awaitTermination(timeout_seconds)
    parts = [spark.read.schema(WINDOW_TOTALS_SCHEMA).parquet(f"{out_dir}/w{m}") for m in WINDOW_MINUTES]
    return reduce(DataFrame.unionByName, parts)

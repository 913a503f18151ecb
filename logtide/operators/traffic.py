"""Hourly traffic reports over events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def country_traffic_hourly(events: DataFrame) -> DataFrame:
    """Requests, VPN requests, server errors and exact distinct users per (hour, country)."""
    return (events.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "country")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("is_vpn")).alias("vpn_requests"),
                 F.count_if(F.col("status_code") >= 500).alias("server_errors"),
                 F.count_distinct("user_id").alias("users")))


def top_talkers_hourly(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest addresses of each hour and their share of the hour's requests.

    Counts are aggregated per (hour, address) first. The ranking is a bare
    ``row_number() <= k``, which Spark limits per task before the shuffle, so a
    busy hour ships at most ``k`` rows per task; hour totals come from a grouped
    aggregate joined back on the hour.
    """
    per_ip = (events.where(F.col("ip").isNotNull())
              .groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "ip")
              .agg(F.count(F.lit(1)).alias("requests")))
    totals = per_ip.groupBy("hour_start").agg(F.sum("requests").alias("__total"))
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.col("requests").desc(), F.col("ip").asc()))
    top = per_ip.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.join(totals, "hour_start").select(
        "hour_start", F.col("rank").cast("int").alias("rank"), "ip", "requests",
        (F.col("requests") / F.col("__total")).alias("share"))


def endpoint_latency_hourly(events: DataFrame) -> DataFrame:
    """Requests, server-error share and median and tail latency per (hour, endpoint).

    Quantiles are values of the group whose rank is off by at most a ten-thousandth of it. Missing and NaN latencies
    count as requests but not as timed ones.
    """
    timed = F.when(~F.isnan("response_time_ms"), F.col("response_time_ms"))
    ranks = F.percentile_approx("__ms", [0.5, 0.95, 0.99], 10_000)
    hourly = (events.withColumn("__ms", timed)
              .groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "endpoint")
              .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 500).alias("__errors"),
                   F.count("__ms").alias("timed_requests"), ranks.alias("__q")))
    return hourly.select("hour_start", "endpoint", "requests", (F.col("__errors") / F.col("requests")).alias("error_share"),
                         "timed_requests", *[F.col("__q")[i].alias(f"p{p}") for i, p in enumerate((50, 95, 99))])


def summarize_visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a session's requests with no pause of more than ``gap_minutes`` between them.

    Requests of one session in a slot of ``gap_minutes`` always belong to one visit, so they are added up per slot
    first. Only slots are put in order, which keeps a session that many clients share as cheap as any other.
    """
    width = gap_minutes * 60_000_000
    micros = F.unix_micros("event_time")
    slots = (events.where(F.col("session_id").isNotNull())
             .groupBy("session_id", (micros - F.pmod(micros, F.lit(width))).alias("__slot"), "user_id")
             .agg(F.min("event_time").alias("__first"), F.max("event_time").alias("__last"),
                  F.count(F.lit(1)).alias("__requests"), F.count_if(F.col("status_code") >= 500).alias("__errors"),
                  F.count_if((F.col("endpoint") == "/checkout") & (F.col("status_code") < 400)).alias("__checkouts")))
    bounds = slots.groupBy("session_id", "__slot").agg(F.min("__first").alias("__from"), F.max("__last").alias("__to"))
    in_order = Window.partitionBy("session_id").orderBy("__slot")
    pause = F.unix_micros("__from") - F.unix_micros(F.lag("__to").over(in_order))
    visits = (bounds.withColumn("__new", F.coalesce(pause > width, F.lit(True)).cast("int"))
              .select("session_id", "__slot", F.sum("__new").over(in_order).alias("__visit")))
    return (slots.join(visits, ["session_id", "__slot"]).groupBy("session_id", "__visit")
            .agg(F.min("__first").alias("visit_start"), F.max("__last").alias("visit_end"),
                 F.sum("__requests").alias("requests"), F.count_distinct("user_id").alias("users"),
                 F.sum("__errors").alias("server_errors"), F.sum("__checkouts").alias("checkouts"))
            .drop("__visit"))


def lane_counts_hourly(routed: DataFrame) -> DataFrame:
    """Per arrival hour and lane: rows in the lane (``lanes`` membership) and rows stored under it."""
    return (routed.select(F.date_trunc("hour", "received_at").alias("hour_start"), "lane",
                          F.explode("lanes").alias("__member"))
            .groupBy("hour_start", F.col("__member").alias("lane"))
            .agg(F.count(F.lit(1)).alias("in_lane"), F.count_if(F.col("lane") == F.col("__member")).alias("stored")))


def enriched_replay_duplicates(scored: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Batches with more rows than distinct rows, as an at-least-once replay leaves them."""
    copies = scored.groupBy(*scored.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_batch = copies.groupBy(batch_col).agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (per_batch.where(F.col("rows") > F.col("distinct_rows"))
            .select(F.col(batch_col).alias("batch_id"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("extra_rows")))

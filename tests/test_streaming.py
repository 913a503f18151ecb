"""Streams: restart from checkpoints, idempotent replays and watermarked windows."""

import json
import os

import bruteforce as bf
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from logtide.sources.tables import RAW_TABLE_SCHEMA, read_table
from logtide.streaming import  tail, windows

# Input files are slices of the shared test tables, re-split here to simulate arrivals.


def split_log_lines(src_dir, dest, parts):
    """Write log_lines as ``parts`` files in arrival order; returns their paths."""
    table = pq.read_table(os.path.join(src_dir, "log_lines.parquet")).sort_by([("line_id", "ascending")])
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_tail_resumes_after_stop(spark, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    staging = tmp_path / "staging"
    staging.mkdir()
    paths = split_log_lines(data_dir("odd"), str(staging), 4)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for p in paths[:2]:
        os.link(p, src / os.path.basename(p))
    tail.tail_log_lines(spark, str(src), sink, ckpt, max_files_per_trigger=1)
    for p in paths[2:]:
        os.link(p, src / os.path.basename(p))
    out = tail.tail_log_lines(spark, str(src), sink, ckpt, max_files_per_trigger=1)
    again = tail.tail_log_lines(spark, str(src), sink, ckpt)
    original = read_table(spark, data_dir("odd"), "log_lines")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, original.collect()))
    assert again.count() == original.count()


@pytest.fixture
def foldered(spark, tmp_path):
    """Tables stored as folders of several files; the log lines and events are made up."""
    payload = {"method": "GET", "endpoint": "/", "status_code": 200, "response_time_ms": 9.5, "ip": "203.0.113.7", "session_id": "s", "user_agent": "a"}
    lines = [f"<134>1 2026-11-02T00:00:00Z web-01 webapp - - - {json.dumps(payload | {'timestamp': f'2026-11-02T00:0{i}:00Z', 'user_id': f'usr_0000000{i}'})}"
             for i in range(6)]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    arrived = F.timestamp_seconds(F.lit(1793577600) + F.col("line_id") * 60)
    rows.select("line_id", arrived.alias("received_at"), F.lit("r").alias("relay"), "line").repartition(3).write.parquet(str(tmp_path / "log_lines.parquet"))
    spark.createDataFrame([(0, 2**32 - 1, "DE")], "ip_start long, ip_end long, country string").write.parquet(str(tmp_path / "geo_ranges.parquet"))
    events = [(f"2026-11-02T{i:02d}:00:00Z", "GET", "/", 200, 10.0 * i, f"usr_0000000{i % 3}", "203.0.113.7", "s", "a", "DE", False, "1.0",
               "2026-11-02T00:00:00Z", "normal", i % 2, None, "2026", "11", "02", f"{i:02d}") for i in range(12)]
    spark.createDataFrame(events, RAW_TABLE_SCHEMA).repartition(3).write.parquet(str(tmp_path / "raw_events.parquet"))
    return str(tmp_path)


def test_watermarked_windows_emit_closed_windows_once(spark, tmp_path):
    d = data_dir("sf0.001")
    out = str(tmp_path / "w")
    got = windows.watermarked_window_counts(spark, d, out, file_glob="raw_events.parquet")
    from logtide.plans.events import normalize_events
    events = normalize_events(spark, d).where("ip is not null")
    final_watermark = events.agg(F.max("event_time")).first()[0]
    import datetime as dt
    wm = final_watermark - dt.timedelta(minutes=10)
    assert got.where(F.col("window_end") > F.lit(wm)).count() == 0
    assert got.groupBy("window_minutes", "ip", "window_start").count().where("count > 1").count() == 0
    one = {(r.ip, r.window_start): r.requests for r in got.where("window_minutes = 1").collect()}
    from logtide.operators.features import requests_per_minute
    exact = {(r.ip, r.window_start): r.requests for r in requests_per_minute(events).collect()
             if r.window_end <= wm}
    assert one == exact
    rerun = windows.watermarked_window_counts(spark, d, out, file_glob="raw_events.parquet")
    assert rerun.count() == got.count()

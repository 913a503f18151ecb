"""Ingest flow: framing, payload parsing, contract rules, keys, duplicates and lanes."""

import collections
import datetime as dt
import random

import bruteforce as bf
import pytest
from pyspark.sql import functions as F

from logtide.functions.payload import parse_top_level
from logtide.operators import  syslog
from logtide.plans import ingest
from logtide.sources.tables import read_table

# The log lines, payloads, user ids and addresses built below are made up for these tests;
# many are deliberately malformed to exercise the contract and framing rules.

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 16, 14, 0, 0, tzinfo=UTC)


def frame(payload: str, app: str = "webapp") -> str:
    return f"<134>1 2026-03-16T14:00:00+00:00 web-01 {app} - - - {payload}"


def base_event(**changes) -> dict:
    event = {"timestamp": "2026-03-16T14:00:00+00:00", "method": "GET", "endpoint": "/api/data",
             "status_code": 200, "response_time_ms": 120.0, "user_id": "usr_aaaaaaaa", "ip": "127.0.0.1",
             "session_id": "s1", "user_agent": "pytest"}
    event.update(changes)
    return event


def to_json(event: dict, drop: tuple = ()) -> str:
    import json
    return json.dumps({k: v for k, v in event.items() if k not in drop}, separators=(",", ":"))


def lines_frame(spark, payload_lines):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), "relay-a", line) for i, line in enumerate(payload_lines)]
    return spark.createDataFrame(rows, "line_id long, received_at timestamp, relay string, line string")


# Boundary cases of the event contract.
CONTRACT_CASES = [
    (base_event(), "valid"),
    (base_event(timestamp=None), "timestamp:required"),
    (base_event(timestamp=""), "timestamp:required"),
    (base_event(timestamp="bad"), "timestamp:invalid_datetime"),
    (base_event(timestamp="2026-02-30T00:00:00"), "timestamp:invalid_datetime"),
    (base_event(timestamp="2026-03-16T14:00:00Z"), "valid"),
    (base_event(timestamp="2026-03-16 14:00"), "valid"),
    (base_event(timestamp="2026-03-16T24:00:00"), "timestamp:invalid_datetime"),
    (base_event(status_code=100), "valid"),
    (base_event(status_code=599), "valid"),
    (base_event(status_code=599.9), "valid"),
    (base_event(status_code="200"), "valid"),
    (base_event(status_code=99), "status_code:below_min"),
    (base_event(status_code=600), "status_code:above_max"),
    (base_event(status_code="abc"), "status_code:invalid_integer"),
    (base_event(status_code=True), "status_code:invalid_integer"),
    (base_event(response_time_ms=-0.5), "valid"),
    (base_event(response_time_ms=60000.9), "valid"),
    (base_event(response_time_ms=-1), "response_time_ms:below_min"),
    (base_event(response_time_ms=60001), "response_time_ms:above_max"),
    (base_event(user_id="usr_ABCDEFGH"), "user_id:pattern_mismatch"),
    (base_event(user_id="usr_abc"), "user_id:pattern_mismatch"),
    (base_event(user_id="usr_aaaaaaaa\n"), "user_id:pattern_mismatch"),
    (base_event(ip="256.1.1.1"), "ip:invalid_ipv4"),
    (base_event(ip="01.2.3.4"), "ip:invalid_ipv4"),
    (base_event(ip="1.2.3"), "ip:invalid_ipv4"),
    (base_event(ip="unknown"), "ip:invalid_ipv4"),
    (base_event(endpoint="/does-not-exist"), "endpoint:enum_mismatch"),
    (base_event(status_code=600, endpoint="/does-not-exist"), "status_code:above_max;endpoint:enum_mismatch"),
]


EXTRA_CASES = [
    ('{"timestamp":"2026-03-16T14:00:00Z","status_code":2e2}', "valid"),
    ('{"timestamp":"2026-03-16T14:00:00Z","status_code":1e400}', "status_code:invalid_integer"),
    ('{"timestamp":"2026-03-16T14:00:00.1234567Z"}', "timestamp:invalid_datetime"),
    ('{"timestamp":"2026-03-16T14:00:00+05:30","status_code":" 404 "}', "valid"),
    ('{"timestamp":1773669600}', "timestamp:invalid_datetime"),
]


def test_parser_keeps_numbers_as_written():
    malformed, values, mask = parse_top_level('{"status_code": 2e2, "response_time_ms": 1.50, "ip": null}')
    assert not malformed
    assert values[3] == "2e2" and values[4] == "1.50" and values[6] is None
    assert mask == (1 << 3) | (1 << 4) | (1 << 6)


@pytest.mark.parametrize("text", ['{"a":1}}', '{"a":1} {"b":2}', "{'a':1}", '{"a":1', "[1]", '{"a":NaN}', ""])
def test_parser_rejects_non_objects(text):
    assert parse_top_level(text)[0]


def test_parser_accepts_trailing_white_space_and_unicode():
    malformed, values, _ = parse_top_level('{"user_agent":"caf\\u00e9 ü"}\n  ')
    assert not malformed and values[8] == "café ü"


def test_framing_and_payload_cut(spark):
    lines = lines_frame(spark, [
        frame('{"a":1}'),
        frame('{"a":1}\n'),
        frame('{"a":1}\n\n'),
        frame('{"a":1} trailing'),
        frame('{"a":1}', app="webapp-worker"),
        "<134>Nov  7 18:14:29 web-05 webapp: {\"a\":1}",
        frame('startup {"a":\n 1}'),
    ])
    program = syslog.filter_program_lines(lines)
    assert sorted(r.line_id for r in program.collect()) == [1, 2, 3, 4, 7]
    payloads = {r.line_id: r.payload for r in syslog.extract_payloads(program).collect()}
    assert payloads == {1: '{"a":1}', 2: '{"a":1}', 7: '{"a":\n 1}'}


def test_required_keys_null_counts_as_present(spark):
    lines = lines_frame(spark, [frame(to_json(base_event(), drop=("ip",))), frame(to_json(base_event(ip=None)))])
    parsed = syslog.parse_payload_fields(syslog.extract_payloads(syslog.filter_program_lines(lines)))
    got = {r.line_id: (list(r.missing_keys), r.passes) for r in syslog.check_required_keys(parsed).collect()}
    assert got == {1: (["ip"], False), 2: ([], True)}


LANE_CASES = [
    (200, 1000.0, ["normal"]), (200, 1001.0, ["slow"]), (404, 50.0, ["error"]), (500, 1500.0, ["error", "slow"]),
    (200, 1000.9, ["normal"]), (None, 50.0, []), (None, 1500.0, ["slow"]), (600, 10.0, []), (399, None, []),
]


def test_deep_nesting_and_long_numbers_do_not_stop_the_parser():
    from logtide.functions.payload import parse_top_level
    # Made up for the test: payloads that would overflow a careless parser.
    assert parse_top_level('{"ip": ' + "[" * 200_000 + "}")[0]
    malformed, values, _ = parse_top_level('{"status_code": ' + "9" * 5000 + "}")
    assert not malformed and "9" * 5000 in values


def test_lines_of_large_files_are_dealt_into_bounded_partitions(spark, tmp_path):
    # Made-up lines, in as many files as there are cores.
    lines = spark.range(0, 40_000, 1, 4).select(F.col("id").alias("line_id"), F.sha2(F.col("id").cast("string"), 512).alias("line"))
    lines.write.parquet(str(tmp_path / "log_lines.parquet"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "300000")
    try:
        held = ingest._lines(spark, str(tmp_path)).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.unset(size)
    assert sum(held) == 40_000 and max(held) < 6_000


def times_checked(frame) -> int:
    """How often the plan of ``frame`` matches a row's user id against the contract."""
    return frame._jdf.queryExecution().optimizedPlan().toString().count("usr_[a-z0-9]{8}")

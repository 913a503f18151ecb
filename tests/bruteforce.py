"""Row-at-a-time Python models of the ingest rules, used as independent checks in tests.

They follow the written rules directly (loops and the standard library) and
are only ever run on small tables collected by the tests.
"""

from __future__ import annotations

import ipaddress
import json
import math
import re
from datetime import datetime, timedelta, timezone

FIELDS = ["timestamp", "method", "endpoint", "status_code", "response_time_ms", "user_id", "ip",
          "session_id", "user_agent"]
REQUIRED = ["timestamp", "method", "endpoint", "status_code", "response_time_ms", "user_id", "ip"]
ENDPOINTS = ["/", "/login", "/checkout", "/api/data", "/admin"]

FRAME = re.compile(r"<[0-9]{1,3}>1")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?"
                 r"(Z|([+-])(\d{2}):(\d{2}))?)?", re.ASCII)
NUMBER = re.compile(r"\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*", re.ASCII)
IPV4 = re.compile(r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|"
                  r"[1-9][0-9]|[0-9])){3}", re.ASCII)


def program_msg(line):
    parts = line.split(" ", 7)
    if len(parts) != 8 or not FRAME.fullmatch(parts[0]):
        return None
    if not all(parts[i] for i in (1, 2, 4, 5)) or parts[3] != "webapp" or parts[6] != "-":
        return None
    return parts[2], parts[7]


def payload(msg):
    body = msg[:-1] if msg.endswith("\n") else msg
    if body.endswith("}") and "{" in body:
        return body[body.index("{"):]
    return None


def parse(text):
    """(malformed, fields dict, present keys) with numbers as written."""
    dec = json.JSONDecoder(parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    try:
        obj = dec.decode(text)
    except ValueError:
        return True, {f: None for f in FIELDS}, []
    if not isinstance(obj, dict):
        return True, {f: None for f in FIELDS}, []
    out, present = {}, []
    raw = _raw_spans(text)
    for f in FIELDS:
        if f in obj:
            present.append(f)
            v = obj[f]
            out[f] = None if v is None else (v if isinstance(v, str) else raw[f])
        else:
            out[f] = None
    return False, out, present


def _raw_spans(text):
    dec = json.JSONDecoder()
    i = text.index("{") + 1
    spans = {}
    ws = " \t\n\r"
    while True:
        while text[i] in ws:
            i += 1
        if text[i] == "}":
            return spans
        key, i = json.decoder.scanstring(text, i + 1)
        while text[i] in ws:
            i += 1
        i += 1
        while text[i] in ws:
            i += 1
        _, end = dec.raw_decode(text, i)
        spans[key] = text[i:end]
        i = end
        while text[i] in ws:
            i += 1
        if text[i] == ",":
            i += 1


def event_time(text):
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, z, sign, oh, om = m.groups()
    try:
        t = datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                     int((frac or "").ljust(6, "0") or 0), tzinfo=timezone.utc)
    except ValueError:
        return None
    if oh is not None:
        if int(oh) > 23 or int(om) > 59:
            return None
        off = timedelta(hours=int(oh), minutes=int(om))
        t = t - off if sign == "+" else t + off
    return t


def number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def trunc(v):
    return float(math.trunc(v))


def violations(rec):
    out = []
    ts = rec["timestamp"]
    if ts in (None, ""):
        out.append(("timestamp", "required"))
    elif event_time(ts) is None:
        out.append(("timestamp", "invalid_datetime"))
    for f, lo, hi in (("status_code", 100, 599), ("response_time_ms", 0, 60000)):
        v = rec[f]
        if v in (None, ""):
            continue
        n = number(v)
        if n is None:
            out.append((f, "invalid_integer"))
            continue
        if trunc(n) < lo:
            out.append((f, "below_min"))
        if trunc(n) > hi:
            out.append((f, "above_max"))
    u = rec["user_id"]
    if u not in (None, "") and not re.fullmatch(r"usr_[a-z0-9]{8}", u):
        out.append(("user_id", "pattern_mismatch"))
    ip = rec["ip"]
    if ip not in (None, "") and not IPV4.fullmatch(ip):
        out.append(("ip", "invalid_ipv4"))
    e = rec["endpoint"]
    if e not in (None, "") and e not in ENDPOINTS:
        out.append(("endpoint", "enum_mismatch"))
    return out


def status_int(text):
    n = number(text)
    if n is None:
        return None
    t = trunc(n)
    return int(t) if -2**31 <= t <= 2**31 - 1 else None


def lanes(status, latency):
    t = trunc(latency) if latency is not None else None
    out = []
    if status is not None and 400 <= status <= 599:
        out.append("error")
    if t is not None and t > 1000:
        out.append("slow")
    if status is not None and t is not None and status < 400 and t <= 1000:
        out.append("normal")
    return out


def ip_number(ip):
    if ip is None or not IPV4.fullmatch(ip):
        return None
    return int(ipaddress.IPv4Address(ip))


def ingest(lines, ranges, waived=()):
    """Outcome per line row: ('landed', row) / ('quarantine', reason) / ('dead', stage, reason)."""
    ordered = sorted(range(len(lines)), key=lambda i: (lines[i]["received_at"], lines[i]["line_id"]))
    outcome = {}
    candidates = []
    for i in ordered:
        r = lines[i]
        pm = program_msg(r["line"])
        if pm is None:
            continue
        p = payload(pm[1])
        if p is None:
            outcome[i] = ("dead", "extract", "no_json_payload")
            continue
        bad, rec, present = parse(p)
        if bad:
            outcome[i] = ("dead", "parse", "malformed_json")
            continue
        v = violations(rec)
        if any(f"{a}:{b}" not in waived for a, b in v):
            outcome[i] = ("quarantine", ";".join(f"{a}:{b}" for a, b in v))
            continue
        missing = [k for k in REQUIRED if k not in present]
        if missing:
            outcome[i] = ("dead", "keys", ",".join(missing))
            continue
        candidates.append((i, rec))
    opened = {}
    for i, rec in candidates:
        key = (rec["user_id"], rec["timestamp"], rec["endpoint"])
        t = lines[i]["received_at"]
        if key in opened and t <= opened[key] + timedelta(minutes=30):
            outcome[i] = ("dead", "duplicate", "duplicate")
            continue
        opened[key] = t
        st = status_int(rec["status_code"])
        lat = number(rec["response_time_ms"])
        ls = lanes(st, lat)
        if not ls:
            outcome[i] = ("dead", "route", "unmatched_lane")
            continue
        num = ip_number(rec["ip"])
        country = None
        if num is not None:
            for lo, hi, c in ranges:
                if lo <= num <= hi:
                    country = c
                    break
        outcome[i] = ("landed", dict(rec, status_code=st, response_time_ms=lat, lane=ls[0], country=country,
                                     line_id=lines[i]["line_id"]))
    return outcome

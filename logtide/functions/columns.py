"""Reusable column expressions.

Everything here is a composition of ``pyspark.sql.functions`` so it stays inside
whole-stage code generation and works the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 event time accepted by the contract and by feature building:
# YYYY-MM-DD, optionally 'T' or ' ' and HH:MM, HH:MM:SS or HH:MM:SS.f{1,6},
# optionally followed by 'Z' or +-HH:MM.
ISO_EVENT_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|([+-])(\d{2}):(\d{2}))?)?\z"
)

# A finite decimal number with optional sign, fraction, exponent and surrounding white space.
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"

# Dotted-quad IPv4: four decimal octets 0..255 without leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

_POS_INF = float("inf")


def iso_event_time(text: Column) -> Column:
    """Parse contract ISO text into a UTC timestamp; null when the text is not a real instant.

    One shape check, then fixed-position pieces are reassembled into
    ``yyyy-MM-dd HH:mm:ss.SSSSSS`` and parsed strictly (so 2026-02-30 or hour
    24 give null). Text without an offset is UTC; offsets up to +-23:59 apply.
    """
    shaped = text.rlike(ISO_EVENT_TIME_PATTERN)
    n = F.length(text)
    has_z = F.endswith(text, F.lit("Z"))
    has_offset = (n > 16) & F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, -3, 1) == ":")
    body_len = F.when(has_z, n - 1).when(has_offset, n - 6).otherwise(n)
    body = F.substring(text, F.lit(1), body_len)
    hhmm = F.when(body_len > 10, F.substring(body, 12, 5)).otherwise(F.lit("00:00"))
    ss = F.when(body_len >= 19, F.substring(body, 18, 2)).otherwise(F.lit("00"))
    frac = F.when(body_len > 20, F.rpad(F.substring(body, F.lit(21), body_len - 20), 6, "0")) \
        .otherwise(F.lit("000000"))
    canonical = F.concat(F.substring(body, 1, 10), F.lit(" "), hhmm, F.lit(":"), ss, F.lit("."), frac)
    local = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    offset_text = F.substring(text, -6, 6)
    sign = F.when(F.substring(offset_text, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        has_offset,
        sign * (F.substring(offset_text, 2, 2).try_cast("int") * 60 + F.substring(offset_text, 5, 2).try_cast("int")))
    offset_ok = ~has_offset | ((F.substring(offset_text, 2, 2).try_cast("int") <= 23)
                               & (F.substring(offset_text, 5, 2).try_cast("int") <= 59))
    valid = shaped & (F.substring(text, 1, 4) != F.lit("0000")) & offset_ok & local.isNotNull()
    micros = F.unix_micros(local) - F.coalesce(offset_minutes, F.lit(0)).try_cast("long") * 60000000
    return F.when(valid, F.timestamp_micros(micros))


def decimal_text_to_double(text: Column) -> Column:
    """The value of a finite decimal number written as text, else null (booleans, NaN, words)."""
    value = F.when(text.rlike(DECIMAL_TEXT_PATTERN), F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast("double"))
    return F.when(F.abs(value) < F.lit(_POS_INF), value)


def truncate_toward_zero(value: Column) -> Column:
    """Drop the fraction of a double, rounding toward zero (599.9 -> 599, -0.5 -> 0)."""
    return F.when(value < 0, F.ceil(value)).otherwise(F.floor(value)).cast("double")


def is_ipv4_text(text: Column) -> Column:
    return text.rlike(IPV4_PATTERN)


def ipv4_to_number(text: Column) -> Column:
    """Dotted-quad text as an unsigned 32-bit number in a bigint; null for anything else."""
    octets = F.split(text, r"\.")
    number = (F.get(octets, 0).try_cast("long") * 16777216 + F.get(octets, 1).try_cast("long") * 65536
              + F.get(octets, 2).try_cast("long") * 256 + F.get(octets, 3).try_cast("long"))
    return F.when(is_ipv4_text(text), number)


def iso_utc_text(ts: Column) -> Column:
    """A timestamp as ISO text with six fraction digits and +00:00 (session zone must be UTC)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def hour_partition_values(ts: Column) -> dict[str, Column]:
    """Zero-padded UTC year, month, day and hour partition values of a timestamp."""
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
        "hour": F.date_format(ts, "HH"),
    }


def row_fingerprint(*cols: Column | str) -> Column:
    """A stable hex digest of whole rows: equal rows share it, different rows (almost surely) do not.

    Nulls are encoded distinctly from every string value, so a null and the text
    'null' fingerprint differently.
    """
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(F.concat(F.lit("v"), F.to_json(F.struct(col.alias("x")))), F.lit("n")))
    return F.sha2(F.concat_ws("\u0001", *parts), 256)

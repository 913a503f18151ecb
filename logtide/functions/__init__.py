"""Column-level helpers built from Spark built-in functions (no Python in the row path)."""

from logtide.functions.columns import (
    decimal_text_to_double,
    hour_partition_values,
    ipv4_to_number,
    is_ipv4_text,
    iso_event_time,
    iso_utc_text,
    row_fingerprint,
    truncate_toward_zero,
)

__all__ = [
    "decimal_text_to_double",
    "hour_partition_values",
    "ipv4_to_number",
    "is_ipv4_text",
    "iso_event_time",
    "iso_utc_text",
    "row_fingerprint",
    "truncate_toward_zero",
]

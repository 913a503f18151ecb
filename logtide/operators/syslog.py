"""From collector lines to parsed payload fields.

filter_program_lines -> extract_payloads -> parse_payload_fields -> check_required_keys
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.payload import parse_payload_struct, present_keys_from_mask
from logtide.sources.tables import PAYLOAD_FIELDS

WEBAPP_PROGRAM = "webapp"

# Keys the ingest flow needs before deduplication, in check order.
REQUIRED_KEYS = ["timestamp", "method", "endpoint", "status_code", "response_time_ms", "user_id", "ip"]


def filter_program_lines(lines: DataFrame, program: str = WEBAPP_PROGRAM,
                         keep: tuple[str, ...] = ("line_id", "received_at")) -> DataFrame:
    """Keep RFC 5424 frames whose APP-NAME is exactly ``program`` and split off host and message.

    A frame is ``<PRI>1 TIMESTAMP HOSTNAME APP-NAME PROCID MSGID SD MSG`` with
    single spaces and a nil SD ('-'); BSD frames and other programs drop out.
    The message keeps its line breaks.
    """
    parts = F.split(F.col("line"), " ", 8)
    framed = lines.select(*keep, parts.alias("__parts"))
    p = F.col("__parts")
    well_formed = ((F.size(p) == 8)
                   & F.get(p, 0).rlike(r"^<[0-9]{1,3}>1\z")
                   & (F.length(F.get(p, 1)) > 0) & (F.length(F.get(p, 2)) > 0)
                   & (F.get(p, 3) == F.lit(program))
                   & (F.length(F.get(p, 4)) > 0) & (F.length(F.get(p, 5)) > 0)
                   & (F.get(p, 6) == F.lit("-")))
    return framed.where(well_formed).select(*keep, F.get(p, 2).alias("host"), F.get(p, 7).alias("msg"))


def payload_column(msg: Column) -> Column:
    """Text from the first '{' of ``msg`` through a '}' that ends it (optionally before one final
    line break); null when there is no such text."""
    body = F.when(F.endswith(msg, F.lit("\n")), F.substring(msg, F.lit(1), F.length(msg) - 1)).otherwise(msg)
    start = F.instr(body, "{")
    return F.when(F.endswith(body, F.lit("}")) & (start > 0), F.substring(body, start, F.length(body)))


def extract_payloads(program_lines: DataFrame, keep: tuple[str, ...] = ("line_id", "received_at")) -> DataFrame:
    """Cut the JSON payload out of each message; rows without one are left out."""
    return (program_lines.select(*keep, payload_column(F.col("msg")).alias("payload"))
            .where(F.col("payload").isNotNull()))


def parse_payload_fields(payloads: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Pull the nine producer fields out of each payload as text and flag non-object payloads."""
    parsed = payloads.select(*keep, parse_payload_struct(F.col("payload")).alias("__p"))
    return parsed.select(
        *keep,
        F.col("__p.malformed").alias("malformed"),
        *[F.col(f"__p.{name}").alias(name) for name in PAYLOAD_FIELDS],
        present_keys_from_mask(F.col("__p.key_mask")).alias("present_keys"),
    )


def missing_keys(present_keys, required: list[str] = REQUIRED_KEYS):
    return F.array_except(F.array(*[F.lit(k) for k in required]), present_keys)


def check_required_keys(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """For well-formed payloads, which of the seven required keys are absent (null values count as present)."""
    return (parsed.where(~F.col("malformed"))
            .select(*keep, missing_keys(F.col("present_keys")).alias("missing_keys"))
            .withColumn("passes", F.size("missing_keys") == 0))

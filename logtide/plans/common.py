"""Small helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_time(df: DataFrame, col: str) -> dt.datetime | None:
    """The largest value of a timestamp column in UTC, whatever the driver machine's own time zone."""
    micros = df.agg(F.unix_micros(F.max(col)).alias("t")).first()["t"]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)

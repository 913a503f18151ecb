"""Table readers and the fixed schemas of the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logtide.session import ensure_utc

# The sixteen columns of a landed raw event, in storage order.
RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("response_time_ms", T.DoubleType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("is_vpn", T.BooleanType()),
    T.StructField("pipeline_version", T.StringType()),
    T.StructField("processed_at", T.StringType()),
    T.StructField("lane", T.StringType()),
    T.StructField("is_bot", T.IntegerType()),
    T.StructField("rejection_reason", T.StringType()),
])

HOUR_PARTITIONS = ["year", "month", "day", "hour"]

# Raw table as read back: event columns plus zero-padded arrival-hour partition values as text.
RAW_TABLE_SCHEMA = T.StructType(
    RAW_EVENT_SCHEMA.fields + [T.StructField(p, T.StringType()) for p in HOUR_PARTITIONS]
)

LOG_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("relay", T.StringType()),
    T.StructField("line", T.StringType()),
])

# The nine fields every producer writes into a payload, in payload order.
PAYLOAD_FIELDS = [
    "timestamp", "method", "endpoint", "status_code", "response_time_ms",
    "user_id", "ip", "session_id", "user_agent",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (and pin the session to UTC, in which all jobs compute)."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def table_stream_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """The folder that a stream over the table ``name`` follows, and the file name to look for there.

    A table stored as a folder of files is followed as a whole; one stored as a single file is looked up beside the others.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return table_path(base_dir, name), None
    return base_dir, f"{name}.parquet"


def _stream_reader(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None,
                   file_glob: str | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader


def read_raw_events(spark: SparkSession, path: str, stream: bool = False,
                    max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Read a landed raw table (a file or a ``year=/month=/day=/hour=`` tree) with its fixed schema.

    Giving the schema keeps partition values such as ``hour=01`` as the text '01'
    instead of letting partition inference turn them into integers.
    """
    ensure_utc(spark)
    if stream:
        return _stream_reader(spark, RAW_TABLE_SCHEMA, max_files_per_trigger, file_glob).parquet(path)
    return spark.read.schema(RAW_TABLE_SCHEMA).parquet(path)


def read_log_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                          file_glob: str | None = None) -> DataFrame:
    """Follow a folder of collector log-line Parquet files (those matching ``file_glob``) as a stream."""
    ensure_utc(spark)
    return _stream_reader(spark, LOG_LINE_SCHEMA, max_files_per_trigger, file_glob).parquet(path)

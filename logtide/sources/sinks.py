"""Idempotent writers for the event tables.

Tables are partitioned by zero-padded arrival hour (``year=/month=/day=/hour=``)
and, at the leaf, by the batch that wrote them. Writes use dynamic partition
overwrite, so a replayed batch replaces exactly the partitions it wrote before
and never duplicates rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.columns import hour_partition_values
from logtide.sources.tables import HOUR_PARTITIONS

# Microsecond timestamps in JSON files (the default format keeps only milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _dynamic(writer):
    return writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")


def _range_spread(df: DataFrame, keys: list) -> DataFrame:
    """Range-partition rows by ``keys`` so each task writes a contiguous slice.

    Without it every task would write one file per partition value it holds
    (tasks x hours small files); with it a task holds few partition values and
    a busy value is still split across several tasks by the sampled ranges.
    """
    return df.repartitionByRange(*keys)


def _counted(df: DataFrame, rows: Observation | None) -> DataFrame:
    return df if rows is None else df.observe(rows, F.count(F.lit(1)).alias("rows"))


def write_hour_partitioned(df: DataFrame, path: str, time_col: str | None = None, batch_id: int | None = None,
                           fmt: str = "parquet", rows: Observation | None = None) -> None:
    """Write ``df`` under ``year=/month=/day=/hour=`` (from ``time_col`` when given) and ``batch_id=``.

    ``rows`` counts what is written, on the way to the files.
    """
    out = df
    if time_col is not None:
        # The hash splits rows that share one time, as all rows of a micro-batch may.
        row = F.xxhash64(*[F.col(c) for c in df.columns])
        out = _range_spread(out.withColumns(hour_partition_values(F.col(time_col))), [F.col(time_col), row])
    else:
        out = _range_spread(out, [*HOUR_PARTITIONS, F.xxhash64(*[F.col(c) for c in out.columns])])
    parts = list(HOUR_PARTITIONS)
    if batch_id is not None:
        out = out.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        parts.append("batch_id")
    writer = _dynamic(_counted(out, rows).write.partitionBy(*parts)).format(fmt)
    if fmt == "json":
        writer = writer.option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("ignoreNullFields", "false")
    writer.save(path)


def read_hour_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """Read an hour-partitioned table keeping partition values as zero-padded text."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("recursiveFileLookup", "false")
    df = reader.load(path) if schema is not None else _read_text_partitions(spark, path, fmt)
    return df


def _read_text_partitions(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    # Infer the data columns, then declare every partition column as text so '01' stays '01'.
    data = spark.read.format(fmt).option("basePath", path).load(path)
    parts = [c for c in data.columns if c in HOUR_PARTITIONS or c in ("batch_id", "stage")]
    fields = [f for f in data.schema.fields if f.name not in parts]
    schema = T.StructType(fields + [T.StructField(p, T.LongType() if p == "batch_id" else T.StringType())
                                    for p in parts])
    return spark.read.format(fmt).schema(schema).load(path)


def append_hour_partitioned(df: DataFrame, path: str, batch_id: int) -> None:
    """Add rows that carry their hour to an hour-partitioned table, next to all that it holds."""
    out = _range_spread(df, [*HOUR_PARTITIONS, F.xxhash64(*df.columns)]).withColumn("batch_id", F.lit(batch_id).cast("long"))
    out.write.mode("append").partitionBy(*HOUR_PARTITIONS, "batch_id").parquet(path)


def write_dead_letters(df: DataFrame, path: str, batch_id: int | None = None, rows: Observation | None = None) -> None:
    """Write dead letters partitioned by stage (a handful of values, so each task writes few files)."""
    out = df
    parts = ["stage"]
    if batch_id is not None:
        out = out.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        parts.append("batch_id")
    _dynamic(_counted(out, rows).write.partitionBy(*parts)).parquet(path)


DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("stage", T.StringType()),
])


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(path).select(
        "line_id", "received_at", "stage", "reason", "payload")


def processing_time(spark: SparkSession, out_dir: str, batch_id: int) -> dt.datetime:
    """When a batch was first processed: recorded before it writes anything, so that a rerun finds the same hour."""
    path = f"{out_dir}/_processed/batch_id={int(batch_id)}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.range(1).select(F.unix_micros(F.current_timestamp()).alias("micros")).write.mode("overwrite").parquet(path)
    micros = spark.read.schema("micros long").parquet(path).first()["micros"]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def upsert_new_keys(rows: DataFrame, path: str, key: str) -> None:
    """Merge rows into a keyed Parquet table whose rows never change once written.

    Keys are content-derived, so an existing key already holds the same values:
    only keys not yet in the table are appended, and replaying a batch writes
    nothing. Only the key column of the table is read for the anti join.
    """
    spark = rows.sparkSession
    new = rows.dropDuplicates([key])
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select(key)
        new = new.join(existing, key, "left_anti")
    new.write.mode("append").parquet(path)

"""Data-set file inventory and Parquet footer schemas read from storage.

These produce the two inputs the monitors work from: a listing
(``dataset, key, modified_at, size, records``) and footer columns
(``key, column_name, type_name``).
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship this module's code with the tasks so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOOTER_SCHEMA = "key string, column_name string, type_name string, records long"


def file_inventory(spark: SparkSession, root: str, datasets: list[str]) -> DataFrame:
    """List the files under ``root/<dataset>/`` with size and modification time.

    Uses the ``binaryFile`` source without selecting ``content``, so only file
    metadata is read; listing runs on the cluster for large trees.
    """
    parts = []
    for ds in datasets:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(f"{root.rstrip('/')}/{ds}")
                 .select("path", "length", "modificationTime"))
        rel = relative_key(F.col("path"), [ds])
        parts.append(files.select(rel.alias("key"), F.lit(ds).alias("dataset"),
                                  F.col("modificationTime").alias("modified_at"),
                                  F.col("length").alias("size"),
                                  F.lit(None).cast("long").alias("records")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(~F.col("key").rlike(r"(^|/)[._]"))


def _type_name(arrow_type) -> str:
    import pyarrow as pa
    if pa.types.is_string(arrow_type) or pa.types.is_large_string(arrow_type):
        return "string"
    if pa.types.is_boolean(arrow_type):
        return "bool"
    return str(arrow_type)


def relative_key(path, datasets: list[str]):
    """The part of a file path from its data-set folder on (``raw/year=.../file``)."""
    names = "|".join(datasets)
    return F.regexp_extract(path, rf"/(({names})/.*)$", 1)


def _open_storage(path: str):
    """File system and path within it of a file named as Spark names it: a local path, or scheme, host and path."""
    from pyarrow import fs
    scheme, host, name = re.fullmatch(r"(?:([a-z][a-z0-9+.-]*):(?://([^/]*))?)?(.*)", path, re.DOTALL).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), name
    storage, base = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host or 'default'}/")
    return storage, f"{base.rstrip('/')}{name}"


def parquet_footer_columns(paths: DataFrame, path_col: str = "path", datasets: list[str] | None = None) -> DataFrame:
    """One row per column of each Parquet file, read from the file footer only (no data pages).

    With ``datasets``, keys are made relative to the data-set folder so they
    match :func:`file_inventory` keys.
    """
    def read_footers(batches):
        import pyarrow.parquet as pq
        for pdf in batches:
            rows = []
            for path in pdf[path_col]:
                storage, name = _open_storage(path)
                meta = pq.read_metadata(name, filesystem=storage)
                for field in meta.schema.to_arrow_schema():
                    rows.append((path, field.name, _type_name(field.type), meta.num_rows))
            yield pd.DataFrame(rows, columns=["key", "column_name", "type_name", "records"])

    footers = paths.select(path_col).mapInPandas(read_footers, FOOTER_SCHEMA)
    if datasets:
        footers = footers.withColumn("key", relative_key(F.col("key"), datasets))
    return footers


def footers_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and column types of each arrival hour of a partitioned Parquet table, from file footers only.

    Where files of an hour disagree on a column's type, the alphabetically first type is given.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(root).select("path"))
    hour = ["year", "month", "day", "hour"]
    footers = parquet_footer_columns(files).withColumns({p: F.regexp_extract("key", f"/{p}=([^/]*)/", 1) for p in hour})
    sizes = (footers.groupBy(*hour, "key").agg(F.max("records").alias("records"))
             .groupBy(*hour).agg(F.count("*").alias("files"), F.sum("records").alias("rows")))
    types = (footers.groupBy(*hour, "column_name").agg(F.min("type_name").alias("type_name"))
             .groupBy(*hour).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "type_name"))).alias("columns")))
    return sizes.join(types, hour)

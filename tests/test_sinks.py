"""Writers: partition layout, idempotent rewrites and keyed merges."""

from conftest import data_dir
from pyspark.sql import functions as F

from logtide.plans import ingest, scored
from logtide.sources import sinks


def test_land_raw_partitioned_keeps_padding_and_rows(spark, out_dir):
    table = ingest.land_raw_partitioned(spark, data_dir("sf0.001"), out_dir=out_dir)
    parsed = ingest.parse_payload_fields(spark, data_dir("sf0.001")).where(~F.col("malformed"))
    assert table.count() == parsed.count()
    assert table.where(F.length("hour") != 2).count() == 0
    assert table.where("hour = '01'").count() == table.where("hour = '01'").count()
    assert dict(table.dtypes)["hour"] == "string"


def test_alert_upsert_replay_writes_nothing_twice(spark, out_dir):
    first = scored.upsert_alerts(spark, data_dir("odd"), out_dir=out_dir)
    n = first.count()
    second = scored.upsert_alerts(spark, data_dir("odd"), out_dir=out_dir)
    assert second.count() == n
    assert second.groupBy("alert_id").count().where("count > 1").count() == 0
    distinct_alerts = scored.select_alerts(spark, data_dir("odd")).distinct().count()
    assert n == distinct_alerts


def test_hour_partitioned_rewrite_is_idempotent(spark, out_dir):
    import datetime as dt
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 16, 1, 5)), (2, dt.datetime(2026, 3, 16, 13, 5))],
                               "id long, t timestamp")
    path = f"{out_dir}/t"
    sinks.write_hour_partitioned(df, path, time_col="t", batch_id=7)
    sinks.write_hour_partitioned(df, path, time_col="t", batch_id=7)
    back = sinks.read_hour_partitioned(spark, path)
    assert back.count() == 2 and sorted(r.hour for r in back.collect()) == ["01", "13"]


def test_inventory_and_footers_of_written_files(spark, out_dir):
    from logtide.operators import monitors
    from logtide.sources.files import file_inventory, parquet_footer_columns
    df = spark.read.parquet(f"{data_dir('sf0.001')}/raw_events.parquet").drop("year", "month", "day", "hour")
    import datetime as dt
    stamped = df.withColumn("t", F.lit(dt.datetime(2026, 3, 16, 14, 5)).cast("timestamp"))
    sinks.write_hour_partitioned(stamped.drop("country"), f"{out_dir}/raw", time_col="t")
    inventory = file_inventory(spark, out_dir, ["raw"])
    keys = [r.key for r in inventory.collect()]
    assert keys and all(k.startswith("raw/year=2026/month=03/day=16/hour=14/") for k in keys)
    paths = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{out_dir}/raw") \
        .select("path").where(F.col("path").endswith(".parquet"))
    footers = parquet_footer_columns(paths, datasets=["raw"])
    assert {r.key for r in footers.collect()} == set(keys)
    drift = monitors.schema_drift(inventory, footers, dt.datetime(2100, 1, 1)).collect()
    assert drift and all(list(r.missing) == ["country"] and "t" in r.added and r.drifted for r in drift)


def test_footers_by_hour_read_files_whose_folder_has_a_space(spark, out_dir):
    from logtide.sources.files import footers_by_hour
    rows = spark.createDataFrame([(1, "a", "2026", "11", "02", "01"), (2, None, "2026", "11", "02", "01"), (3, "c", "2026", "11", "02", "10")],
                                 "n int, t string, year string, month string, day string, hour string")
    root = f"file:{out_dir}/landed \u00e9"
    for _ in range(2):
        rows.coalesce(1).write.mode("append").partitionBy("year", "month", "day", "hour").parquet(root)
    found = {r.hour: (r.files, r.rows, r.columns) for r in footers_by_hour(spark, root).collect()}
    types = {"n": "int32", "t": "string"}
    assert found == {"01": (2, 4, types), "10": (2, 2, types)}

"""Follow collector log lines as a checkpointed stream and deliver each line once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.sources.tables import LOG_LINE_SCHEMA, read_log_lines_stream


def tail_log_lines(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   timeout_seconds: float | None = None, file_glob: str | None = None) -> DataFrame:
    """Copy new log-line files from ``source`` to the Parquet table ``sink``.

    The file source records which files each batch read in the checkpoint and
    the file sink commits each batch in its own log, so a restart resumes after
    the last committed batch: nothing is lost and nothing is written twice.
    Returns the sink table as read back.
    """
    lines = read_log_lines_stream(spark, source, max_files_per_trigger, file_glob)
    writer = lines.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start(sink)
    query.awaitTermination(timeout_seconds)
    if not available_now:
        query.stop()
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(sink)

"""Prepare a document corpus for language-model training, stage by stage.

``run(spark, data_dir)`` reads ``documents`` from a folder of Parquet tables and returns packed training sequences.
Each stage works on what the one before kept. In between, results are written under the session's checkpoint
folder, so that a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.llm import stages
from logtide.llm.batches import table, written

STAGES = [
    ("drop toxic documents", stages.drop_toxic),
    ("keep one of each near-duplicate group", stages.drop_near_duplicates),
    ("drop benchmark contamination", stages.drop_contaminated),
    ("redact secrets", stages.redact_secrets),
    ("pack training sequences", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, data_dir), f"stage-{number}")
    return docs

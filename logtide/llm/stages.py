"""Stages of the corpus pipeline: each takes the documents that the stage before kept and returns those it keeps.

All but the last return the columns they were given, whatever their names. Only what a stage rejects changes or goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.batches import crc_fold, table, written
from logtide.llm.decontamination import find_passages, hit_words
from logtide.llm.jaccard import near_duplicates
from logtide.llm.packing import pack_documents
from logtide.llm.secrets import scan_secrets
from logtide.llm.toxicity import fit_toxicity, score_toxicity


def sealed(docs: DataFrame, *beside: str) -> DataFrame:
    """The texts, the columns ``beside`` them, and all others in one struct, out of reach of an operator's new columns."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("document"), "text", *beside)


def opened(found: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that were sealed, in their order."""
    return found.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects at the threshold of their language."""
    labels = table(spark, data_dir, "labels").where(F.coalesce(crc_fold("doc_id", 4) != 2, F.lit(False)))
    scored = score_toxicity(sealed(docs, "lang"), fit_toxicity(docs, labels), language="lang")
    return opened(scored.where(~F.col("is_toxic")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, or any of several with that id.

    Documents without words stay. Rows are told apart by a number of their own, so ids may be null or repeated.
    """
    rows = written(sealed(docs).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows.select("row", "text"), key="row").where("n_shingles > 0").select("row", "component_id")
    ids = rows.select("row", F.col("document")["doc_id"].alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"]
    members = written(groups.join(ids, "row"), "group-members")
    kept = members.groupBy("component_id").agg(first.alias("kept"))
    extra = members.join(kept, "component_id").where("row <> kept").select("row")
    return opened(rows.join(extra, "row", "left_anti"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = find_passages(sealed(docs), table(spark, data_dir, "benchmark"))
    return opened(found.where((F.size("passages") == 0) | (20 * hit_words() < F.col("n_words"))), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and set ``n_chars`` of those texts anew; no document goes."""
    scanned = scan_secrets(sealed(docs))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        scanned = scanned.withColumn("document", F.when(F.size("secrets") > 0, F.col("document").withField("n_chars", length)).otherwise(F.col("document")))
    return opened(scanned.withColumn("text", F.col("redacted")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the token ids of every document in training sequences."""
    return pack_documents(docs)

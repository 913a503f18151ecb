"""Corpus jobs: each takes a session and the folder of the corpus tables and returns one row per document, piece or page."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.batches import crc_fold, table
from logtide.llm.decontamination import find_passages, hit_words
from logtide.llm.infill import fill_in_middle, restored
from logtide.llm.jaccard import near_duplicates
from logtide.llm.language import fit_languages, identify_languages
from logtide.llm.packing import pack_documents
from logtide.llm.ppm import score_texts
from logtide.llm.quality import fit_quality, rate_quality
from logtide.llm.repeats import find_repeats
from logtide.llm.secrets import scan_secrets
from logtide.llm.simhash import simhash_groups
from logtide.llm.toxicity import DECISION, fit_toxicity, score_toxicity
from logtide.llm.warc import assemble_captures, read_records, write_archives
from logtide.session import checkpoint_root


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic is each document? Learned from the labelled documents outside the held-out quarter."""
    docs = table(spark, data_dir, "documents")
    fold = F.coalesce(crc_fold("doc_id", 4) == 2, F.lit(False))
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~fold))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", fold.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= DECISION).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each piece of each document lie in the training sequences of 2048 tokens?"""
    return pack_documents(table(spark, data_dir, "documents"), with_ids=False)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold credentials, of which kind, and where?"""
    scanned = scan_secrets(table(spark, data_dir, "documents").select("doc_id", "text"), with_redacted=False)

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return scanned.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                          F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat benchmark items? One is contaminated if passages make up a twentieth of its words."""
    found = find_passages(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    counted = found.select("doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                           F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least three quarters of their five-word shingles, directly or by way of others?"""
    return near_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document in? Learned from the labelled documents outside the held-out quarter."""
    docs = table(spark, data_dir, "documents")
    fold = F.coalesce(crc_fold("doc_id", 4) == 2, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~fold)))
    return found.select("doc_id", fold.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"), "is_ambiguous")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth training on? Too short or repetitive ones fail outright, others if they are unlike trusted text."""
    docs = table(spark, data_dir, "documents")
    rated = rate_quality(docs.select("doc_id", "text"), fit_quality(docs, table(spark, data_dir, "labels")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rated.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("resembles_trusted")).drop("text", "resembles_trusted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable is each document under models of the training documents, all but a held-out seventh?"""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    fold = F.coalesce(crc_fold("doc_id", 7) == 2, F.lit(False))
    scored = score_texts(docs, docs.where(~fold))
    return scored.select("doc_id", fold.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         F.col("word_log_probability").alias("base_score"), F.col("log_probability").alias("score"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What do web archives of the pages hold? Writes them, reads them back and describes the capture of each page."""
    path = f"{checkpoint_root(spark)}/logtide/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, data_dir, "pages"), path)
    captures = assemble_captures(read_records(spark, path, with_payload=False))
    page = F.regexp_extract(F.decode("metadata.payload", "utf-8"), r"page: (-?\d+)", 1)
    return captures.select(page.cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
                           F.regexp_extract("response.refers_to", r"capture:(-?\d+):", 1).try_cast("long").alias("refers_to"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of 50 bytes from earlier ones, and what is left of it?"""
    found = find_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How is each document cut and rearranged to train filling in the middle? With digests of its new text and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have SimHash fingerprints at most two bits apart, directly or by way of others?"""
    found = simhash_groups(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

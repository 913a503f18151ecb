"""Document quality: text statistics, and a likelihood ratio between trusted text and the raw corpus.

Hashed byte 4-grams of trusted documents and of the whole corpus give two multinomials. A document's mean log ratio
of the two says which it resembles; it is kept if that reaches a fixed threshold, so equal texts always share a fate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.batches import with_text_columns
from logtide.llm.text import NOT_SPACE, Chunk, SpanHasher, byte_class, byte_ngrams, split_words, sum_per_text, text_chunks, window_hashes

SIZE, BITS = 4, 16
SYMBOLS = byte_class(*((ord(c), ord(c)) for c in "#*$%&|<>"))
SCORE_BUCKETS = 256  # for each unit of the score
WINDOW = 8  # words in a passage that counts as repeated
STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Group number of each (owner, hash), and the size of every group."""
    order = np.lexsort((hashes, owner))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (owner[order][1:] != owner[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    sizes = np.diff(np.append(np.flatnonzero(fresh), len(order)))
    times = np.empty(len(order), np.int64)
    times[order] = np.repeat(sizes, sizes)
    return times


def text_statistics(chunk: Chunk) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, lines that repeat an earlier one, and words in repeated passages."""
    words = split_words(chunk, NOT_SPACE, lower=False)
    leading = NOT_SPACE[chunk.data] & ((chunk.data & 0xC0) != 0x80)  # first bytes of characters
    breaks = np.flatnonzero(chunk.data == ord("\n"))
    starts, ends = breaks[:-1] + 1, breaks[1:]
    used = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[used], ends[used]
    line_owner = np.searchsorted(chunk.starts, starts, "right") - 1
    line_times = _repeats(line_owner, SpanHasher(chunk.data)(starts, ends))
    distinct = np.bincount(line_owner, 1 / np.maximum(line_times, 1), len(chunk))
    passages = window_hashes(words.hashes, WINDOW)
    whole = np.flatnonzero(words.owner[:len(passages)] == words.owner[WINDOW - 1:]) if len(passages) else np.zeros(0, int)
    again = whole[_repeats(words.owner[whole], passages[whole]) > 1]
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    return {"n_words": words.counts, "word_chars": sum_per_text(chunk, leading.astype(np.int64)),
            "n_symbols": sum_per_text(chunk, SYMBOLS[chunk.data].astype(np.int64)),
            "n_dup_lines": np.bincount(line_owner, minlength=len(chunk)) - np.rint(distinct).astype(np.int64),
            "n_repeat_words": np.bincount(words.owner[np.cumsum(cover[:-1]) > 0], minlength=len(chunk))}


@dataclass
class QualityModel:
    log_ratio: np.ndarray  # by bucket
    threshold: float = 0.0


def _gram_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often each bucket occurs in all texts; a task adds up its own counts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                buckets, inside = byte_ngrams(chunk, SIZE, BITS, lower=False)
                total += np.bincount(buckets[inside], minlength=1 << BITS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "times"])

    rows = docs.select(text).mapInArrow(count, "bucket int, times bigint").groupBy("bucket").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(1 << BITS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["times"].to_numpy()
    return counts


def _ratios(model: QualityModel, chunk: Chunk) -> np.ndarray:
    buckets, inside = byte_ngrams(chunk, SIZE, BITS, lower=False)
    total = sum_per_text(chunk, np.where(inside, model.log_ratio[buckets], 0))
    return total / np.maximum(chunk.lengths - SIZE + 1, 1)


def _best_threshold(scored: DataFrame) -> float:
    """The score that best tells labels 1 and 0 apart, halfway between the scores around it; 0 if either label is missing.

    Rows are added up by score, then scores within their bucket and buckets over all, so no task holds all scores.
    """
    by_score = scored.groupBy("_score").agg(F.count_if(F.col("_label") == 1).alias("good"), F.count_if(F.col("_label") == 0).alias("bad"))
    by_score = by_score.withColumn("bucket", F.floor(F.col("_score") * SCORE_BUCKETS)).persist()
    try:
        totals = by_score.groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        good, bad = totals.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
        if not good or not bad:
            return 0.0
        # A threshold above a score gains the rejected rows up to there, and loses the trusted ones.
        gain = (F.col("bad") * F.lit(good) - F.col("good") * F.lit(bad)).alias("gain")
        upto = Window.rowsBetween(Window.unboundedPreceding, 0)
        before = totals.select("bucket", gain).select("bucket", (F.sum("gain").over(upto.orderBy("bucket")) - F.col("gain")).alias("before"))
        within = by_score.select("_score", "bucket", F.sum(gain).over(upto.partitionBy("bucket").orderBy("_score")).alias("within"))
        best = within.join(before, "bucket").select("_score", (F.col("before") + F.col("within")).alias("gain")).orderBy(F.desc("gain"), "_score").first()
        if best["gain"] <= 0:  # nothing is gained by rejecting
            return by_score.agg(F.min("_score")).first()[0]
        above = by_score.where(F.col("_score") > best["_score"]).agg(F.min("_score")).first()[0]
        return float(np.nextafter(best["_score"], np.inf) if above is None else (best["_score"] + above) / 2)
    finally:
        by_score.unpersist()


def fit_quality(docs: DataFrame, labels: DataFrame, *, text: str = "text", key: str = "doc_id", label: str = "quality") -> QualityModel:
    """Learn the ratio from all documents and all labelled ones.

    Rows labelled 1 are the trusted text. The threshold is the score that best tells labels 1 and 0 apart, each
    class weighing the same; it is 0 if either is missing. Without trusted text all ratios are 0.
    """
    marks = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("_label"))
    # Merged, as both sides grow with the corpus: broadcast labels would at some size no longer fit a task.
    trusted = _gram_counts(docs.select(key, text).join(marks.where("_label = 1").hint("merge"), key), text)
    if not trusted.any():
        return QualityModel(np.zeros(1 << BITS))
    raw = _gram_counts(docs, text)
    background = (raw + 1) / (raw.sum() + len(raw))
    model = QualityModel(np.log((trusted + 1000 * background) / (trusted.sum() + 1000) / background))
    # Scores are joined to labels, not texts: only numbers are shuffled.
    scores = with_text_columns(docs.select(key, text), text, "_score double", lambda chunk: {"_score": _ratios(model, chunk)})
    model.threshold = _best_threshold(scores.select(key, "_score").join(marks, key))
    return model


def rate_quality(docs: DataFrame, model: QualityModel, *, text: str = "text") -> DataFrame:
    """Add the text statistics, ``log_ratio`` per 4-gram, and ``resembles_trusted`` to every document.

    Null and short texts have a ratio of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(chunk: Chunk) -> dict:
        ratios = _ratios(shared.value, chunk)
        return text_statistics(chunk) | {"log_ratio": ratios, "resembles_trusted": ratios >= shared.value.threshold}

    return with_text_columns(docs, text, f"{STATISTICS}, log_ratio double, resembles_trusted boolean", compute)

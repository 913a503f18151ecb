"""Language-model scores by prediction by partial matching (PPM).

A trie of byte contexts counts what follows each context in the training documents. A byte seen in the longest context,
five bytes, is coded there; otherwise the coder escapes to contexts of two bytes and fewer, in which the bytes already
ruled out no longer count (exclusion). After its last byte, a text's end is coded like a byte, so that the probabilities of
all texts add up to one. The sum over these events is a text's log-probability.

The short contexts are few whatever the corpus holds (at most 256 ** 3 entries), so every task gets them. The long ones
grow with the corpus and stay a table: tasks get the most frequent, the others are joined to the bytes that need them.
A plain word model runs beside it, its counts split between tasks and a join in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import with_text_columns, written
from logtide.llm.text import LOWER, Chunk, split_words, text_chunks

ORDER = 2  # bytes in the longest of the short contexts
LONG = 5  # bytes in a long context
END = 255  # stands for the end of a text: UTF-8 has no such byte
HEAD_GRAMS = 1 << 21  # most entries of long contexts that are broadcast
SLOT_BITS = 23
HEAD_WORDS = 1 << 19  # words whose counts are broadcast
SHORT_MASK = np.uint64((1 << 8 * (ORDER + 1)) - 1)


def byte_grams(chunk: Chunk) -> np.ndarray:
    """For each byte of the texts in order, and each text's end: the ``LONG`` bytes before it and itself, as one number.

    A text begins as if it followed line breaks. A-Z are lower-cased.
    """
    data = LOWER[chunk.data].astype(np.uint64)
    data[chunk.starts + chunk.lengths] = END
    grams = data.copy()
    for back in range(1, LONG + 1):
        before = np.full(len(data), 10, np.uint64)
        before[back:] = data[:-back]
        for i in range(back):  # the context of a text's first bytes ends at its start
            at = chunk.starts + i
            before[at[i <= chunk.lengths]] = 10
        grams |= before << np.uint64(8 * back)
    return grams[1:]


@dataclass
class Trie:
    """Contexts of one length: their next bytes, and what an escape from the context above leaves here."""

    grams: np.ndarray  # sorted (context, byte) numbers
    cost: np.ndarray  # log10 of each byte's share in its context, entered without exclusions
    counts: np.ndarray
    contexts: np.ndarray  # sorted
    escape: np.ndarray  # log10 of the chance to leave the context, entered without exclusions
    left: np.ndarray  # log10 of what remains in the next shorter context once this one's bytes are excluded
    leave: np.ndarray  # log10 of the chance to leave that one too


def build_tries(grams: np.ndarray, counts: np.ndarray) -> list[Trie]:
    """Tries for contexts of 0 to ORDER bytes, from the longest grams and their counts."""
    levels = []
    for order in range(ORDER + 1):
        own, place = np.unique(grams & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
        levels.append((own, np.bincount(place, counts, len(own))))
    tries: list[Trie] = []
    for order, (own, times) in enumerate(levels):
        contexts, place = np.unique(own >> np.uint32(8), return_inverse=True)
        total, kinds = np.bincount(place, times, len(contexts)), np.bincount(place, minlength=len(contexts))
        whole = total + kinds  # each kind of byte adds one chance to see a new kind
        if order:
            lower = levels[order - 1]
            at = np.searchsorted(lower[0], own & np.uint32((1 << 8 * order) - 1))
            ruled_out = np.bincount(place, lower[1][at], len(contexts))
            shorter = np.searchsorted(tries[-1].contexts, contexts & np.uint32((1 << 8 * (order - 1)) - 1))
            below_total, below_kinds = _sums(tries[-1])
            mass, new = below_total[shorter] - ruled_out, below_kinds[shorter] - kinds
        else:
            mass, new = np.zeros(len(contexts)), 256 - kinds
        remains = np.maximum(mass + new, 1)
        leave = np.where(new > 0, np.log10(np.maximum(new, 1) / remains), 0)
        tries.append(Trie(own, np.log10(times / whole[place]), times, contexts, np.log10(kinds / whole), np.log10(remains), leave))
    return tries


def _sums(trie: Trie) -> tuple[np.ndarray, np.ndarray]:
    place = np.searchsorted(trie.contexts, trie.grams >> np.uint32(8))
    return np.bincount(place, trie.counts, len(trie.contexts)), np.bincount(place, minlength=len(trie.contexts))


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


def gram_costs(tries: list[Trie], grams: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's last byte after the bytes before it."""
    place, found = _find(tries[ORDER].grams, grams)
    cost = np.zeros(len(grams))
    cost[found] = tries[ORDER].cost[place[found]]
    open_ = np.flatnonzero(~found)
    if not len(open_):
        return cost
    left = np.full(len(open_), -1.0)  # log10 of the mass in the context at hand; negative before any escape
    leave = np.zeros(len(open_))
    for order in range(ORDER, -1, -1):
        trie, own = tries[order], grams[open_] & np.uint32((1 << 8 * (order + 1)) - 1)
        place, found = _find(trie.grams, own)
        excluded = left >= 0
        if found.any():
            plain = found & ~excluded
            cost[open_[plain]] += trie.cost[place[plain]]
            reduced = found & excluded
            cost[open_[reduced]] += np.log10(trie.counts[place[reduced]]) - left[reduced]
        context, known = _find(trie.contexts, own >> np.uint32(8))
        go = ~found & known
        cost[open_[go]] += np.where(excluded[go], leave[go], trie.escape[context[go]])
        left[go] = trie.left[context[go]]
        leave[go] = trie.leave[context[go]]
        open_, left, leave = open_[~found], left[~found], leave[~found]
    cost[open_] -= np.where(left >= 0, left, np.log10(256))  # any byte the training text never has
    return cost


@dataclass
class Head:
    """The most frequent long contexts: every byte seen after them, and what an escape from them costs."""

    grams: np.ndarray  # sorted (context, byte) numbers
    cost: np.ndarray  # log10 of each byte's share in its context
    contexts: np.ndarray  # sorted
    escape: np.ndarray

    @cached_property
    def _slots(self) -> np.ndarray:
        """For each hash, the place of one gram that has it."""
        slots = np.zeros(1 << SLOT_BITS, np.int32)
        slots[_slot(self.grams)] = np.arange(len(self.grams), dtype=np.int32)
        return slots

    def _find_grams(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``_find``; most grams are where their hash points, and only the others take a search."""
        if not len(self.grams):
            return _find(self.grams, grams)
        place = self._slots[_slot(grams)]
        found = self.grams[place] == grams
        rest = np.flatnonzero(~found)
        place[rest], found[rest] = _find(self.grams, grams[rest])
        return place, found

    def costs(self, tries: list[Trie], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each gram's last byte, and whether its context is not here. There, the
        probability is that of the short contexts alone."""
        place, found = self._find_grams(grams)
        cost = np.zeros(len(grams))
        cost[found] = self.cost[place[found]]
        rest = np.flatnonzero(~found)
        place, known = _find(self.contexts, grams[rest] >> np.uint64(8))
        cost[rest] = short_costs(tries, grams[rest])
        cost[rest[known]] += self.escape[place[known]]
        absent = np.zeros(len(grams), bool)
        absent[rest[~known]] = True
        return cost, absent


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def short_costs(tries: list[Trie], grams: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's last byte after the last ``ORDER`` bytes before it."""
    own, place = np.unique(grams & SHORT_MASK, return_inverse=True)
    return gram_costs(tries, own.astype(np.uint32))[place]


def _counted(docs: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """Counts of (kind, key): kind 0 for byte grams, 1 for word hashes. Tasks add up their batches first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {0: [], 1: []}
            for chunk in text_chunks(batch.column(0)):
                found[0].append(np.unique(byte_grams(chunk), return_counts=True))
                found[1].append(np.unique(split_words(chunk).hashes, return_counts=True))
            for kind, parts in found.items():
                if parts:
                    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                    times = np.bincount(place, np.concatenate([t for _, t in parts]), len(keys)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(times)],
                                                     ["kind", "key", "times"])

    rows = docs.select(text).mapInArrow(count, "kind int, key bigint, times bigint")
    counts = written(rows.groupBy("kind", "key").agg(F.sum("times").alias("times")), "corpus-counts")
    return counts.where("kind = 0").drop("kind"), counts.where("kind = 1").drop("kind")


def _long_contexts(grams: DataFrame, tries: Broadcast) -> DataFrame:
    """One row per long context: how often it occurs, log10 of each following byte's share, and of the escape."""
    def with_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = 10 ** short_costs(tries.value, batch.column("key").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(share)], ["key", "times", "short"])

    followed = F.map_from_entries(F.collect_list(F.struct(F.col("key").bitwiseAND(255).cast("int"), "times")))  # 256 bytes at most
    found = (grams.select("key", "times").mapInArrow(with_short, "key bigint, times bigint, short double")
             .groupBy(F.shiftright("key", 8).alias("context"))
             .agg(F.sum("times").alias("total"), F.count("*").alias("kinds"), F.sum("short").alias("ruled_out"), followed.alias("followed")))
    whole = F.col("total") + F.col("kinds")
    escape = F.log10(F.col("kinds") / whole) - F.log10(F.greatest(1 - F.col("ruled_out"), F.lit(1e-12)))
    return written(found.select("context", "total", "kinds", escape.alias("escape"),
                                F.transform_values("followed", lambda _, times: F.log10(times / whole)).alias("costs")), "long-contexts")


def _head(contexts: DataFrame, most: int) -> Head:
    """The contexts of the highest frequency classes that together have at most ``most`` entries."""
    level = F.floor(4 * F.log2("total"))
    cut, entries = None, 0
    for row in sorted(contexts.groupBy(level.alias("level")).agg(F.sum("kinds").alias("entries")).collect(), reverse=True):  # 256 rows at most
        entries += row["entries"]
        if entries > most:
            break
        cut = row["level"]
    top = contexts.where(level >= cut if cut is not None else F.lit(False))
    known = top.select("context", "escape").toArrow().sort_by("context")
    grams = top.select("context", F.explode("costs").alias("byte", "cost")).select((F.col("context") * 256 + F.col("byte")).alias("gram"), "cost")
    grams = grams.toArrow().sort_by("gram")
    return Head(grams["gram"].to_numpy().view(np.uint64), grams["cost"].to_numpy(), known["context"].to_numpy().view(np.uint64), known["escape"].to_numpy())


def score_texts(docs: DataFrame, training: DataFrame, *, text: str = "text", head_grams: int = HEAD_GRAMS) -> DataFrame:
    """Add the log10 probability of every text under PPM and under a smoothed word model, both of ``training``.

    New columns: ``log_probability`` (PPM), ``word_log_probability``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that the training texts have) and ``train_tokens``. A null text is empty: it has just its end. Word
    probabilities are (count + 1) / (tokens + distinct tokens + 1). ``head_grams`` bounds what tasks hold of the
    long contexts; it moves work between them and a join and does not change a score.
    """
    context = docs.sparkSession.sparkContext
    grams, words = _counted(training, text)
    short = grams.groupBy(F.col("key").bitwiseAND(int(SHORT_MASK)).alias("key")).agg(F.sum("times").alias("times")).toArrow()
    tries = context.broadcast(build_tries(short["key"].to_numpy().astype(np.uint32), short["times"].to_numpy().astype(np.float64)))
    contexts = _long_contexts(grams, tries)
    ends = training.count()
    total = words.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    tokens, distinct = total["n"] + ends, total["v"] + (ends > 0)
    top = words.orderBy(F.desc("times"), "key").limit(HEAD_WORDS).toArrow().sort_by("key")
    head = context.broadcast((_head(contexts, head_grams), top["key"].to_numpy(), top["times"].to_numpy()))

    def compute(chunk: Chunk) -> dict:
        long, keys, times = head.value
        events = chunk.lengths + 1  # bytes and one end
        grams = byte_grams(chunk)
        costs, absent = long.costs(tries.value, grams)
        sums = np.add.reduceat(np.where(absent, 0, costs), np.cumsum(events) - events)
        open_ = np.flatnonzero(absent)
        holder = np.repeat(np.arange(len(chunk), dtype=np.uint64), events)[open_]
        own, first, times_open = np.unique((holder << np.uint64(8 * (LONG + 1))) | grams[open_], return_index=True, return_counts=True)
        open_ = open_[first]  # what a text repeats is looked up once
        cuts = np.searchsorted(own >> np.uint64(8 * (LONG + 1)), np.arange(1, len(chunk), dtype=np.uint64))
        own = split_words(chunk)
        place, found = _find(keys, own.hashes.view(np.int64))
        weight = np.where(found, np.log10(times[place] + 1.0), 0) if len(keys) else np.zeros(len(place))
        rare = np.bincount(own.owner[~found], minlength=len(chunk))
        return {"log_probability": sums, "n_tokens": own.counts + 1, "_weight": np.bincount(own.owner, weight, len(chunk)),
                "_known": np.bincount(own.owner[found], minlength=len(chunk)),
                "_rare": np.split(own.hashes[~found].view(np.int64), np.cumsum(rare)[:-1]),
                "_grams": np.split(grams[open_].view(np.int64), cuts), "_short": np.split(costs[open_], cuts), "_times": np.split(times_open.astype(np.int32), cuts)}

    ddl = "log_probability double, n_tokens bigint, _weight double, _known bigint, _rare array<bigint>, _grams array<bigint>, _short array<double>, _times array<int>"
    scored = written(with_text_columns(docs, text, ddl, compute).withColumn("_row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("_row", F.explode("_rare").alias("key")).join(words, "key")
    rare = rare.groupBy("_row").agg(F.sum(F.log10(F.col("times") + 1)).alias("_more"), F.count("*").alias("_also"))
    open_ = scored.select("_row", F.explode(F.arrays_zip("_grams", "_short", "_times")).alias("at")).select("_row", "at.*")
    open_ = open_.withColumn("context", F.shiftright("_grams", 8)).join(contexts, "context", "left")
    cost = F.coalesce(F.element_at("costs", F.col("_grams").bitwiseAND(255).cast("int")), F.col("_short") + F.coalesce("escape", F.lit(0.0)))
    open_ = open_.groupBy("_row").agg(F.sum(F.col("_times") * cost).alias("_long"))
    joined = scored.drop("_rare", "_grams", "_short", "_times").join(rare, "_row", "left").join(open_, "_row", "left")
    weight = F.col("_weight") + F.coalesce("_more", F.lit(0.0)) + float(np.log10(ends + 1.0))
    return (joined.withColumn("word_log_probability", weight - F.col("n_tokens") * float(np.log10(tokens + distinct + 1.0)))
            .withColumn("log_probability", F.col("log_probability") + F.coalesce("_long", F.lit(0.0)))
            .withColumn("n_known", F.col("_known") + F.coalesce("_also", F.lit(0)) + int(ends > 0))
            .withColumn("train_tokens", F.lit(tokens).cast("long")).drop("_row", "_weight", "_known", "_more", "_also", "_long"))

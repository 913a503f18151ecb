"""Finding benchmark passages in training documents.

A benchmark item is a set of phrases: its windows of 13 words, or the whole item if it is shorter. Words that
no phrase uses can be in no occurrence, so each shard of documents is first reduced to its stretches of phrase
words. An FM-index of the stretches then finds all phrases by backward search, and the words they cover
become spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import with_text_columns
from logtide.llm.fmindex import FMIndex
from logtide.llm.text import ALPHANUMERIC, Chunk, split_words, text_chunks

SHARD_WORDS = 1 << 20
FOUND = "array<struct<first: bigint, last: bigint, start: bigint, stop: bigint>>"


@dataclass
class PhraseSet:
    vocabulary: np.ndarray  # sorted word hashes; word i of the list is symbol i + 1
    phrases: dict[int, np.ndarray]  # length -> phrases of that length, one a row
    items: dict[int, list[list[str]]]  # length -> the ids of the items that hold each phrase


def phrase_set(items: pa.Table, width: int) -> PhraseSet:
    """Distinct phrases of a table of (id, text) items."""
    sequences, names = [], []
    at = 0
    ids = items.column(0).to_pylist()
    for column in items.column(1).chunks:
        for chunk in text_chunks(column):
            words = split_words(chunk, ALPHANUMERIC)
            sequences += np.split(words.hashes, np.cumsum(words.counts)[:-1])
            names += ids[at:at + len(chunk)]
            at += len(chunk)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *sequences]))
    holders: dict[int, dict[bytes, set[str]]] = {}
    for name, sequence in zip(names, sequences, strict=True):
        size = min(width, len(sequence))
        symbols = np.searchsorted(vocabulary, sequence) + 1
        for window in np.lib.stride_tricks.sliding_window_view(symbols, size) if size else ():
            holder = holders.setdefault(size, {}).setdefault(window.tobytes(), set())
            if name is not None:
                holder.add(str(name))
    return PhraseSet(vocabulary, {n: np.frombuffer(b"".join(own), np.int64).reshape(-1, n) for n, own in holders.items()},
                     {n: [sorted(x) for x in own.values()] for n, own in holders.items()})


@dataclass
class _Stretches:
    """Runs of phrase words, each followed by a separator, and where each word stands."""

    symbols: np.ndarray
    row: np.ndarray  # of the batch
    word: np.ndarray  # number of the word in its document
    start: np.ndarray  # byte offsets in the document
    stop: np.ndarray


def _stretches(chunk: Chunk, phrases: PhraseSet, row: int, shortest: int) -> tuple[_Stretches, np.ndarray]:
    words = split_words(chunk, ALPHANUMERIC)
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), max(0, len(phrases.vocabulary) - 1))
    known = phrases.vocabulary[place] == words.hashes if len(phrases.vocabulary) else np.zeros(len(place), bool)
    fresh = np.ones(len(known), bool)
    fresh[1:] = ~known[1:] | ~known[:-1] | (words.owner[1:] != words.owner[:-1])
    run = np.cumsum(fresh) - 1
    kept = np.flatnonzero(known & (np.bincount(run, minlength=1)[run] >= shortest)) if len(run) else run
    ends = np.flatnonzero(np.diff(run[kept], append=-1)) + 1
    first_word = np.cumsum(words.counts) - words.counts
    owner = words.owner[kept]
    columns = (place[kept] + 1, owner + row, kept - first_word[owner], words.starts[kept] - chunk.starts[owner], words.ends[kept] - chunk.starts[owner])
    return _Stretches(*(np.insert(c, ends, 0) for c in columns)), words.counts


def _occurrences(shard: _Stretches, phrases: PhraseSet) -> Iterator[tuple[np.ndarray, np.ndarray, int, list[list[str]]]]:
    """For each phrase length: which phrases occur, at which positions of the shard."""
    index = FMIndex(shard.symbols)
    for size, own in phrases.phrases.items():
        found, low, high = index.search(own)
        times = high - low
        rows = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        yield np.repeat(found, times), index.locate(rows), size, phrases.items[size]


def _hits(shard: _Stretches, phrases: PhraseSet) -> dict[int, tuple[list[dict], list[str]]]:
    """Merged spans and item ids of each document with an occurrence."""
    covered = np.zeros(len(shard.symbols) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for found, positions, size, names in _occurrences(shard, phrases):
        np.add.at(covered, positions, 1)
        np.add.at(covered, positions + size, -1)
        pairs = np.unique(np.stack([shard.row[positions], found], 1), axis=0)
        for row, phrase in pairs.tolist():
            items.setdefault(row, set()).update(names[phrase])
    hit = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
    spans: dict[int, list[dict]] = {}
    for part in np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1) if len(hit) else ():
        a, b = part[0], part[-1]
        spans.setdefault(int(shard.row[a]), []).append({"first": int(shard.word[a]), "last": int(shard.word[b]),
                                                        "start": int(shard.start[a]), "stop": int(shard.stop[b])})
    return {row: (own, sorted(items[row])) for row, own in spans.items()}


def find_passages(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text",
                  width: int = 13, most_items: int = 20_000) -> DataFrame:
    """Add ``n_words``, ``passages`` and ``items`` to every document.

    ``passages`` are the merged spans that occurrences cover: first and last word, and byte offsets (end
    exclusive) in the UTF-8 text. ``items`` lists the ids of the benchmark items found, sorted as strings. An
    item without an id still marks passages; a null text has no words. The benchmark is broadcast in blocks of
    about ``most_items`` items, each searched for in all documents.
    """
    blocks = max(1, ceil(benchmark.count() / most_items))
    found = docs.drop("passages", "items")
    for block in range(blocks):
        own = benchmark.select(item, item_text).where(F.pmod(F.xxhash64(item, item_text), F.lit(blocks)) == block)
        phrases = phrase_set(own.toArrow(), width)
        shared = docs.sparkSession.sparkContext.broadcast(phrases)

        def search(chunks: Iterator[Chunk], shared=shared) -> Iterator[dict]:
            phrases = shared.value
            shortest = min(phrases.phrases, default=1)
            sizes, waiting, hits, row = [], [], {}, 0
            for chunk in chunks:
                stretches, counts = _stretches(chunk, phrases, row, shortest)
                waiting.append(stretches)
                sizes.append(counts)
                row += len(chunk)
                if sum(len(s.symbols) for s in waiting) >= SHARD_WORDS:
                    hits |= _hits(_joined(waiting), phrases)
                    waiting = []
            if sum(len(s.symbols) for s in waiting):
                hits |= _hits(_joined(waiting), phrases)
            yield {"n_words": np.concatenate(sizes) if sizes else [], "_spans": [hits[i][0] if i in hits else [] for i in range(row)],
                   "_items": [hits[i][1] if i in hits else [] for i in range(row)]}

        found = with_text_columns(found, text, f"n_words bigint, _spans {FOUND}, _items array<string>", compute_all=search)
        if block:
            found = (found.withColumn("passages", _merged(F.array_sort(F.concat("passages", "_spans"))))
                     .withColumn("items", F.array_sort(F.array_union("items", "_items"))).drop("_spans", "_items"))
        else:
            found = found.withColumnsRenamed({"_spans": "passages", "_items": "items"})
    return found


def _joined(parts: list[_Stretches]) -> _Stretches:
    return _Stretches(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("symbols", "row", "word", "start", "stop")))


def _merged(spans):
    """Join overlapping or touching spans of a sorted array."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"),
                          last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        touching = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] + 1 >= span["first"])
        return F.when(touching, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast(FOUND), add)


def hit_words(passages: str = "passages"):
    """Number of words that the passages cover."""
    return F.aggregate(passages, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)

"""Removing passages that an earlier document already has, found with suffix arrays.

A string of 50 bytes has one anchor: the least hash among its substrings of 25 bytes. Equal strings have equal anchors, so
it is enough to compare strings around anchors that several documents share. The text around them is dealt out by
anchor; each task sorts the suffixes of its part in two stages, and where neighbours share 50 bytes, the string is
removed from all documents but the first. Exact copies of whole texts are settled before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import slices, with_text_columns, written
from logtide.llm.suffixes import neighbours_share, suffix_order
from logtide.llm.text import Chunk, SpanHasher, mix, text_chunks

LENGTH = 50
GRAM = 25
PLACE_BITS = 26
BUCKET_BYTES = 1 << 21  # of text whose anchors one group holds on average; a task's memory is a multiple of it
SORTED_BYTES = 1 << 20  # of text that one suffix array holds at most, but for a single anchor with more


def anchors(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges [first, last] of neighbouring string starts with one anchor, and the anchor's key, in text order."""
    data = chunk.data
    starts = len(data) - LENGTH + 1
    if starts <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = SpanHasher(data).rolling(GRAM)
    least = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | (np.arange(len(hashes), dtype=np.uint64) & np.uint64((1 << PLACE_BITS) - 1))
    width, window = 1, LENGTH - GRAM + 1
    while width < window:  # the leftmost least hash of ever wider windows
        step = min(width, window - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    fresh = np.ones(starts, bool)
    fresh[1:] = least[1:] != least[:-1]
    breaks = np.concatenate([chunk.starts, chunk.starts + chunk.lengths - LENGTH + 1])
    fresh[breaks[(breaks >= 0) & (breaks < starts)]] = True
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], starts) - 1
    owner = np.searchsorted(chunk.starts, first, "right") - 1
    whole = (owner >= 0) & (last + LENGTH <= chunk.starts[owner] + chunk.lengths[owner])
    first, last = first[whole], last[whole]
    at = first + ((least[first] - first.astype(np.uint64)) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return first, last, hashes[at]


def _texts(chunk: Chunk) -> Iterator[bytes]:
    for start, length in zip(chunk.starts.tolist(), chunk.lengths.tolist(), strict=True):
        yield chunk.data[start:start + length].tobytes()


def text_name(text: bytes) -> int:
    """A signed 64-bit name; equal texts have equal names."""
    return int.from_bytes(hashlib.sha256(text).digest()[:8], "big", signed=True)


def _anchor_blocks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Anchor keys of each batch by bucket: five bytes a key and two to four for its text."""
    for batch in slices(batches):
        names, keys, holders, at = [], [], [], 0
        for chunk in text_chunks(batch.column(0)):
            names += [text_name(text) for text in _texts(chunk)]
            first, _, key = anchors(chunk)
            keys.append(key)
            holders.append(np.searchsorted(chunk.starts, first, "right") - 1 + at)
            at += len(chunk)
        if not keys:
            continue
        texts, key, holder = np.array(names, np.int64), np.concatenate(keys), np.concatenate(holders)
        order = np.argsort(key)
        key, holder = key[order], holder[order]
        fresh = np.ones(len(key), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (holder[1:] != holder[:-1])
        key, holder = key[fresh], holder[fresh]
        found, cuts = np.unique(((key >> np.uint64(40)).astype(np.int64) * buckets) >> 24, return_index=True)
        rows = []
        for b, low, high in zip(found.tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(key)], strict=bool(len(cuts))):
            own, place = np.unique(holder[low:high], return_inverse=True)
            rows.append((b, key[low:high].view(np.uint8).reshape(-1, 8)[:, :5].tobytes(),
                         place.astype(np.uint16 if len(own) <= 1 << 16 else np.uint32).tobytes(), texts[own].tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 3, strict=True)],
                                             ["bucket", "keys", "places", "names"])


def _shared_anchors(bucket: pa.Table) -> pa.Table:
    """The keys of the bucket that several texts have, a row for each of these texts."""
    keys, docs = [], []
    for packed, places, own in zip(*(bucket[c].to_pylist() for c in ("keys", "places", "names")), strict=True):
        packed, own = np.frombuffer(packed, np.uint8).reshape(-1, 5), np.frombuffer(own, np.int64)
        wide = np.zeros((len(packed), 8), np.uint8)
        wide[:, :5] = packed
        keys.append(wide.view(np.uint64).ravel())
        docs.append(own[np.frombuffer(places, np.uint16 if len(own) <= 1 << 16 else np.uint32)])
    key, doc = np.concatenate(keys), np.concatenate(docs)
    order = np.argsort(key)
    key, doc = key[order], doc[order]
    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    shared = np.repeat(np.minimum.reduceat(doc, start) != np.maximum.reduceat(doc, start), np.diff(np.append(start, len(key))))
    key, doc = key[shared], doc[shared]
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    fresh = np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))[:len(key)]  # copies of a text repeat its keys
    key, doc = key[fresh], doc[fresh]
    number = bucket["bucket"][0].as_py()
    full = (np.uint64(number) << np.uint64(40)) | key  # the bucket tells keys with equal low bytes apart
    return pa.table({"name": doc, "key": full.view(np.int64)})


def _pieces(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The text around each shared anchor: from its first string's start to its last string's end.

    Equal pieces of a chunk become one row with all the places (document, start, text name) that have them.
    """
    unpack = zstandard.ZstdDecompressor()
    for batch in slices(batches, 512):
        docs, names = (batch.column(c).to_numpy() for c in ("doc", "name"))
        keys = [x.values.to_numpy().view(np.uint64) for x in batch.column("keys")]
        for chunk in text_chunks(pa.array([unpack.decompress(x) for x in batch.column("packed").to_pylist()], pa.large_binary())):
            first, last, key = anchors(chunk)
            owner = np.searchsorted(chunk.starts, first, "right") - 1
            bucket = ((key >> np.uint64(40)).astype(np.int64) * buckets) >> 24
            short = (bucket.astype(np.uint64) << np.uint64(40)) | (key & np.uint64((1 << 40) - 1))
            cuts = np.searchsorted(owner, np.arange(len(chunk) + 1))
            kept = np.concatenate([np.isin(short[a:b], own) for a, b, own in zip(cuts[:-1], cuts[1:], keys[chunk.first:], strict=False)])
            first, last, owner, bucket, short = (x[kept] for x in (first, last, owner, bucket, short))
            alike = mix(SpanHasher(chunk.data)(first, last + LENGTH) ^ short)
            order = np.argsort(alike, kind="stable")
            start = np.flatnonzero(np.concatenate([[True], np.diff(alike[order]) != 0])) if len(order) else order
            places = np.stack([docs[owner + chunk.first], first - chunk.starts[owner], names[owner + chunk.first]], 1)[order].astype(np.int64)
            data, one = chunk.data.tobytes(), order[start]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[one].astype(np.int32)), pa.array(short[one].view(np.int64)),
                 pa.array([data[a:b + LENGTH] for a, b in zip(first[one].tolist(), last[one].tolist(), strict=True)], pa.binary()),
                 pa.array([places[a:b].tobytes() for a, b in zip(start.tolist(), [*start[1:].tolist(), len(order)], strict=bool(len(start)))], pa.binary())],
                ["bucket", "key", "piece", "places"])


def _repeated_ranges(bucket: pa.Table) -> pa.Table:
    """The ranges [first, last] of starts of strings that an earlier document has, one a row with its text's name."""
    pieces: dict[tuple[int, bytes], list[bytes]] = {}
    for key, piece, places in zip(*(bucket[c].to_pylist() for c in ("key", "piece", "places")), strict=True):
        pieces.setdefault((key, piece), []).append(places)
    texts, places, found, size = [], [], [], 0
    for name in sorted(pieces, key=lambda x: x[0]):
        if size >= SORTED_BYTES and name[0] != last:
            found.append(_ranges(texts, places))
            texts, places, size = [], [], 0
        last = name[0]
        texts.append(name[1])
        places.append(b"".join(pieces[name]))
        size += len(name[1])
    found.append(_ranges(texts, places))
    return pa.table({name: np.concatenate([x[i] for x in found]) for i, name in enumerate(("name", "first", "last"))})


def _ranges(texts: list[bytes], places: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix-sort the pieces and find, for each text, the starts of strings that a smaller document has."""
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)  # no UTF-8 text holds the byte 255
    sizes = np.array([len(t) + 1 for t in texts])
    begin = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    order = suffix_order(data, LENGTH, LENGTH)
    order = order[(begin + sizes - 1)[piece[order]] - order >= LENGTH]
    fresh = ~neighbours_share(data, order, LENGTH)
    found = np.frombuffer(b"".join(places), np.int64).reshape(-1, 3)
    held = np.array([len(p) // 24 for p in places])
    offset = np.cumsum(held) - held
    least, most = np.minimum.reduceat(found[:, 0], offset), np.maximum.reduceat(found[:, 0], offset)
    runs = np.flatnonzero(fresh)
    lowest = np.zeros(len(data), np.int64)
    lowest[order] = np.repeat(np.minimum.reduceat(least[piece[order]], runs), np.diff(np.append(runs, len(order))))
    position = np.sort(order)
    position = position[lowest[position] < most[piece[position]]]
    # Neighbouring starts with the same first document form one range.
    breaks = (np.diff(position) != 1) | (np.diff(lowest[position]) != 0) | (np.diff(piece[position]) != 0)
    first = np.flatnonzero(np.concatenate([[True], breaks])) if len(position) else position
    last = position[np.append(first[1:], len(position)) - 1] if len(position) else position
    first = position[first]
    number = piece[first]
    times = held[number]
    each = np.repeat(np.arange(len(first)), times)
    holder = found[np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times) + offset[number[each]]]
    later = holder[:, 0] > lowest[first[each]]
    each, holder = each[later], holder[later]
    shift = holder[:, 1] - begin[number[each]]
    return holder[:, 2], first[each] + shift, last[each] + shift


def merged_spans(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Byte spans [start, stop) that the strings of the ranges cover, maximal and in order."""
    spans: list[list[int]] = []
    for first, last in sorted(ranges):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + LENGTH)
        else:
            spans.append([first, last + LENGTH])
    return [tuple(s) for s in spans]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the spans of the ranges from each text."""
    unpack = zstandard.ZstdDecompressor()
    for batch in slices(batches):
        rows = []
        for name, packed, ranges in zip(*(batch.column(c).to_pylist() for c in ("name", "packed", "ranges")), strict=True):
            text, spans = unpack.decompress(packed), merged_spans([(r["first"], r["last"]) for r in ranges])
            edges = [0, *(x for span in spans for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append({"name": name, "spans": [{"start": a, "stop": b} for a, b in spans], "kept": kept, "cut_sha256": hashlib.sha256(kept).hexdigest()})
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("name", pa.int64()), ("spans", span), ("kept", pa.binary()), ("cut_sha256", pa.string())]))


def find_repeats(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, n_bytes, removed, kept_sha256, kept)`` of every row: what earlier documents leave of its text.

    A byte goes if a string of 50 bytes over it also starts in a document with a smaller key; ``removed`` lists the
    maximal byte spans. ``kept`` is null where the text stays whole. Keys are integers. A null text is empty. Rows with
    a null key lose nothing and cost others nothing, and rows that share a key never cost each other anything.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))

    def describe(chunk: Chunk) -> dict:
        return {"n_bytes": chunk.lengths, "name": [text_name(x) for x in _texts(chunk)], "sha256": [hashlib.sha256(x).hexdigest() for x in _texts(chunk)]}

    def pack(chunk: Chunk) -> dict:
        packer = zstandard.ZstdCompressor(level=1)
        return {"name": [text_name(x) for x in _texts(chunk)], "packed": [packer.compress(x) for x in _texts(chunk)]}

    rows = written(with_text_columns(docs, "text", "n_bytes bigint, name bigint, sha256 string", describe).drop("text"), "texts")
    size = rows.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = min(max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES), 1 << 24)
    known = docs.where("doc is not null")
    texts = with_text_columns(known, "text", "name bigint, packed binary", pack).drop("text")
    firsts = written(rows.where(f"doc is not null and n_bytes >= {LENGTH}").groupBy("name").agg(F.min("doc").alias("doc")), "first-copies")

    blocks = known.select("text").mapInArrow(lambda b: _anchor_blocks(b, buckets), "bucket int, keys binary, places binary, names binary")
    shared = blocks.groupBy("bucket").applyInArrow(_shared_anchors, "name bigint, key bigint")
    shared = written(shared.groupBy("name").agg(F.collect_list("key").alias("keys")).join(firsts, "name"), "shared-anchors")
    pieces = texts.join(shared, ["doc", "name"]).select("doc", "name", "packed", "keys").mapInArrow(
        lambda b: _pieces(b, buckets), "bucket int, key bigint, piece binary, places binary")
    ranges = pieces.groupBy("bucket").applyInArrow(_repeated_ranges, "name bigint, first bigint, last bigint")
    ranges = written(ranges.groupBy("name").agg(F.collect_list(F.struct("first", "last")).alias("ranges")).join(firsts, "name"), "repeated-ranges")
    cut = texts.join(ranges, ["doc", "name"]).select("name", "packed", "ranges").mapInArrow(
        _cut, "name bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary, cut_sha256 string")

    joined = rows.join(firsts.withColumnRenamed("doc", "first"), "name", "left").join(cut.dropDuplicates(["name"]), "name", "left")
    copy = F.coalesce(F.col("doc") > F.col("first"), F.lit(False))
    mine = F.col("doc") == F.col("first")
    return joined.select(
        F.col("doc").alias(key), "n_bytes",
        F.when(copy, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("stop")))).when(mine & F.col("spans").isNotNull(), F.col("spans"))
        .otherwise(F.array().cast("array<struct<start: bigint, stop: bigint>>")).alias("removed"),
        F.when(copy, F.sha2(F.lit(b""), 256)).when(mine, F.coalesce("cut_sha256", "sha256")).otherwise(F.col("sha256")).alias("kept_sha256"),
        F.when(copy, F.lit(b"")).when(mine, F.col("kept")).alias("kept"))

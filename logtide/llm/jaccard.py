"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Sets of shingles with a similarity of at least 3/4 differ in few elements. The universe of shingles is cut
into segments, more than a linked pair can differ in, so some segment of both sets must be equal, or equal but
for one element. Keys of segments, and for small sets of segments with one element left out, therefore tell
which sets can have a partner at all. Only those go on to be paired, where their rarest keys are equal, and every pair is
verified exactly. No step depends on a cap: common keys cost time, never a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import slices, with_text_columns, written
from logtide.llm.components import connected_components
from logtide.llm.text import Chunk, mix, split_words, text_chunks, window_hashes

SHINGLE = 5
HASH_BITS = 52  # of a shingle; the twelve bits above hold the document while a chunk is sorted
BUCKET_KEYS = 1 << 21  # shingles whose segment keys one task compares, on average
MARKS = 8  # 64-bit words that a set's shingles are marked in
SMALL_RUN = 16  # larger runs of sets are paired around a leader first


def shingle_sets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as (owner, hash), sorted; a text of fewer words is one shingle."""
    words = split_words(chunk)
    hashes = window_hashes(words.hashes, SHINGLE)
    owner = words.owner[:len(hashes)]
    whole = owner == words.owner[SHINGLE - 1:] if len(hashes) else np.zeros(0, bool)
    parts = [(owner[whole], hashes[whole])]
    first = np.cumsum(words.counts) - words.counts
    for width in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == width)
        if len(short):
            parts.append((short, window_hashes(words.hashes, width)[first[short]]))
    keys = np.concatenate([(o.astype(np.uint64) << np.uint64(HASH_BITS)) | (h >> np.uint64(64 - HASH_BITS)) for o, h in parts])
    keys = np.unique(keys)
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1)


def set_names(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """One signed 64-bit name per text; equal sets have equal names."""
    total = np.zeros(n, np.uint64)
    np.add.at(total, owner, mix(hashes))
    return mix(total + np.bincount(owner, minlength=n).astype(np.uint64)).view(np.int64)


def parity_marks(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """``MARKS`` signed words per text: a bit is set if an odd number of its shingles falls on it.

    The words of two sets differ in at most as many bits as the sets do in shingles.
    """
    bits = 64 * MARKS
    falls = np.bincount(owner * bits + (mix(hashes) % np.uint64(bits)).astype(np.int64), minlength=n * bits)
    return np.packbits((falls & 1).astype(np.uint8)).view(np.int64).reshape(n, MARKS)


@dataclass(frozen=True)
class Band:
    """How sets of ``low`` to ``high`` shingles, and larger partners of theirs, are cut into segments."""

    number: int
    low: int
    high: int
    differ: int  # most elements in which a linked pair differs whose smaller set is in the band
    segments: int
    deletions: bool


def _allocation(size: int, differ: int) -> tuple[int, bool]:
    """The cheapest number of segments for small sets, with one-deletions or without.

    The expected cost, over random cuts, is the number of keys, plus four for each key of a single shingle, as
    such keys are often shared by chance, plus the keys of a second cut where the first leaves no sure match.
    """
    rng = np.random.default_rng(size)
    costs = []
    for segments in sorted({round(1.25 ** i) for i in range(24) if 1.25 ** i <= 8 * size}):
        filled = rng.multinomial(size, [1 / segments] * segments, 200)
        singles = (filled == 1).sum(1) * (segments > 1)
        for deletions in (False, True):
            sure = (filled > int(deletions)).sum(1) > (differ // 2 if deletions else differ)
            keys = (filled > 0).sum(1) + size * deletions
            costs.append((float((keys + 4 * singles + 5 * size * ~sure).mean()), segments, deletions))
    return min(costs)[1:]


@lru_cache(maxsize=1)
def bands(largest: int = 1 << 32) -> list[Band]:
    """Size bands such that the partners of a set lie in its own band and its neighbours."""
    out: list[Band] = []
    low, end = 1, 2
    while low < largest:
        high = end - 1
        differ = (high + 4 * high // 3) // 7
        segments, deletions = _allocation(low, differ) if low < 64 else (5 * differ // 4, False)
        out.append(Band(len(out), low, high, differ, segments, deletions))
        low, end = end, max(end + 1, 4 * high // 3 + 1)
    return out


def segment_keys(owner: np.ndarray, hashes: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(text, family, least matches, key) of every segment key of each text's set.

    A set has keys in its own band and in the one below, where smaller partners are. Where too many of its
    segments are empty to be sure of a match, it gets keys of finer segments too, until one family is sure: of
    a linked pair, the set that is sure first meets the other there.
    """
    plan = bands()
    sizes = np.bincount(owner, minlength=n)
    own = np.searchsorted([b.low for b in plan], sizes, "right") - 1
    segments, differ = np.array([b.segments for b in plan]), np.array([b.differ for b in plan])
    deletions, high = np.array([b.deletions for b in plan]), np.array([b.high for b in plan])
    for down in (0, 1):
        band = own - down
        active = (sizes > 0) & (band >= 0)
        active &= (3 * sizes <= 4 * high[np.maximum(band, 0)]) if down else True
        level = 0
        while active.any():
            used = np.flatnonzero(active)
            count = np.zeros(n, np.int64)
            count[used] = segments[band[used]] << level
            offset = np.cumsum(count) - count
            mine = active[owner]
            who, element = owner[mine], mix(hashes[mine] + np.uint64(level + 1))
            spot = offset[who] + (element >> np.uint64(20)).astype(np.int64) % count[who]
            total = np.zeros(int(count.sum()), np.uint64)
            np.add.at(total, spot, element)
            filled = np.bincount(spot, minlength=len(total))
            removed = deletions[band] & (level == 0)
            useful = filled >= 1 + np.repeat(removed, count)
            sure = np.zeros(n, np.int64)
            np.add.at(sure, np.repeat(np.arange(n), count)[useful], 1)
            sure -= np.where(removed, differ[band] // 2, differ[band])
            family = band * 16 + level
            salt = mix((np.repeat(family, count).astype(np.uint64) << np.uint64(40)) + (np.arange(len(total)) - np.repeat(offset, count)).astype(np.uint64))
            places = np.flatnonzero(filled)
            holder = np.repeat(np.arange(n), count)[places]
            texts, keys = [holder], [mix(total[places] + salt[places])]
            part = np.flatnonzero(removed[who] & (filled[spot] > 1))
            texts.append(who[part])
            keys.append(mix(total[spot[part]] - element[part] + salt[spot[part]]))
            text = np.concatenate(texts)
            yield text, family[text], np.maximum(sure, 1)[text], np.concatenate(keys)
            active = active & (sure < 1) & (level < 15)
            level += 1


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, in as few bytes each as the largest takes."""
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}").astype(np.int64)


def _key_blocks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The segment keys of each batch, packed by bucket: five bytes a key, and how many belong to each set and family.

    Of the copies that a task meets, one has keys.
    """
    seen: set[int] = set()
    for batch in slices(batches):
        names, families, needs, keys, holders, known = [], [], [], [], [], 0
        for chunk in text_chunks(batch.column(0)):
            owner, hashes = shingle_sets(chunk)
            name = set_names(owner, hashes, len(chunk))
            new = np.array([not (x in seen or seen.add(x)) for x in name.tolist()])[owner]
            for text, family, need, key in segment_keys(owner[new], hashes[new], len(chunk)):
                pair, first, place = np.unique(text * 4096 + family, return_index=True, return_inverse=True)
                names.append(name[text[first]])
                families.append(family[first])
                needs.append(need[first])
                keys.append(key)
                holders.append(known + place)
                known += len(pair)
        if not keys:
            continue
        key, holder = np.concatenate(keys), np.concatenate(holders)
        bucket = ((key >> np.uint64(40)).astype(np.int64) * buckets) >> 24
        order = np.argsort(bucket * known + holder)
        key, holder = key[order], holder[order]
        names, families, needs = map(np.concatenate, (names, families, needs))
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for b, low, high in zip(range(buckets), cuts[:-1], cuts[1:], strict=True):
            if low < high:
                sets, times = np.unique(holder[low:high], return_counts=True)
                low_bytes = key[low:high].view(np.uint8).reshape(-1, 8)[:, :5]
                rows.append((b, low_bytes.tobytes(), names[sets].astype(np.int64).tobytes(), *map(_packed, (times, families[sets], needs[sets]))))
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 5, strict=True)],
                                         ["bucket", "keys", "names", "times", "families", "needs"])


def _shared_keys(bucket: pa.Table) -> pa.Table:
    """How many keys each set of a bucket shares with another set, by family."""
    keys, names, families, needs = [], [], [], []
    for row in bucket.to_batches():
        for values in zip(*(row.column(c).to_pylist() for c in ("keys", "names", "times", "families", "needs")), strict=True):
            packed = np.frombuffer(values[0], np.uint8).reshape(-1, 5)
            wide = np.zeros((len(packed), 8), np.uint8)
            wide[:, :5] = packed
            keys.append(wide.view(np.uint64).ravel())
            own = np.frombuffer(values[1], np.int64)
            times, *rest = (_unpacked(x, len(own)) for x in values[2:])
            for all_, x in zip((names, families, needs), (own, *rest), strict=True):
                all_.append(np.repeat(x.astype(np.int64 if all_ is names else np.int32), times))
    key, name, family, need = (np.concatenate(x) for x in (keys, names, families, needs))
    order = np.argsort(key)
    key, name = key[order], name[order]
    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    shared = np.minimum.reduceat(name, start) != np.maximum.reduceat(name, start)
    rows = order[np.repeat(shared, np.diff(np.append(start, len(key))))]
    found = {"name": np.concatenate(names)[rows], "family": family[rows], "need": need[rows]}
    return pa.table(found).group_by(["name", "family", "need"]).aggregate([([], "count_all")]).rename_columns(["name", "family", "need", "shared"])


def sets_with_partners(texts: DataFrame, text: str, shingles: int) -> DataFrame:
    """Names of all sets that may have a linked partner other than a copy. ``shingles`` is the size of all sets together."""
    buckets = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2, -(-shingles // BUCKET_KEYS))
    blocks = texts.select(text).mapInArrow(lambda b: _key_blocks(b, buckets), "bucket int, keys binary, names binary, times binary, families binary, needs binary")
    counted = blocks.groupBy("bucket").applyInArrow(_shared_keys, "name bigint, family int, need int, shared bigint")
    return counted.groupBy("name", "family").agg(F.sum("shared").alias("shared"), F.max("need").alias("need")).where("shared >= need").select("name").distinct()


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segment keys of stored sets: one row for each set and family."""
    for batch in slices(batches, 256):
        lengths = batch.column("size").to_numpy()
        owner, hashes = np.repeat(np.arange(len(lengths)), lengths), batch.column("shingles").flatten().to_numpy().view(np.uint64)
        for text, family, need, key in segment_keys(owner, hashes, len(lengths)):
            order = np.argsort(text, kind="stable")
            held, first, times = np.unique(text[order], return_index=True, return_counts=True)
            keys = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)).astype(np.int32)), pa.array(key[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("name").take(pa.array(held)), pa.array(lengths[held]), pa.array(family[order][first].astype(np.int32)),
                                              pa.array(need[order][first].astype(np.int32)), pa.array(times.astype(np.int32)), keys],
                                             ["name", "size", "family", "need", "held", "keys"])


def _rarest(sets: DataFrame) -> DataFrame:
    """(key, name, size, need, private, left): of each set and family, enough of its rarest segment keys that a linked partner has one too.

    A partner shares at least ``need`` keys of a family in which either set is sure of a match, so among all keys but
    ``need`` of them, and one more, there is a shared one. ``private`` counts the keys that no other set has; they come
    first and need no row. ``left`` is how many keys the set has from this one on.
    """
    rows = sets.mapInArrow(_keyed, "name bigint, size bigint, family int, need int, held int, keys array<bigint>")
    elements = written(rows.select("name", "size", "family", "need", "held", F.explode("keys").alias("key")), "segment-keys")
    common = elements.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = elements.join(common, "key").groupBy("name", "size", "family", "need", "held").agg(F.array_sort(F.collect_list(F.struct("sets", "key"))).alias("_shared"))
    shared = shared.withColumn("private", F.col("held") - F.size("_shared"))
    few = F.greatest(F.expr("held - need + 1 - private"), F.lit(0))
    return shared.select("name", "size", "need", "held", "private", F.posexplode(F.slice("_shared", F.lit(1), few)["key"]).alias("place", "key")).select(
        "key", "name", "size", "need", "private", F.expr("held - private - place").alias("left"))


#: Whether two sets can be linked and this be their rarest common key: their sizes allow it, each has enough keys from here on,
#: and their marks do not show more than a seventh of their shingles to be in one set only.
POSSIBLE = ("3 * greatest(a.size, b.size) <= 4 * least(a.size, b.size) and least(a.left, b.left) >= greatest(a.need, b.need) and 7 * ("
            + " + ".join(f"bit_count(a.marks[{i}] ^ b.marks[{i}])" for i in range(MARKS)) + ") <= a.size + b.size")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set names whose similarity is at least 3/4."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("name").alias(name), F.col("size").alias(f"_{name}"), F.col("shingles").alias(f"_of_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("_of_a", "_of_b"))
    return both.where(100 * common >= 75 * (F.col("_a") + F.col("_b") - common)).select("a", "b")


def _linked_sets(sets: DataFrame, rounds: int = 3) -> DataFrame:
    """(node, component) of all sets that are linked to another one.

    Sets with a rare segment key in common form a run. In each large run, the set with the fewest private keys first meets
    all others, for as long as that finds links, which joins the copies of one text around it. Then sets that are still apart
    meet the rest of their runs, large or small, as far as their counts and marks allow a link at all.
    """
    entries = written(_rarest(sets), "rare-keys")
    runs = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = written(entries.join(runs, "key").join(sets.select("name", "marks"), "name"), "runs")
    edges = sets.select(F.col("name").alias("a"), F.col("name").alias("b")).limit(0)
    labels = edges.toDF("node", "component")
    last = False
    while True:
        placed = (entries if last else entries.where(F.col("n") > SMALL_RUN)).join(labels.withColumnRenamed("node", "name"), "name", "left")
        placed = placed.withColumn("component", F.coalesce("component", "name"))
        open_runs = placed.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high"),
                                              F.min(F.struct("private", "name", "component"))["component"].alias("main"))
        open_runs = open_runs.where("_low < _high").select("key", "main")
        placed = written(placed.join(open_runs, "key"), "runs")
        if last:
            left = placed.where("component <> main")
        else:
            leaders = placed.where("component = main").groupBy("key").agg(F.min(F.struct("private", F.xxhash64("name", F.lit(rounds)), "name", "size", "need", "left", "component", "marks")).alias("x"))
            left = leaders.select("key", "x.name", "x.size", "x.need", "x.left", "x.component", "x.marks")
        met = left.alias("a").join(placed.alias("b"), F.expr(f"a.key = b.key and a.component <> b.component and {POSSIBLE}"))
        pairs = met.select(F.expr("least(a.name, b.name) as a"), F.expr("greatest(a.name, b.name) as b")).distinct()
        found = written(_verified(pairs, sets), "links")
        more = not found.isEmpty()
        if more:
            edges = edges.unionAll(found)
            labels = connected_components(edges)
        if last:
            return labels
        rounds -= 1
        last = not (more and rounds)


def near_duplicates(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, n_shingles, component_id)`` of every row: the size of its shingle set and its group of near-duplicates.

    Rows whose sets have a Jaccard similarity of at least 3/4 are linked, and a group holds all rows that links
    connect; it is named by its smallest key. Rows without words are alone. Copies are compared once. A row with
    a null key can link others, but has a null group if it is alone.
    """
    def compute(chunk: Chunk) -> dict:
        owner, hashes = shingle_sets(chunk)
        return {"n_shingles": np.bincount(owner, minlength=len(chunk)), "_set": set_names(owner, hashes, len(chunk))}

    docs = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    rows = written(with_text_columns(docs, "_text", "n_shingles bigint, _set bigint", compute).drop("_text"), "shingle-sets")
    shingles = rows.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    partners = written(sets_with_partners(docs, "_text", shingles), "partners")
    chosen = rows.join(partners.withColumnRenamed("name", "_set"), "_set", "left_semi").groupBy("_set").agg(F.min("_key").alias("_key"))

    def gather(chunk: Chunk) -> dict:
        owner, hashes = shingle_sets(chunk)
        cuts = np.cumsum(np.bincount(owner, minlength=len(chunk)))[:-1]
        return {"shingles": np.split(hashes.astype(np.int64), cuts), "name": set_names(owner, hashes, len(chunk)),
                "marks": list(parity_marks(owner, hashes, len(chunk)))}

    texts = docs.join(chosen.select("_key"), "_key", "left_semi").unionAll(docs.where("_key is null"))
    sets = with_text_columns(texts, "_text", "shingles array<bigint>, name bigint, marks array<bigint>", gather).dropDuplicates(["name"])
    sets = written(sets.select("name", F.size("shingles").cast("long").alias("size"), "shingles", "marks"), "sets")
    labels = _linked_sets(sets).withColumnRenamed("node", "_set")
    named = rows.where("n_shingles > 0").groupBy("_set").agg(F.min("_key").alias("_least")).join(labels, "_set", "left")
    named = named.withColumn("component", F.coalesce("component", "_set"))
    least = named.groupBy("component").agg(F.min("_least").alias("component_id"))
    groups = named.join(least, "component").select("_set", "component_id")
    joined = rows.join(groups, "_set", "left")
    return joined.select(F.col("_key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_key")).alias("component_id"))

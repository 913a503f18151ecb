"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits, all pairs compared exactly.

A bit of a fingerprint is the majority of that bit over the hashes of a text's word shingles. Distinct fingerprints are
compared in tiles by exclusive-or and bit counts. Tiles are made by how many bits are set in each quarter of a fingerprint,
and pairs of tiles whose counts differ by more than the radius are never compared.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import with_text_columns, written
from logtide.llm.components import connected_components
from logtide.llm.text import LOWER, Chunk
from logtide.llm.tiles import PLACE, matching_items, profile_steps

SEED = 42
QUARTERS = 4
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)  # of each byte value, highest first


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of a lower-cased text over shingles of ``width`` words, or of all its words if it has fewer; 0 if it has none."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    hashes = [xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(width, len(words)) - 1:])]
    values = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    votes = (np.bincount(values.ravel(), minlength=2048).reshape(8, 256)[:, :, None] * BITS).sum(1)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def _spanning(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few pairs as connect what the given pairs connect: each value with the least that it reaches."""
    values, ends = np.unique(np.concatenate([one, other]), return_inverse=True)
    left, right = np.split(ends, 2)
    least = np.arange(len(values))
    while (least[left] != least[right]).any():
        low = np.minimum(least[left], least[right])
        for side in (left, right):
            np.minimum.at(least, least[side], low)
            np.minimum.at(least, side, low)
        least = least[least]
    joined = np.flatnonzero(least != np.arange(len(values)))
    return values[least[joined]], values[joined]


def close_fingerprints(a: pa.Array, b: pa.Array, same: bool, radius: int) -> tuple[pa.Array, pa.Array]:
    """Links between the fingerprints of two tiles that differ in at most ``radius`` bits."""
    a, b = a.to_numpy().view(np.uint64), b.to_numpy().view(np.uint64)
    i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b) <= radius)
    if same:
        i, j = i[i < j], j[i < j]
    return tuple(map(pa.array, _spanning(a[i].view(np.int64), b[j].view(np.int64))))


def simhash_groups(docs: DataFrame, *, text: str = "text", key: str = "doc_id", width: int = 3, radius: int = 2) -> DataFrame:
    """``(key, fingerprint, component_id)`` of every row: its fingerprint and its group of near-duplicates.

    A group holds all rows that links of at most ``radius`` differing bits connect; it is named by its smallest key. Texts
    without words, null ones included, have the fingerprint 0 and are linked like all others. A group without any
    key has a null name.
    """
    def compute(chunk: Chunk) -> dict:
        data = LOWER[chunk.data].tobytes()
        return {"fingerprint": [fingerprint(data[a:a + n], width) for a, n in zip(chunk.starts.tolist(), chunk.lengths.tolist(), strict=True)]}

    docs = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    rows = written(with_text_columns(docs, "_text", "fingerprint bigint", compute).drop("_text"), "fingerprints")
    classes = written(rows.groupBy("fingerprint").agg(F.min("_key").alias("_least"), F.count("*").alias("_copies")), "fingerprint-classes")

    quarter = 64 // QUARTERS
    profile = sum((F.bit_count(F.shiftrightunsigned("fingerprint", quarter * i).bitwiseAND((1 << quarter) - 1)).cast("bigint") * PLACE ** i
                   for i in range(QUARTERS)), F.lit(0))
    links = matching_items(classes.select(profile.alias("profile"), F.col("fingerprint").alias("item")),
                           profile_steps(QUARTERS, radius, radius), partial(close_fingerprints, radius=radius))
    labels = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = classes.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = written(named.join(named.groupBy("component").agg(F.min("_least").alias("component_id")), "component")
                    .select("fingerprint", "_copies", "component_id"), "fingerprint-groups")

    # A fingerprint of more than a thousandth of all rows is one of a thousand at most: these go to every task.
    common = F.broadcast(named.where(F.col("_copies") * 1000 > rows.count()))
    spread = rows.join(common, "fingerprint").unionByName(
        rows.join(common, "fingerprint", "left_anti").join(named, "fingerprint"))
    return spread.select(F.col("_key").alias(key), "fingerprint", "component_id")

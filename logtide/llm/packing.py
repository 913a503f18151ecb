"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. Pieces are dealt at random into groups of bounded
size; within a group, first-fit decreasing puts each piece into the first open sequence with room. A
tournament tree over the free room finds that sequence in logarithmic time. Groups are independent, so the
work spreads over any number of tasks.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Sequence
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtide.llm.batches import with_text_columns
from logtide.llm.text import Chunk

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, added: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=dict(added))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def token_ids(text: str, ranks: bytes, added: tuple[tuple[str, int], ...], definition: str) -> np.ndarray:
    """Ids of a text; an added token that it spells out is one id.

    The fast encoder gives up on runs of about a million spaces. Such texts go to the slower one, which gives the same ids.
    """
    try:
        return _encoding(ranks, added).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_tokenizer(definition).encode(text, add_special_tokens=False).ids, np.uint32)


class RoomTree:
    """Tournament tree over the free room of sequences, all of them empty at first."""

    def __init__(self, sequences: int, room: int) -> None:
        self.size = 1 << max(0, sequences - 1).bit_length()
        self.best = [room] * (2 * self.size)

    def take(self, length: int) -> tuple[int, int]:
        """Put a piece into the first sequence with room for it: that sequence and the room it had."""
        best, node = self.best, 1
        while node < self.size:
            node *= 2
            if best[node] < length:
                node += 1
        place, room = node - self.size, best[node]
        best[node] = room - length
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
        return place, room


def first_fit_decreasing(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; pieces of equal length keep their order."""
    lengths = np.asarray(lengths, np.int64)
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree = RoomTree(len(lengths), capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        place, room = tree.take(int(lengths[i]))
        sequences[i], offsets[i] = place, capacity - room
    return sequences, offsets


def cut_into_pieces(docs: DataFrame, *, text: str = "text", key: str = "doc_id", capacity: int = 2048, end_id: int = 1,
                    vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenise whole documents, close each with ``end_id``, and cut them into pieces of at most ``capacity`` ids.

    ``vocabulary`` is a file of byte-level BPE ranks; by default ``byte_bpe_50k.tiktoken`` in $TOKENIZER_DIR. The
    tokenizer's JSON file, which lists the added tokens, lies beside it under the same name. A null text gives
    just the closing id.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(vocabulary, "rb") as ranks, open(f"{os.path.splitext(vocabulary)[0]}.json", encoding="utf-8") as definition:
        files = ranks.read(), definition.read()
    added = tuple((token["content"], token["id"]) for token in json.loads(files[1])["added_tokens"])
    shared = docs.sparkSession.sparkContext.broadcast((files[0], added, files[1]))

    def compute(chunk: Chunk) -> dict:
        out = []
        for start, length in zip(chunk.starts.tolist(), chunk.lengths.tolist(), strict=True):
            own = chunk.data[start:start + length].tobytes().decode("utf-8", "replace")
            ids = np.append(token_ids(own, *shared.value), np.uint32(end_id)).astype("<u4")
            out.append([{"start": at, "length": len(part := ids[at:at + capacity]), "ids_crc32": zlib.crc32(part.tobytes()),
                         "doc_tokens": len(ids)} | ({"ids": part.astype(np.int32)} if with_ids else {})
                        for at in range(0, len(ids), capacity)])
        return {"_pieces": out}

    fields = "start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint" + ", ids: array<int>" * with_ids
    cut = with_text_columns(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text")), "_text",
                            f"_pieces array<struct<{fields}>>", compute)
    return cut.select("doc_id", F.inline("_pieces"))


def pack_documents(docs: DataFrame, *, capacity: int = 2048, group_docs: int = 8192, seed: int = 42, **cutting) -> DataFrame:
    """Place every piece of every document: ``sequence_id`` and ``offset`` beside the columns of ``cut_into_pieces``.

    Offsets in a sequence start at 0 and leave no gap; the padding, if any, is at its end. A group gets the
    pieces of about ``group_docs`` documents, however many documents there are; rows with equal or null keys
    are packed like any others.
    """
    groups = max(1, ceil(docs.count() / group_docs))
    pieces = cut_into_pieces(docs, capacity=capacity, **cutting)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", "ids_crc32"), F.lit(groups)))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        sequences, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        first = group["_group"][0].as_py() << 32
        return group.drop(["_group"]).append_column("sequence_id", pa.array(sequences + first)).append_column("offset", pa.array(offsets))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInArrow(pack, f"{fields}, sequence_id bigint, offset bigint")

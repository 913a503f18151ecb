"""Exact comparison of many small items, tile by tile.

Each item has a profile: a few small counts written as one number. Profiles of items that can match differ by one of a few
known steps. Items of one profile lie together in tiles of bounded size, and only pairs of tiles that such a step connects
are compared. No task holds more than its own pairs of tiles, however many items share a profile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import written

TILE_ITEMS = 1024
PLACE = 1 << 10  # value of a count's place in a profile
PROFILES = PLACE ** 6  # profiles are numbers modulo this


def profile_steps(parts: int, most: int, balance: int) -> list[int]:
    """Steps between profiles of ``parts`` counts that differ by ``most`` in all, and in their sums by ``balance``.

    Of each step and its reverse, one is listed.
    """
    found = [s for s in product(range(-most, most + 1), repeat=parts) if sum(map(abs, s)) <= most and abs(sum(s)) <= balance]
    return [sum(n * PLACE ** i for i, n in enumerate(s)) for s in found if s >= (0,) * parts]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one profile as tiles, named by their first item."""
    for batch in batches:
        profile, n = batch.column("profile").to_numpy(), batch.num_rows
        runs = np.flatnonzero(np.append(True, profile[1:] != profile[:-1])[:n])
        place = np.arange(n) - np.repeat(runs, np.diff(np.append(runs, n)))
        heads = np.flatnonzero(place % TILE_ITEMS == 0)
        items = pa.ListArray.from_arrays(pa.array(np.append(heads, n), pa.int32()), batch.column("item"))
        yield pa.RecordBatch.from_arrays([pa.array(profile[heads]), batch.column("item").take(pa.array(heads)), items], ["profile", "tile", "items"])


def matching_items(items: DataFrame, steps: list[int], compare: Callable[[pa.Array, pa.Array, bool], tuple[pa.Array, pa.Array]]) -> DataFrame:
    """The pairs ``(a, b)`` that ``compare`` returns for two tiles, or for one and itself, over all that may match.

    ``items`` holds distinct rows ``(profile, item)``.
    """
    kind = items.schema["item"].dataType.simpleString()
    in_order = items.repartitionByRange("profile", "item").sortWithinPartitions("profile", "item")
    tiles = written(in_order.mapInArrow(_tiles, f"profile bigint, tile {kind}, items array<{kind}>"), "tiles")
    reached = tiles.select(F.col("tile").alias("_a"), "profile", F.explode(F.array(*map(F.lit, steps))).alias("_step"))
    reached = reached.withColumn("profile", F.pmod(F.col("profile") + F.col("_step"), F.lit(PROFILES)))
    met = reached.join(tiles.select(F.col("tile").alias("_b"), "profile"), "profile").where("_step <> 0 or _a <= _b")

    def side(name: str) -> DataFrame:
        return tiles.select(F.col("tile").alias(f"_{name}"), F.col("items").alias(name))

    both = met.select("_a", "_b").join(side("a"), "_a").join(side("b"), "_b").select("a", "b", F.expr("_a = _b").alias("same"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [compare(a.values, b.values, same.as_py()) for a, b, same in zip(*batch.columns, strict=True)]
            sides = [pa.chunked_array([pair[i] for pair in found], batch.schema.field("a").type.value_type) for i in (0, 1)]
            yield from pa.table(sides, ["a", "b"]).to_batches()

    return both.mapInArrow(run, f"a {kind}, b {kind}")

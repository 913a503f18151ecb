"""Fill-in-the-middle training texts: a text cut in three at line ends, with its middle moved behind the rest.

The cuts are drawn from a digest of the document's key, so that every run makes the same ones. They are ranks of lines,
while texts are cut at code points; an indexable skip list over the lines of a text leads from one to the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 4  # nodes of a lane that one node of the lane above passes
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")


class LineIndex:
    """An indexable skip list over the lines of a text.

    The lowest lane has a node for each line, every lane above one for each ``SPAN`` nodes below. A node carries how many
    lines and how many code points its step passes, so a search adds up both on its way down to an exact rank.
    """

    def __init__(self, text: str) -> None:
        widths = [len(line) + 1 for line in text.split("\n")]
        widths[-1] -= 1  # no line feed ends the last line, which is none if it is empty
        chars = np.array(widths if widths[-1] else widths[:-1], np.int64)
        self.lanes = [(np.ones(len(chars), np.int64), chars)]
        while len(self.lanes[-1][0]) > SPAN:
            heads = np.arange(0, len(self.lanes[-1][0]), SPAN)
            self.lanes.append(tuple(np.add.reduceat(widths, heads) for widths in self.lanes[-1]))

    def __len__(self) -> int:
        return len(self.lanes[0][0])

    def chars_before(self, rank: int) -> int:
        """Code points in the first ``rank`` lines."""
        node = passed = chars = 0
        for lines, widths in reversed(self.lanes):
            node *= SPAN
            while node < len(lines) and passed + lines[node] <= rank:
                passed += int(lines[node])
                chars += int(widths[node])
                node += 1
        return chars


def rearrange(text: str, digest: str, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Lines, form, code points of prefix and middle, and the text in its new form; ``digest`` holds the random draws."""
    lines = LineIndex(text)
    one, other, drawn, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or drawn % 100 >= rate or any(mark in text for mark in MARKS):
        return len(lines), "plain", None, None, text
    cuts = sorted((one % (len(lines) + 1), other % (len(lines) + 1)))
    start, stop = map(lines.chars_before, cuts)
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if order % 100 < suffix_first:
        return len(lines), "spm", start, stop - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(lines), "psm", start, stop - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, *, text: str = "text", key: str = "doc_id", rate: int = 100, suffix_first: int = 50,
                   seed: int = 7) -> DataFrame:
    """``(key, n, form, prefix_chars, middle_chars, output)`` of every row: its lines and its text for training.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of these with the suffix before the prefix
    (form ``spm``, else ``psm``). Empty texts and those that hold a mark already stay ``plain``, with null sizes. A null
    text is empty. Rows with equal keys, or null ones, draw the same numbers.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"), draws.alias("_draws"))
    schema = pa.schema([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [rearrange(t.as_py(), d.as_py(), rate, suffix_first) for t, d in zip(batch.column("_text"), batch.column("_draws"), strict=True)]
            columns = zip(*made, strict=True) if made else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([batch.column("_key"), *(pa.array(c, f.type) for c, f in zip(columns, schema, strict=True))],
                                             ["_key", *schema.names])

    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(run, f"_key {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string").withColumnRenamed("_key", key)


def restored(output: Column, form: Column) -> Column:
    """The original text, from its rearranged form."""
    def after(mark: str) -> Column:
        part = F.substring_index(output, mark, -1)
        for end in MARKS:
            part = F.substring_index(part, end, 1)
        return part

    return F.when(form == "plain", output).otherwise(F.concat(*map(after, (PREFIX, MIDDLE, SUFFIX))))

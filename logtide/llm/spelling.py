"""Spelling variants: words of a corpus that differ by one letter, led back to the most frequent spelling.

Words are compared by the squared distance of their letter counts, which is at most two if one edit parts them. A matrix
product gives these distances for two blocks of words at once. Blocks hold words of one length (and one spread of letters
over six classes), and meet those of the same or a neighbouring length only. Close pairs are then compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import slices, written
from logtide.llm.tiles import PLACE, PROFILES, matching_items, profile_steps

LETTERS = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0xC0, 0x100))  # in Latin-1
CLASSES = 6
# Lower-cases A to Z and turns all that is no letter into a space.
WORDS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if c in LETTERS else 32 for c in range(256))
COLUMN = np.array([LETTERS.find(c) + 1 for c in range(256)])  # 0 pads a word


def text_words(text: str) -> list[bytes]:
    """Runs of Latin letters, A to Z lower-cased, in Latin-1."""
    return text.encode("latin-1", "replace").translate(WORDS_ONLY).split()


def letter_rows(words: pa.Array, width: int = 0) -> np.ndarray:
    """The Latin-1 letters of a word in each row, padded with zeros to the longest word or further."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    sizes = np.diff(ends)
    rows = np.zeros((len(words), max(width, sizes.max(initial=0))), np.uint8)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return rows


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has each letter of the alphabet."""
    n, width = len(letters), len(LETTERS) + 1
    counts = np.bincount((COLUMN[letters] + width * np.arange(n)[:, None]).ravel(), minlength=n * width)
    return counts.reshape(n, width)[:, 1:]


def one_edit_apart(longer: np.ndarray, other: np.ndarray, gap: int) -> np.ndarray:
    """Whether inserting (gap 1) or replacing (gap 0) one letter turns the other word into the longer one, row by row.

    One edit parts two words if they agree before some letter and, aligned at their ends, after it.
    """
    width = longer.shape[1]
    first = (longer != other).argmax(1)
    unlike = longer[:, gap:] != other[:, :width - gap]
    last = width - 1 - unlike[:, ::-1].argmax(1)
    return (last <= first) | ~unlike.any(1)


def near_words(a: pa.Array, b: pa.Array, same: bool) -> tuple[pa.Array, pa.Array]:
    """Pairs of words of two blocks that are one edit apart."""
    left = letter_rows(a)
    right = letter_rows(b, left.shape[1])
    if right.shape[1] > left.shape[1]:
        left = letter_rows(a, right.shape[1])
    own, other = letter_counts(left), letter_counts(right)
    sizes, others = own.sum(1), other.sum(1)
    used = own.any(0)
    exact = np.float32 if max(sizes.max(), others.max()) < 1 << 11 else np.float64  # holds all squares
    products = own[:, used].astype(exact) @ other[:, used].T.astype(exact)
    i, j = np.nonzero(2 * products >= (own * own).sum(1).astype(exact)[:, None] + ((other * other).sum(1) - 2).astype(exact))
    if same:
        i, j = i[i < j], j[i < j]
    gaps, near = sizes[i] - others[j], np.zeros(len(i), bool)
    for gap, one, two, x, y in ((0, left, right, i, j), (1, left, right, i, j), (-1, right, left, j, i)):
        rows = np.flatnonzero(gaps == gap)
        if len(rows):
            near[rows] = one_edit_apart(one[x[rows]], two[y[rows]], abs(gap))
    return a.take(pa.array(i[near])), b.take(pa.array(j[near]))


def spelling_forms(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for distinct words ``(word, n)`` of Latin letters.

    ``n_near`` words are one edit away. The most frequent of them (the first in code-point order, if several are) is the
    word's ``form`` if it is at least twice as frequent as the word, else that is null. ``root`` is where the forms of
    forms end: the word itself if it has none.
    """
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.array([PLACE ** i for i in range(CLASSES)], object)
        for batch in batches:
            counts = letter_counts(letter_rows(batch.column(0)))
            classes = np.stack([counts[:, i::CLASSES].sum(1) for i in range(CLASSES)], 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((classes @ places % PROFILES).astype(np.int64)), batch.column(0)], ["profile", "item"])

    words = written(words.select("word", "n"), "words")
    items = written(words.select(F.encode("word", "ISO-8859-1").alias("word")).mapInArrow(profiles, "profile bigint, item binary"), "word-profiles")
    near = matching_items(items, profile_steps(CLASSES, 2, 1), near_words).select(*[F.decode(c, "ISO-8859-1").alias(c) for c in ("a", "b")])
    near = near.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("form")),
                                         F.struct(F.col("b").alias("word"), F.col("a").alias("form"))))).select("col.*")
    near = near.join(words.select(F.col("word").alias("form"), F.col("n").alias("form_n")), "form")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form"))["form"].alias("form"), F.max("form_n").alias("form_n"))
    found = words.join(best, "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0).cast("bigint")))
    follows = F.coalesce(F.col("form_n") >= 2 * F.col("n"), F.lit(False))
    found = written(found.withColumns({c: F.when(follows, F.col(c)) for c in ("form", "form_n")}), "forms")

    # Each round doubles the number of forms that a root lies ahead. Frequencies double with each form, so rounds are few.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        further = written(roots.join(ahead, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")), "roots")
        roots = further.drop("_moved")
        if further.where("_moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_words(docs: DataFrame, *, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)``: the words of all texts that have so many letters and occur so often, with their number.

    Words are runs of Latin letters with A to Z lower-cased. Null texts have none. Each task adds up its own texts first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total: Counter[bytes] = Counter()
            for own in batch.column(0):
                total.update(text_words(own.as_py()))
            kept = [(w.decode("latin-1"), n) for w, n in total.items() if len(w) >= least_letters]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text).alias("text")).where("text is not null").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)

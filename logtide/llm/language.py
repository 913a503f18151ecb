"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One linear classifier per bit, over hashed byte trigrams, predicts on which
side of its split a text lies; the language whose codeword loses least on all bits wins. A few wrong bits are thus
corrected, and a text that lies almost as near to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.batches import with_text_columns
from logtide.llm.text import Chunk, byte_class, byte_ngrams, sum_per_text

BITS = 13  # of a trigram's bucket
UNKNOWN = "und"
ASCII_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A))
AMBIGUOUS = 0.6  # a winner's share of the weight below which the text counts as ambiguous


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # language x bit, of -1 and 1
    weights: np.ndarray  # bucket x bit
    offsets: np.ndarray


def codewords(languages: int, seed: int = 3) -> np.ndarray:
    """A code of -1 and 1: all splits of the languages if these are few, else the best of many random codes."""
    if languages <= 5:
        splits = np.arange(1, 1 << max(1, languages - 1))
        return np.array([[1 if i == 0 else 1 - 2 * (s >> (i - 1) & 1) for s in splits] for i in range(languages)])
    rng = np.random.default_rng(seed)
    length = 15 + 5 * int(np.ceil(np.log2(languages)))
    drawn = [rng.choice([-1, 1], (languages, length)) for _ in range(500)]
    return max(drawn, key=lambda code: -int((code @ code.T - 2 * length * np.eye(languages, dtype=int)).max()))


def _profiles(chunk: Chunk) -> np.ndarray:
    """Square roots of each text's trigram shares, one row per text."""
    buckets, inside = byte_ngrams(chunk, 3, BITS)
    owner = np.repeat(np.arange(len(chunk)), np.diff(np.append(chunk.starts, len(chunk.data))))
    start = chunk.starts[0]
    counts = np.bincount(owner[inside[start:]] * (1 << BITS) + buckets[start:][inside[start:]], minlength=len(chunk) << BITS)
    counts = counts.reshape(len(chunk), -1).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def train(profiles: np.ndarray, labels: list[str], steps: int = 300, penalty: float = 1e-4) -> LanguageModel:
    """Fit one logistic classifier per bit by gradient descent with momentum; languages weigh equally."""
    languages = sorted(set(labels))
    code = codewords(max(1, len(languages)))[:len(languages)]
    place = np.searchsorted(languages, labels) if languages else np.zeros(0, int)
    target = code[place].astype(np.float32) if languages else np.zeros((0, 1), np.float32)
    share = (1 / np.bincount(place)[place] / len(languages)).astype(np.float32)[:, None] if languages else target
    weights, offsets = np.zeros((1 << BITS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    speed, drift = np.zeros_like(weights), np.zeros_like(offsets)
    for _ in range(steps if len(languages) > 1 else 0):
        error = -target * share / (1 + np.exp(target * (profiles @ weights + offsets)))
        speed = 0.9 * speed - 4 * (profiles.T @ error + penalty * weights)
        drift = 0.9 * drift - 1 * error.sum(0)
        weights, offsets = weights + speed, offsets + drift
    return LanguageModel(languages, code, weights, offsets)


def fit_languages(docs: DataFrame, *, text: str = "text", key: str = "doc_id", language: str = "lang", most_per_language: int = 500) -> LanguageModel:
    """Train on at most ``most_per_language`` rows of each language, drawn by a hash of their key.

    Rows with a null language, key or text teach nothing.
    """
    order = Window.partitionBy(language).orderBy(F.xxhash64(key), key)
    drawn = docs.where(F.col(language).isNotNull() & F.col(key).isNotNull()).select(key, language).withColumn("_n", F.row_number().over(order))
    drawn = drawn.where(F.col("_n") <= most_per_language).select(key, F.col(language).alias("_language"))
    sample = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(drawn), key)
    rows = with_text_columns(sample, text, "_profile binary", lambda c: {"_profile": [p.tobytes() for part in _parts(c, 256) for p in _profiles(part).astype(np.float16)]})
    found = rows.select(key, "_language", "_profile").toArrow().sort_by(key)
    profiles = np.frombuffer(b"".join(found["_profile"].to_pylist()), np.float16).reshape(-1, 1 << BITS).astype(np.float32)
    return train(profiles, found["_language"].to_pylist())


def _has_letter(chunk: Chunk) -> np.ndarray:
    found = sum_per_text(chunk, ASCII_LETTERS[chunk.data].astype(np.int64)) > 0
    for i in np.flatnonzero(~found & (chunk.lengths > 0)):
        own = chunk.data[chunk.starts[i]:chunk.starts[i] + chunk.lengths[i]]
        found[i] = (own >= 0x80).any() and any(c.isalpha() for c in own.tobytes().decode("utf-8", "replace"))
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """Add ``language``, ``confidence`` (0 to 1) and ``is_ambiguous`` to every document.

    A null text, or one without a letter, is ``und`` with a confidence of 0, and so is all text if the model knows
    no language. Equal losses go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(chunk: Chunk) -> dict:
        model = shared.value
        known = _has_letter(chunk) & (len(model.languages) > 0)
        names, confidence = np.full(len(chunk), UNKNOWN, object), np.zeros(len(chunk))
        if known.any():
            profiles = np.concatenate([_profiles(part) for part in _parts(chunk, 256)])
            margins = profiles @ model.weights + model.offsets
            losses = np.stack([np.logaddexp(0, -margins * word).mean(1) for word in model.code], 1)
            weight = np.exp(-8 * (losses - losses.min(1, keepdims=True)))
            best = losses.argmin(1)
            names[known] = np.array(model.languages, object)[best][known]
            confidence[known] = (1 / weight.sum(1))[known]
        return {"language": names, "confidence": confidence, "is_ambiguous": known & (confidence < AMBIGUOUS)}

    return with_text_columns(docs, text, "language string, confidence double, is_ambiguous boolean", compute)


def _parts(chunk: Chunk, rows: int):
    """The chunk in parts of at most ``rows`` texts, so that dense profiles stay small."""
    for at in range(0, len(chunk), rows):
        starts, lengths = chunk.starts[at:at + rows], chunk.lengths[at:at + rows]
        low, high = starts[0] - 1, starts[-1] + lengths[-1] + 1
        yield Chunk(chunk.first + at, chunk.data[low:high], starts - low, lengths)

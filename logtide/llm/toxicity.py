"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the sum of hashed vectors for the word and its first 4, 5 and 6 bytes, so that
unseen endings of an insult still count. Filters one, two and three words wide slide over the whole
text; the largest response of each, wherever it stands, feeds a logistic output. The network is trained
with numpy on a bounded sample of labelled rows and then runs inside Spark tasks. Decision thresholds come from
its scores of all other labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.batches import with_text_columns
from logtide.llm.text import ALPHANUMERIC, LOWER, Chunk, SpanHasher, split_words

BUCKET_BITS = 18
PREFIXES = (4, 5, 6)
WIDTHS = (1, 2, 3)
DECISION = 0.3  # the score at which the overall decision turns
STEPS = 256  # of a logit, to count equal scores when thresholds are placed


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # bucket x dimension
    filters: dict[int, np.ndarray]  # width -> (width * dimension) x filters
    biases: dict[int, np.ndarray]
    output: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)  # of scores, by language


def word_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word (rows) and its prefixes (columns), and the number of words per text."""
    words = split_words(chunk, ALPHANUMERIC)
    spans = SpanHasher(LOWER[chunk.data])
    shift = np.uint64(64 - BUCKET_BITS)
    columns = [words.hashes >> shift]
    for size in PREFIXES:
        prefix = spans(words.starts, np.minimum(words.starts + size, words.ends))
        columns.append((prefix * np.uint64(2 * size + 1)) >> shift)
    return np.stack(columns, 1).astype(np.int32), words.counts


def _respond(model: ToxicityModel, vectors: np.ndarray, width: int) -> np.ndarray:
    """Filter responses at each word; texts are separated by zero vectors."""
    weights, dims = model.filters[width], vectors.shape[1]
    n = len(vectors)
    out = np.tile(model.biases[width], (n, 1))
    for i in range(width):
        out[:n - i] += vectors[i:] @ weights[i * dims:(i + 1) * dims]
    return out


def _padded(buckets: np.ndarray, counts: np.ndarray, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word vectors with three zero rows after each text, the first row of each text, and each word's row."""
    gap = max(WIDTHS)
    starts = np.concatenate([[0], np.cumsum(counts + gap)[:-1]]).astype(np.int64) if len(counts) else np.zeros(0, np.int64)
    rows = np.arange(len(buckets)) + gap * np.repeat(np.arange(len(counts)), counts)
    vectors = np.zeros((int(counts.sum()) + gap * len(counts), embeddings.shape[1]), np.float32)
    total = embeddings[buckets[:, 0]]
    for column in range(1, buckets.shape[1]):
        total = total + embeddings[buckets[:, column]]
    vectors[rows] = total
    return vectors, starts, rows


def logits(model: ToxicityModel, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    vectors, starts, _ = _padded(buckets, counts, model.embeddings)
    pooled = [np.maximum(np.maximum.reduceat(_respond(model, vectors, w), starts, axis=0), 0) for w in WIDTHS]
    return np.concatenate(pooled, 1) @ model.output + model.offset


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def _log_odds(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in toxic texts, as a starting value for the first dimension."""
    seen = [np.ones(1 << BUCKET_BITS, np.float32) * 0.5 for _ in range(2)]
    for buckets, label in zip(texts, labels, strict=True):
        seen[int(label)][np.unique(buckets)] += 1
    rates = [s / (1 + (labels == k).sum()) for k, s in enumerate(seen)]
    evidence = np.minimum(1, (seen[0] + seen[1] - 1) / 3)
    return (np.clip(np.log(rates[1] / rates[0]), -3, 3) * evidence).astype(np.float32)


def _best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Midway between the two neighbouring scores where a cut gives the best F1; a row counts ``weights`` times."""
    values, place = np.unique(-scores, return_inverse=True)
    hits = np.cumsum(np.bincount(place, weights * labels))
    f1 = 2 * hits / (np.cumsum(np.bincount(place, weights)) + hits[-1])
    best = int(np.flatnonzero(f1 == f1.max())[-1])
    low = values[best + 1] if best + 1 < len(values) else values[best] + 1
    return float(-(values[best] + low) / 2)


def train(texts: list[np.ndarray], labels: np.ndarray, *, dims: int = 8, filters: int = 8, epochs: int = 6, rate: float = 0.01,
          seed: int = 7) -> ToxicityModel:
    """Fit the network on word buckets. Without texts of both labels the model gives every text a score of 0."""
    rng = np.random.default_rng(seed)
    model = ToxicityModel(rng.normal(0, 0.02, (1 << BUCKET_BITS, dims)).astype(np.float32),
                          {w: rng.normal(0, 0.2, (w * dims, filters)).astype(np.float32) for w in WIDTHS},
                          {w: np.zeros(filters, np.float32) for w in WIDTHS},
                          rng.normal(0, 0.1, len(WIDTHS) * filters).astype(np.float32), -40.0)
    if len(np.unique(labels)) < 2:
        return model
    fit = np.arange(len(labels))
    model.embeddings[:, 0] = _log_odds(texts, labels)
    for width in WIDTHS:  # the first half of the filters starts as detectors of that evidence
        model.filters[width][::dims, :filters // 2] = np.abs(model.filters[width][::dims, :filters // 2]) + 0.3 / width
    model.output[np.arange(len(WIDTHS) * filters) % filters < filters // 2] = 0.2
    model.offset = -2.0
    state = {}
    step = 0

    def adam(name: object, value: np.ndarray, grad: np.ndarray) -> None:
        m, v = state.setdefault(name, [np.zeros_like(value), np.zeros_like(value)])
        m += 0.1 * (grad - m)
        v += 0.01 * (grad * grad - v)
        value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)

    squares = np.zeros(1 << BUCKET_BITS, np.float32)
    offset = np.array([model.offset], np.float32)
    for _ in range(epochs):
        rng.shuffle(fit)
        for at in range(0, len(fit), 32):
            step += 1
            batch = fit[at:at + 32]
            counts = np.array([len(texts[i]) for i in batch])
            buckets = np.concatenate([texts[i] for i in batch])
            vectors, starts, rows = _padded(buckets, counts, model.embeddings)
            word_at = np.full(len(vectors), -1)
            word_at[rows] = np.arange(len(buckets))
            pooled, peaks = [], []
            for width in WIDTHS:
                response = _respond(model, vectors, width)
                ends = np.append(starts[1:], len(vectors))
                peak = np.stack([s + response[s:e].argmax(0) for s, e in zip(starts, ends, strict=True)])
                pooled.append(np.maximum(np.take_along_axis(response, peak, 0), 0))
                peaks.append(peak)
            hidden = np.concatenate(pooled, 1)
            error = (sigmoid(hidden @ model.output + offset[0]) - labels[batch]).astype(np.float32) / len(batch)
            back = np.outer(error, model.output) * (hidden > 0)
            adam("output", model.output, hidden.T @ error + 1e-4 * model.output)
            adam("offset", offset, np.array([error.sum()], np.float32))
            touched, grads = [], []
            for k, width in enumerate(WIDTHS):
                own = back[:, k * filters:(k + 1) * filters]
                weights = model.filters[width]
                change = np.zeros_like(weights)
                for i in range(width):
                    spots = np.minimum(peaks[k] + i, len(vectors) - 1)
                    part = slice(i * dims, (i + 1) * dims)
                    change[part] = np.einsum("bfd,bf->df", vectors[spots], own)
                    grads.append((own[:, :, None] * weights[part].T[None]).reshape(-1, dims))
                    touched.append(word_at[spots].ravel())
                adam(("filter", width), weights, change)
                adam(("bias", width), model.biases[width], own.sum(0))
            words, grad = np.concatenate(touched), np.concatenate(grads)
            grad, words = grad[words >= 0], words[words >= 0]
            own, place = np.unique(buckets[words].ravel(), return_inverse=True)
            total = np.zeros((len(own), dims), np.float32)
            np.add.at(total, place, np.repeat(grad, buckets.shape[1], 0))
            squares[own] += (total * total).mean(1)
            model.embeddings[own] -= 0.05 * total / np.sqrt(squares[own] + 1e-8)[:, None]
    model.offset = float(offset[0])
    return model


def place_thresholds(model: ToxicityModel, docs: DataFrame, known: DataFrame, fitted: DataFrame, *, text: str, key: str, language: str,
                     least_calibrated: int = 20) -> None:
    """Set the decision thresholds where they give the best F1 over all labelled rows.

    Rows that the network was fitted on would look too easy, so the others stand in for them: each class weighs as
    much as it has rows in all. Only if no toxic or no other row is left are the fitted ones judged too. A language with fewer
    than ``least_calibrated`` toxic rows uses the overall threshold.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(chunk: Chunk) -> dict:
        return {"_score": np.rint(np.clip(logits(shared.value, *word_features(chunk)), -40, 40) * STEPS) / STEPS}

    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(language).alias("_language"), F.col(text).alias("_score"))
    scored = with_text_columns(texts, "_score", "_score double", compute).join(known.withColumnRenamed(key, "_key"), "_key")
    marked = scored.join(F.broadcast(fitted.select(F.col(key).alias("_key"), F.lit(True).alias("_fitted")).distinct()), "_key", "left")
    rows = marked.groupBy("_language", "_label", F.col("_fitted").isNotNull().alias("_fitted"), "_score").agg(F.count("*").alias("n")).toArrow()
    scores, toxic, seen, times = (rows.column(c).to_numpy() for c in ("_score", "_label", "_fitted", "n"))
    toxic, languages = toxic.astype(np.int64), np.array(rows.column("_language").to_pylist(), object)
    judged = ~seen.astype(bool)
    if len(np.unique(toxic[judged])) < 2:
        judged[:] = True
    weights = times * np.array([times[toxic == k].sum() / times[judged & (toxic == k)].sum() for k in (0, 1)])[toxic]
    shift = float(np.log(DECISION / (1 - DECISION)))
    overall = _best_threshold(scores[judged], toxic[judged], weights[judged])
    model.offset += shift - overall
    for name in sorted({x for x in languages if x is not None}):
        own = judged & (languages == name)
        if (times * toxic)[own].sum() >= least_calibrated:
            cut = _best_threshold(scores[own], toxic[own], weights[own])
            model.thresholds[name] = float(sigmoid(np.array(cut + shift - overall)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, text: str = "text", key: str = "doc_id", label: str = "toxic",
                 language: str = "lang", most_per_class: int = 3000) -> ToxicityModel:
    """Train on at most ``most_per_class`` labelled rows of each class, drawn by a hash of their key.

    Every fourth of these is kept aside. It and all labelled rows that were not drawn place the decision thresholds.
    Rows with a null key or label are no training rows. Whole texts are hashed in Spark tasks; only word
    buckets of the sample and counts of equal scores reach the driver.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("_label"))
    drawn = [known.where(F.col("_label") == k).orderBy(F.xxhash64(key), key).limit(most_per_class) for k in (0, 1)]
    chosen = docs.select(key, text).join(F.broadcast(drawn[0].unionAll(drawn[1])), key)

    def compute(chunk: Chunk) -> dict:
        buckets, counts = word_features(chunk)
        return {"_buckets": [x.tobytes() for x in np.split(buckets, np.cumsum(counts)[:-1])]}

    rows = with_text_columns(chosen, text, "_buckets binary", compute).select("_label", "_buckets", key).toArrow()
    order = np.argsort(rows.column(key).to_numpy(), kind="stable")
    rows = rows.take(np.random.default_rng(1).permutation(order))
    texts = [np.frombuffer(x, np.int32).reshape(-1, 1 + len(PREFIXES)) for x in rows.column("_buckets").to_pylist()]
    classes = rows.column("_label").to_numpy().astype(np.int64)
    if len(np.unique(classes)) < 2:
        return train(texts, classes)
    fit = np.flatnonzero(np.arange(len(classes)) % 4 != 3)
    if len(np.unique(classes[fit])) < 2:
        fit = np.arange(len(classes))
    model = train([texts[i] for i in fit], classes[fit])
    place_thresholds(model, docs, known, docs.sparkSession.createDataFrame(rows.select([key]).take(fit)), text=text, key=key, language=language)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", language: str | None = None) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``is_toxic`` to every document.

    The score depends on the text alone. ``is_toxic`` compares it with the threshold calibrated for the
    row's ``language`` column if one is named and known there, else with ``DECISION``. Null and empty texts
    have no words and get the network's answer to silence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(chunk: Chunk) -> dict:
        return {"toxicity": sigmoid(logits(shared.value, *word_features(chunk)))}

    scored = with_text_columns(docs, text, "toxicity double", compute)
    cut = F.lit(DECISION)
    for name, threshold in model.thresholds.items() if language else ():
        cut = F.when(F.col(language) == name, threshold).otherwise(cut)
    return scored.withColumn("is_toxic", F.col("toxicity") >= cut)

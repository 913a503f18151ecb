"""Infilling, fingerprints and spelling variants against plain Python versions."""

import hashlib
import random
import re
from collections import Counter
from itertools import product

import xxhash
from corpus_rows import docs, no_docs, texts  # fixtures
from pyspark.sql import functions as F

from logtide.llm.infill import LineIndex, fill_in_middle, restored
from logtide.llm.simhash import simhash_groups
from logtide.llm.spelling import corpus_words, spelling_forms
from logtide.llm.tiles import TILE_ITEMS


def test_line_index_finds_every_rank():
    rng = random.Random(4)
    for n in (0, 1, 3, 4, 5, 16, 17, 300):
        text = "".join("é" * rng.randrange(4) + "\n" for _ in range(n)) + "x" * rng.randrange(2)
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        index = LineIndex(text)
        assert len(index) == len(lines)
        assert [index.chars_before(i) for i in range(len(lines) + 1)] == [len("".join(lines[:i])) for i in range(len(lines) + 1)]


def test_infilling_cuts_and_round_trip(spark, docs, texts, no_docs):
    rows = {**texts, -5: "a\n\nb\r\nc", 100_001: "has a <S> mark\n", 100_002: "<\n<P\n>\n"}
    frame = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in fill_in_middle(frame).withColumn("back", restored(F.col("output"), F.col("form"))).collect()}
    for i, text in rows.items():
        text, got = text or "", found[i]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(x, 16) for x in re.findall(".{8}", hashlib.sha256(f"7:{i}".encode()).hexdigest())]
        low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        p, m, s = ("".join(lines[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        expected = ("plain", None, None, text) if not text or "<S>" in text else (
            ("spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"))
        assert (got.n, got.form, got.prefix_chars, got.middle_chars, got.output) == (len(lines), *expected) and got.back == text
    assert fill_in_middle(no_docs).collect() == []
    assert {r.form for r in fill_in_middle(docs, rate=0).select("form").collect()} == {"plain"}
    odd = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (1, None)], "doc_id long, text string")
    assert fill_in_middle(odd).where("doc_id is null").distinct().count() == 1


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_all_pairs(spark, texts, no_docs):
    rng = random.Random(6)
    words = texts[6].split() * 4
    near = {1000 + i: " ".join([*words[:rng.randrange(5)], *words, str(rng.randrange(50))]) for i in range(60)}
    rows = {**texts, **near}
    prints = {i: plain_fingerprint(t) for i, t in rows.items()}
    group, changed = {i: i for i in rows}, True
    while changed:
        changed = False
        for a, b in product(rows, rows):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] > group[b]:
                group[a], changed = group[b], True
    found = simhash_groups(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {i: (prints[i], group[i]) for i in rows}
    assert len({prints[i] for i in near}) > 5 and len({group[i] for i in near}) < len({prints[i] for i in near})
    assert simhash_groups(no_docs).collect() == []


def test_fingerprints_of_rows_without_key_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (None, None), (3, "A b c d"), (3, "a B c d"), (2, "x y")], "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in simhash_groups(rows).collect()]
    assert sorted(found, key=str) == [(2, 2), (3, 3), (3, 3), (None, 3), (None, None)]


def one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def test_spelling_forms_match_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 7))) for _ in range(500)}
    words |= {"a" * 2000 + "b", "a" * 2001, "a" * 2000, "abc" * 400, "abc" * 399 + "ab"}
    counts = {w: rng.choice([3, 3, 4, 6, 8, 12, 24, 50]) for w in words}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == {
        w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in words}
    assert any(form[w] and form[form[w]] for w in words)


def test_blocks_of_one_profile_meet_each_other(spark):
    # Anagrams share a profile and fill several tiles; each differs from the one with its first letter changed.
    rng = random.Random(9)
    words = set()
    while len(words) < TILE_ITEMS * 2 + 10:
        words.add("".join(rng.sample("aaabbbcccddd", 12)))
    found = spelling_forms(spark.createDataFrame([(w, 3) for w in [*words, *("e" + w[1:] for w in words)]], "word string, n long"))
    assert found.where("n_near > 0").count() == len({*words, *("e" + w[1:] for w in words)})


def test_corpus_words(spark, docs, texts, no_docs):
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts.values() for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in corpus_words(docs).collect()} == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert spelling_forms(corpus_words(no_docs)).collect() == []
    odd = spark.createDataFrame([(None, "École÷ 中文Wörter_école")] * 3, "doc_id long, text string")
    assert {r.word: r.n for r in corpus_words(odd).collect()} == {"École÷": 3, "wörter": 3, "école": 3}

"""Near-duplicates and repeated passages against plain Python versions."""

import hashlib
import re

import numpy as np
import pyarrow as pa
from corpus_rows import docs, no_docs, texts  # fixtures
from pyspark.sql import functions as F

from logtide.llm.components import connected_components
from logtide.llm.jaccard import _key_blocks, near_duplicates, parity_marks
from logtide.llm.repeats import find_repeats


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_near_duplicates_match_all_pairs(docs, texts, no_docs):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates(no_docs).collect() == []


def test_segment_keys_are_shuffled_in_few_bytes():
    words = [f"w{i}" for i in range(5000)]
    batch = pa.RecordBatch.from_arrays([pa.array([" ".join(words[i:i + 800]) for i in range(0, 4000, 400)])], ["text"])
    blocks = pa.Table.from_batches(_key_blocks(iter([batch]), 4))
    size = {c: sum(map(len, blocks[c].to_pylist())) for c in blocks.column_names if c != "bucket"}
    assert sum(size.values()) < 6 * size["keys"] / 5


def test_rows_without_key_and_repeated_rows_stay(docs):
    rows = docs.where("doc_id = 6").select(F.lit(None).cast("long").alias("doc_id"), "text").unionAll(docs.where("doc_id in (6, 7)").select("doc_id", "text"))
    found = near_duplicates(rows.unionAll(docs.where("doc_id = 7").select("doc_id", "text"))).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in found) == [(-1, 6), (6, 6), (7, 6), (7, 6)]


def test_a_text_without_key_links_others(spark):
    words = [f"w{i}" for i in range(100)]  # each text differs from the next in 10 words at one end
    rows = [(1, words[:80]), (None, words[10:90]), (2, words[20:])]
    found = near_duplicates(spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (None, 1), (2, 1)}


def test_repeats_match_a_scan_of_all_strings(docs, texts, no_docs):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        own = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = {k for j, s in enumerate(own) if s in seen for k in range(j, j + 50)}
        seen.update(own)
        expected[i] = (len(data), len(gone), hashlib.sha256(bytes(c for k, c in enumerate(data) if k not in gone)).hexdigest())
    found = find_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.stop - s.start for s in r.removed), r.kept_sha256) for r in found} == expected
    assert find_repeats(no_docs).collect() == []


def test_marks_differ_in_no_more_bits_than_sets_do_in_elements():
    rng = np.random.default_rng(4)
    first = rng.integers(0, 1 << 52, 300).astype(np.uint64)
    for kept, own in ((300, 0), (290, 3), (250, 60), (0, 300)):
        second = np.concatenate([first[:kept], rng.integers(0, 1 << 52, own).astype(np.uint64)])
        marks = parity_marks(np.repeat([0, 1], [300, len(second)]), np.concatenate([first, second]), 2)
        differing = sum(int(x).bit_count() for x in (marks[0] ^ marks[1]).view(np.uint64))
        assert differing <= 300 - kept + own
        assert (differing == 0) == (kept == 300)

"""The stages of the corpus pipeline, on rows made up for these tests, credentials and insults included."""

import random

import corpus_pipeline
import pytest
from corpus_rows import sentence

from logtide.llm import stages

SCHEMA = "doc_id long, text string, lang string, n_chars int, n_words string, items int, toxicity string, secrets string, `a.b` int, document string, row int"


def rows_of(texts):
    return [(i, text, "en", len(text or ""), "w", 7, "t", "s", 1, "d", 2) for i, text in texts]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(8)
    folder, passage = str(tmp_path_factory.mktemp("tables")), sentence(rng, 20)
    calm = [sentence(rng, 60) for _ in range(120)]
    texts = [*enumerate(calm), *((200 + i, f"vile scum {sentence(rng, 30)} vile scum") for i in range(60))]
    texts += [(300, f"{calm[3]} more"), (3, f"{calm[3]} other"), (4, calm[4]), (None, calm[5]), (None, None), (None, ""), (301, None),
              (302, f"{sentence(rng, 30)} {passage}"), (303, f"{sentence(rng, 30)} password=hunter2hunter2")]
    spark.createDataFrame(rows_of(texts), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i >= 200)) for i in [*range(120), *range(200, 260)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(texts)


def test_each_stage_drops_only_what_it_names_and_keeps_all_columns(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def changes(stage):
        found = stage(spark, docs, folder)
        assert found.schema.simpleString() == docs.schema.simpleString()
        return found.exceptAll(docs).collect(), docs.exceptAll(found).collect()

    made, gone = changes(stages.drop_toxic)
    assert made == [] and {r.doc_id for r in gone} == set(range(200, 260))
    made, gone = changes(stages.drop_near_duplicates)
    assert made == [] and len(gone) == 4 and sorted((r.doc_id or -1) for r in gone)[:3] == [-1, 3, 4]
    made, gone = changes(stages.drop_contaminated)
    assert made == [] and [r.doc_id for r in gone] == [302]
    made, gone = changes(stages.redact_secrets)
    assert [r.doc_id for r in gone] == [r.doc_id for r in made] == [303]
    assert "hunter2" not in made[0].text and made[0].n_chars == len(made[0].text) and made[0].secrets == "s"


def test_pipeline_packs_what_all_stages_keep(spark, tables):
    packed = corpus_pipeline.run(spark, tables[0])
    found = {r.doc_id for r in packed.collect()}
    assert found == {None, 301, 303, *range(120)}


def test_stages_take_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables[0]).collect() == []

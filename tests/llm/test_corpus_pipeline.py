"""The whole corpus pipeline on a small table. Texts, credentials and benchmark items are made up for this test."""

import os
import random

import pytest

import corpus_pipeline

ENGLISH = "the house and this river with their about green never under which people water could other these first".split()
GERMAN = "das haus und dieser fluss mit über grün niemals straße nicht werden können andere zuerst wasser menschen".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    rows = [(k, " ".join(rng.choices(ENGLISH if k % 2 else GERMAN, k=80)), "en" if k % 2 else "de", "web", 1) for k in range(60)]
    item = " ".join(rng.choices(ENGLISH, k=40))
    rows += [(100, rows[4][1], "de", "web", 1), (101, rows[5][1] + " new", "en", "web", 1), (102, f"{rows[7][1]} {item} {rows[9][1]}", "en", "web", 1),
             (103, " ".join(rng.choices(ENGLISH, k=60)) + " password = hunter22hunter", "en", None, None), (104, None, None, None, None), (105, "", "en", "x", 0), (106, "12345 67890", None, None, 11)]
    home = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{home}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{home}/benchmark.parquet")
    return str(home)


def test_each_stage_takes_effect_and_clean_texts_stay(spark, folder):
    assert "TOKENIZER_DIR" in os.environ
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert found.keys() == {*range(60), 103}
    assert all(found[k].text == texts[k] and 4 * found[k].n_tokens == len(found[k].ids) for k in range(60))
    assert found[103].text.endswith("[secret]") and "hunter22" not in found[103].text


def test_stages_return_the_columns_they_got(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for columns in (docs.columns, ["text", "lang", "doc_id"]):
        for _, stage in corpus_pipeline.STAGES[1:4]:
            assert stage(spark, docs.select(columns), folder).columns == columns

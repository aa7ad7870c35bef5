"""The stages from raw documents to token ids on small tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def story(name: str) -> str:
    return " ".join(f"the {name} number {word} went home" for word in ("one", "two", "three", "four"))


@pytest.fixture()
def run_stages(spark, scratch_dir):
    def run(rows, items=()):
        spark.createDataFrame(list(items), "item_id long, text string").write.parquet(
            f"{scratch_dir}/benchmark.parquet")
        docs = spark.createDataFrame([(*row, "web", len(row[1])) for row in rows], SCHEMA)
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
            docs = spark.read.parquet(f"{scratch_dir}/{number}")
        return docs
    return run


def test_rows_without_an_id_of_their_own(run_stages):
    # A made-up credential.
    secret = "9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a"
    leak = story("passage")
    texts = [(None, story("fox")), (None, story("dog")), (None, f'{story("cat")} token = "{secret}"'),
             (None, f"{leak} again"), (7, story("bird")), (7, story("fish")), (8, story("fish")),
             (None, story("fish"))]
    done = run_stages([(*row, "en") for row in texts], [(1, leak)])
    assert done.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids"]
    got = sorted((row.doc_id or 0, row.text) for row in done.collect())
    assert len(got) == 5 and secret not in str(got)
    assert [text for doc, text in got if doc] == [story("bird"), story("fish")]


def test_texts_without_language_labels(run_stages):
    done = run_stages([(1, story("fox"), None), (2, "12 !", None), (3, story("dog"), None)])
    assert sorted(row.doc_id for row in done.collect()) == [1, 3]


def test_own_columns_come_out_unchanged_and_runs_resume(spark, scratch_dir, monkeypatch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(n, story(name), "en", 42.0, "mine", n, "a", "b", "c") for n, name in enumerate(["fox", "dog", "cat"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string, "
                                       "_row long, doc string, id string, component_id string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    done = []

    def counting(number, stage):
        def run(*args):
            done.append(number)
            if number == 3 and done.count(3) == 1:
                raise RuntimeError("lost")
            return stage(*args)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, counting(n, s)) for n, (name, s) in enumerate(STAGES)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, scratch_dir, run_id="once")
    got = corpus_pipeline.run(spark, scratch_dir, run_id="once")
    assert done == [0, 1, 2, 3, 3, 4]
    assert sorted(map(tuple, got.drop("ids").collect())) == rows


def test_empty_documents(run_stages):
    assert run_stages([]).collect() == []

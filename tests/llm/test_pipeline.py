"""The stages of the corpus pipeline on made-up documents with nulls, repeated rows and odd column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

EXTRA = ["ids", "exact", "_spans", "a.b", "row", "further_0"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{c}` int" for c in EXTRA)


def prose(seed: int, n: int = 120) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("b", " ".join(prose(3).split(" ")[10:60]))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    near = prose(1).split(" ")
    near[60] = "changed"
    # A made-up address and password.
    texts = [prose(1), prose(1), " ".join(near), prose(2), prose(2), prose(3), prose(4) + " write to a@b.com, password=hunter2", None, ""]
    ids = [1, 2, 3, 4, 4, 5, 6, 7, None]
    return spark.createDataFrame([(i, t, None if i == 2 else "en", "s", None, *range(len(EXTRA))) for i, t in zip(ids, texts, strict=True)], SCHEMA)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_any_column_name(spark, docs, folder, name, stage):
    for rows in (docs, docs.limit(0)):
        out = stage(spark, rows, folder)
        assert out.columns == docs.columns or name == "tokens"
        for r in out.collect():
            assert [r[f"{c}_of_document" if name == "tokens" and c in ("ids", "exact") else c] for c in EXTRA] == list(range(len(EXTRA)))


def test_decisions_of_the_stages(spark, docs, folder):
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda name: sorted((r.doc_id or 0) for r in stages[name](spark, docs, folder).collect())
    assert ids("quality rules") == [1, 2, 3, 4, 4, 5, 6]
    one_each = ids("near-duplicates")
    assert [i for i in one_each if i in (1, 2, 3, 4, 5, 6)] == [1, 4, 5, 6]
    assert ids("benchmark decontamination") == [0, 1, 2, 3, 4, 4, 6, 7]
    clean = {r.doc_id: r for r in stages["personal data"](spark, docs, folder).collect()}
    assert clean[6].text.endswith(" write to [EMAIL], password=[SECRET]") and clean[1].text == prose(1) and clean[7].text is None
    tokens = stages["tokens"](spark, docs, folder).collect()
    assert len(tokens) == docs.count() and all(r.exact for r in tokens) and "text" not in tokens[0].asDict()


def test_the_whole_pipeline(spark, docs, folder):
    docs.drop(*["`a.b`", "ids"]).write.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in out) == [1, 4, 6] and all(len(r.ids) > 0 and r.exact for r in out)

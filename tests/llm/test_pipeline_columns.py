"""Pipeline stages with extra columns whose names clash with what the operators add. All texts are made up."""

from random import Random

import pytest

import corpus_pipeline
from feedledger.llm import mixing

CLASHING = ["score", "ambiguous", "lang_pred", "_text", "_lang", "_source", "_topic", "row", "class_id", "item_id", "host", "rate", "a.b"]


@pytest.fixture(scope="module")
def documents(spark):
    random = Random(7)
    text = lambda: " ".join("".join(random.choices("th er on an re in".split(), k=3)) for _ in range(40))
    rows = [(k, text(), "en", f"s{k % 3}", 9, *[f"{k}"] * len(CLASHING)) for k in range(30)]
    rows += [(30, None, None, None, None, *[None] * len(CLASHING)), (31, "", None, None, 0, *[None] * len(CLASHING))]
    names = ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars int, {names}")


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_clashing_columns(spark, documents, scratch, stage):
    spark.createDataFrame([(1, "none of this is in them"), (2, "a")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = stage(spark, documents, scratch)
    assert found.columns[: len(documents.columns)] == documents.columns
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) >= set(range(30))
    assert all(rows[k][c] == str(k) for k in range(30) for c in CLASHING)
    assert stage(spark, documents.limit(0), scratch).isEmpty()


def test_mixing_replaces_its_own_columns(documents):
    once = mixing.sample(documents, keep_all=True)
    again = mixing.sample(once, keep_all=True)
    assert again.columns == once.columns
    assert all(r.copies >= 1 for r in again.where("doc_id < 30").collect())

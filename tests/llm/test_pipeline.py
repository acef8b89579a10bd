"""The stages of the corpus pipeline one by one, and all together, on invented documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["_score", "findings", "document", "masked", "decoded", "blob", "id", "_key"]


@pytest.fixture()
def folder(spark, scratch_dir, odd_rows):
    """A data folder: odd documents, near copies, a secret, and toxic documents that share an invented insult."""
    texts = [(100 + i, f"kind words about topic {i} and its {i * i} details in a letter", "a") for i in range(40)]
    texts += [(200 + i, f"you are a vile grobnar number {i * 7} and everybody knows it", "b") for i in range(40)]
    # An invented credential.
    texts += [(300, "the login has password=hunter2hunter2 in it", "c"), (301, "kind words about topic 3 and its 9 details in a letter", "a")]
    rows = [(i, t, "en", s, len(t or "")) for i, t, s in odd_rows + texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.lit("kept") for c in CLASHING}).write.parquet(scratch_dir + "/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i, _, _ in texts if i < 300]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(scratch_dir + "/labels.parquet")
    return scratch_dir


def test_every_stage_keeps_columns_and_takes_effect(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    after = {}
    for name, stage in list(stages.items())[:-1]:
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns
        rows = got.collect()
        assert {r[c] for r in rows for c in CLASHING} == {"kept"}
        assert all((r["n_chars"] or 0) == len(r["text"] or "") for r in rows)
        after[name] = rows
    n = docs.count()
    assert {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in after["toxicity"]} == set(range(200, 240))
    ids = [r["doc_id"] for r in after["near copies"]]
    assert 103 in ids and 301 not in ids and ids.count(1) == 1
    assert len(after["secrets"]) == n
    assert {r["text"] for r in after["secrets"] if r["doc_id"] == 300} == {"the login has [secret] in it"}
    assert all(r["text"].split() for r in after["source mix"])
    tokens = stages["tokens"](spark, docs, folder).collect()
    assert len(tokens) == n and all(r["decodes_exactly"] and r["n_tokens"] == len(r["ids"]) for r in tokens)


def test_the_whole_pipeline(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.where("decodes_exactly").count() == tokens.count() > 40
    assert tokens.where("doc_id BETWEEN 200 AND 239").count() == 0

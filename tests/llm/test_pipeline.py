"""The corpus pipeline end to end and stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from carlot.sources.tables import read_table


def test_stages_keep_the_documents_columns(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == columns, name
        assert kept.count() > 0, name


def test_stages_keep_extra_columns_whatever_their_names(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    names = ["live", "live_id", "_row", "row", "id", "key", "doc", "score", "size", "label", "copies", "_text", "fp"]
    extra = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, extra, small_dir)
        assert kept.columns == extra.columns, name
        assert kept.count() > 0 and kept.filter(" or ".join(f"{n} <> concat('{n}', doc_id)" for n in names)).isEmpty(), name


def test_one_row_of_each_text_stays(spark, small_dir):
    """The texts are made up; rows come repeated, without an id, and with one id for two texts."""
    a, b, c, d = (" ".join(f"{word}{i}" for i in range(40)) for word in ("river", "stone", "cloud", "garden"))
    rows = [(1, a), (1, a), (1, a), (2, b), (3, b), (3, c), (None, c), (None, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, a), (2, b), (3, c), (None, d)}
    assert kept.count() == 4


def test_many_repeated_rows_are_joined_without_the_driver(spark, small_dir, monkeypatch):
    """The texts are made up."""
    monkeypatch.setattr(corpus_pipeline, "BROADCAST_REPEATED", 1)
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("river", "stone", "cloud")]
    docs = spark.createDataFrame([(n, t, "en", "s", len(t)) for n, t in enumerate(texts * 3)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir)
    assert "ResolvedHint (strategy=broadcast)" not in kept._jdf.queryExecution().analyzed().toString()
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == list(enumerate(texts))


def test_stages_take_an_empty_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0, name


def test_pipeline_tokenises_what_the_stages_keep(spark, small_dir):
    tokens = corpus_pipeline.run(spark, small_dir)
    assert tokens.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    assert tokens.count() > 0
    assert tokens.filter("n_tokens <> size(token_ids)").isEmpty()

"""The stages from raw documents to training sequences, over small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, n_chars long, n_words string, own int, hits int"
RANDOM = random.Random(3)
VOCABULARY = [f"{a}{b}" for a in ("ta", "re", "mi", "so", "lu", "ke") for b in ("n", "l", "der", "st", "ving", "")]


def words(n):
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: plain ones, a copy, a shared passage, a benchmark passage, poor and odd ones."""
    folder, passage, item = str(tmp_path_factory.mktemp("corpus")), words(50), words(15)
    plain = [f"{words(60)}\n{words(60)}" for _ in range(5)]
    texts = [*plain, plain[0], f"{words(80)} {passage}", f"{passage} {words(80)}", f"{words(70)} {item} {words(70)}", "too short", "", None]
    rows = [(i, text, len(text or ""), "clash", i, -i) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def after(spark, tables, stage, docs=None):
    docs = spark.read.parquet(f"{tables}/documents.parquet") if docs is None else docs
    kept = stage(spark, docs, tables)
    if stage is not pipeline.pack_sequences:
        assert kept.schema.simpleString() == docs.schema.simpleString()
        rows = kept.collect()
        assert all((r.n_words, r.own, r.hits) == ("clash", r.doc_id, -r.doc_id) for r in rows)
        return {r.doc_id: r for r in rows}
    return kept.collect()


def test_low_quality_goes(spark, tables):
    assert set(after(spark, tables, pipeline.drop_low_quality)) == set(range(9))


def test_one_copy_stays(spark, tables):
    # Texts without words are copies of each other.
    assert set(after(spark, tables, pipeline.drop_near_copies)) == {0, 1, 2, 3, 4, 6, 7, 8, 9, 10}


def test_repeated_passages_are_cut(spark, tables):
    source = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    cut = after(spark, tables, pipeline.cut_repeated_passages)
    assert {i: len(cut[i].text.split()) for i in (0, 5, 6, 7)} == {0: 0, 5: 0, 6: 80, 7: 80}
    assert all(cut[i].n_chars == len(cut[i].text) for i in (0, 5, 6, 7))
    assert all(cut[i] == source[i] for i in (1, 2, 3, 4, 8, 9, 10, 11))


def test_benchmark_passages_go(spark, tables):
    assert set(after(spark, tables, pipeline.drop_benchmark_leaks)) == set(range(12)) - {8}


def test_sequences_hold_every_document(spark, tables):
    pieces = after(spark, tables, pipeline.pack_sequences)
    assert {p.doc_id for p in pieces} == set(range(12))


def test_stages_in_a_row(spark, tables):
    assert {p.doc_id for p in pipeline.run(spark, tables).collect()} == {0, 1, 2, 3, 4, 6, 7}


def test_no_documents(spark, tables):
    nothing = spark.read.parquet(f"{tables}/documents.parquet").where(F.lit(False))
    for _, stage in pipeline.STAGES:
        assert not after(spark, tables, stage, nothing)

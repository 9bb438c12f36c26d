"""The corpus pipeline stage by stage on a small made-up corpus with odd rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, source string, n_links string"
NOTICE = "This line is the same notice in every document."


def prose(pick: random.Random, words: int) -> str:
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents by what should become of them, and the folder with the other tables."""
    pick = random.Random(9)
    item = prose(pick, 30)
    texts = {k: prose(pick, 80) for k in range(40)}
    texts |= {100 + k: texts[k] + " tail" for k in range(5)}  # near copies
    texts |= {200 + k: f"{prose(pick, 50)} {item}" for k in range(3)}  # hold a benchmark item
    texts |= {300 + k: f"{prose(pick, 40)}\n{NOTICE}" for k in range(4)}
    texts |= {400: None, 401: ""}
    rows = [(k, t, "made up", "x") for k, t in texts.items()]
    rows += [rows[0], (None, prose(pick, 60), None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.createDataFrame(rows, SCHEMA).repartition(3), folder


def test_repeated_lines_go_but_for_one(spark, corpus):
    docs, folder = corpus
    kept = STAGES["line dedup"](spark, docs, folder)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert [r.doc_id for r in kept.where(f"text like '%{NOTICE}%'").collect()] == [303]


def test_one_of_near_copies_stays(spark, corpus):
    docs, folder = corpus
    kept = STAGES["n-gram Jaccard join"](spark, docs, folder)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(ids, key=str) == sorted({r.doc_id for r in docs.collect()} - {100, 101, 102, 103, 104}, key=str)


def test_contaminated_documents_go(spark, corpus):
    docs, folder = corpus
    kept = STAGES["benchmark decontamination"](spark, docs, folder)
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {200, 201, 202}
    assert kept.count() == docs.count() - 3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_document_is_packed(spark, corpus):
    docs, folder = corpus
    packed = STAGES["best-fit packing"](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}


@pytest.mark.parametrize("stage", ["line dedup", "n-gram Jaccard join", "benchmark decontamination"])
def test_no_documents(spark, corpus, stage):
    docs, folder = corpus
    assert STAGES[stage](spark, docs.where("false"), folder).collect() == []

"""The toxicity network on labelled texts that it hasn't seen."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm.toxicity import THRESHOLD, _numbered, _training_texts, train, with_toxicity
from tests.conftest import data_root


@pytest.mark.parametrize("size", ["sf0.1"])
def test_held_out_texts(spark, size):
    docs = spark.read.parquet(str(data_root() / size / "documents.parquet"))
    labels = spark.read.parquet(str(data_root() / size / "labels.parquet"))
    model = train(docs, labels, F.col("doc_id") % 4 != 1)
    scored = with_toxicity(docs, model).where("doc_id % 4 = 1").join(labels, "doc_id").select("toxicity", "toxic").toPandas()
    hit, toxic = scored["toxicity"] >= THRESHOLD, scored["toxic"] == 1
    assert (hit & toxic).sum() / max(1, hit.sum()) > 0.9
    assert (hit & toxic).sum() / toxic.sum() > 0.8


def test_odd_texts(table):
    docs = table([(k, t) for k, t in enumerate([None, "", "...", "word " * 20_000, "fine text"] * 4)], "doc_id long, text string")
    labels = table([(k, k % 3 if k % 3 < 2 else None) for k in range(20)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        scores = [r.toxicity for r in with_toxicity(docs, train(docs, known)).collect()]
        assert len(scores) == 20 and all(np.isfinite(s) and 0 <= s <= 1 for s in scores)


def test_every_labelled_text_counts(spark, table):
    # made-up texts: the only examples of one bad word come last in the order of hashed ids
    ids = [r.id for r in spark.range(9000).orderBy(F.xxhash64("id")).collect()]
    words = ["river", "stone", "cloud", "bread", "light", "green", "table", "north"]
    rows = [(i, " ".join([words[k % 8], words[k // 8 % 8], "zorbag" if k > 8200 and k % 2 else "frumpel" if k % 10 == 1 else words[k // 64 % 8], "end"]))
            for k, i in enumerate(ids)]
    docs = table(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.col("text").rlike("zorbag|frumpel").cast("int").alias("toxic"))
    for shard_bytes in (1 << 24, 1 << 16):  # one shard, and several
        model = train(docs, labels, shard_bytes=shard_bytes)
        new = table([(1, "river green zorbag end"), (2, "river green frumpel end"), (3, "river green bread end")], "doc_id long, text string")
        scores = {r.doc_id: r.toxicity for r in with_toxicity(new, model).collect()}
        assert scores[1] >= THRESHOLD and scores[2] >= THRESHOLD > scores[3]


def test_only_labelled_texts_are_shuffled(table):
    # made-up texts, of which one in fifty has a label
    docs = table([(k, f"text {k}".encode()) for k in range(5000)] + [(7, b"again"), (None, b"no id")], "id long, text binary")
    labels = table([(k, k % 2) for k in range(0, 5000, 50)] + [(7, 0), (7, 1), (7, 1), (9999, 0)], "id long, label int")
    kept = [r.id for r in _numbered(docs, labels).collect()]
    assert {7, *range(0, 5000, 50)} <= set(kept) and len(kept) < 110
    texts = _training_texts(docs, labels, 200)
    assert texts.count() == 100 + 4  # both texts of id 7 with either label
    assert texts.select("shard").distinct().count() > 1


def test_ids_of_another_type(table):
    docs = table([(k, f"river {'zorbag' if k % 4 == 0 else 'stone'} {k % 7}") for k in range(400)], "doc_id long, text string")
    labels = table([(float(k), int(k % 4 == 0)) for k in range(400)], "doc_id double, toxic int")
    scores = {r.doc_id: r.toxicity for r in with_toxicity(docs, train(docs, labels)).collect()}
    assert scores[4] >= THRESHOLD > scores[5]

"""The corpus operators applied to whole tables, each returning one checkable row per document, page or vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.ranking import ranked_within
from fleetlens.llm import mixing, packing
from fleetlens.llm.decontaminate import with_overlap
from fleetlens.llm.line_runs import without_repeated_lines
from fleetlens.llm.repeats import without_repeats
from fleetlens.llm.shingle_join import near_duplicates
from fleetlens.llm.storage import saved
from fleetlens.llm.toxicity import THRESHOLD, train, with_toxicity
from fleetlens.llm.training_order import training_shards
from fleetlens.llm.url_templates import judged_urls
from fleetlens.llm.vector_links import linked_vectors


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table(spark, sf_dir, "documents").select("doc_id", "text")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and whether that contaminates it."""
    return with_overlap(_texts(spark, sf_dir), _table(spark, sf_dir, "benchmark"))


def token_training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards in training order; one row per sequence with its place and a checksum."""
    shards = training_shards(_texts(spark, sf_dir))
    return shards.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of each document, how many of them other documents repeat, and a digest of the rest."""
    kept = without_repeated_lines(_texts(spark, sf_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return linked_vectors(_table(spark, sf_dir, "embeddings"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by rule, or by the quality labels of the documents its host serves under the same template."""
    number = F.try_to_number(F.regexp_extract("url", r"^[^?#]*/(\d{1,18})(?:\.html)?/?(?:[?#]|$)", 1), F.lit("9" * 18)).cast("bigint")
    labels = _table(spark, sf_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("good"))
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", number.alias("doc_id"))
    return judged_urls(pages.join(labels, "doc_id", "left").drop("doc_id"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs = _texts(spark, sf_dir)
    model = train(docs, _table(spark, sf_dir, "labels"), ~held_out(F.col("doc_id")))
    scored = with_toxicity(docs, model, keep_text=False)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document that occur earlier in the corpus, and a digest of the rest."""
    kept = without_repeats(_texts(spark, sf_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    return packing.packed_documents(_texts(spark, sf_dir))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(_texts(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 5, 2 and 1 in turn."""
    size = mixing.n_words(F.col("text")).alias("size")
    docs = saved(_table(spark, sf_dir, "documents").select("doc_id", "source", size), "document-sizes")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size"))
    weight = F.element_at(F.array(*map(F.lit, (5, 2, 1))), (F.col("rank") - 1) % 3 + 1)
    ranked = ranked_within(sizes, [], [F.col("source").asc_nulls_last()])
    targets = saved(mixing.capped_targets(ranked.withColumn("weight", weight)), "source-targets")
    taken = mixing.mixed(docs.select("doc_id", F.array("source").alias("sources"), "size"), targets)
    own = targets.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target")
    return taken.join(own, F.col("sources")[0].eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))

"""Drop lines that many documents repeat, with sorted runs of line hashes.

The lines seen so far are kept as runs: tables of line hashes, sorted, with how
many documents held each line and the largest of their ids.  Each new batch is
joined with the runs, which tells its new lines from the known ones, and adds a
run of its own: new lines, and further counts for known ones.  When ``FANOUT`` runs have
gathered on a level, they are merged into one run of the next, so a hash is
rewritten only once for each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import new_folder, saved
from fleetlens.llm.words import line_key

FANOUT = 4
LEAST_CHARS = 20
_RUN = "key binary, n_docs bigint, last_doc bigint, known boolean"


def _key_hash(line: bytes, least_chars: int) -> bytes | None:
    """128-bit hash of a line's key, or null for a key of too few characters."""
    import xxhash

    key = line_key(line)
    if len(key) < least_chars or len(key) < 4 * least_chars and len(key.decode(errors="replace")) < least_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def line_hashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(doc_id, key)``: the distinct hashes of each document's long lines."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = {_key_hash(x, least_chars) for x in (text or b"").split(b"\n") if len(x) >= least_chars} - {None}
                ids += [doc_id] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    return rows.mapInArrow(hashes, "doc_id bigint, key binary")


class LineRuns:
    """Levelled runs of line hashes in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        run.sortWithinPartitions("known", "key").write.partitionBy("known").parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        runs = [self.spark.read.schema(_RUN).parquet(p) for p in paths]
        return reduce(DataFrame.unionByName, runs) if runs else self.spark.createDataFrame([], _RUN)

    def _first_seen(self) -> DataFrame:
        """The run rows that brought a line in: one for each line."""
        return self._read([p for level in self.levels for p in level]).where("not known")

    def lines(self) -> DataFrame:
        """``(key, n_docs, last_doc)`` over all runs."""
        again = self._read([p for level in self.levels for p in level]).where("known").groupBy("key").agg(
            F.sum("n_docs").alias("_more"), F.max("last_doc").alias("_later"))
        return self._first_seen().join(again, "key", "left").select(
            "key", (F.col("n_docs") + F.coalesce("_more", F.lit(0))).alias("n_docs"), F.greatest("last_doc", "_later").alias("last_doc"))

    def new_lines(self, batch: DataFrame) -> DataFrame:
        """Those rows of a batch whose ``key`` no run holds yet."""
        return self._marked(batch).where("not known").drop("known")

    def _marked(self, batch: DataFrame) -> DataFrame:
        """``batch`` with ``known``: whether a run holds the line."""
        seen = self._first_seen().select("key", F.lit(True).alias("_seen"))
        return batch.join(seen, "key", "left").withColumn("known", F.col("_seen").isNotNull()).drop("_seen")

    def add(self, batch: DataFrame) -> None:
        """Add a batch's ``(doc_id, key)`` rows, each document being in one batch only, and compact full levels."""
        self._write(self._marked(batch.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))), 0)
        level = 0
        while len(self.levels[level]) >= FANOUT:
            full, self.levels[level] = self.levels[level], []
            # counts of a line that came in with one of these runs join it there
            self._write(self._read(full).groupBy("key").agg(
                F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"), F.bool_and("known").alias("known")), level + 1)
            level += 1


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_docs: int = 3,
                           least_chars: int = LEAST_CHARS, batches: int = FANOUT) -> DataFrame:
    """``docs`` without the lines that at least ``least_docs`` documents hold, but for the largest id among them.

    Lines are compared without white space at their ends and without the case
    of A-Z; those of fewer than ``least_chars`` characters always stay.  The
    other lines are joined again in their order.  ``n_lines`` and ``n_dropped``
    count lines before dropping, and dropped ones; columns of these names in
    ``docs`` are replaced.  Null and empty texts are one empty line and come
    back empty.  Rows that share an id count as one document; rows without an
    id keep their lines.
    """
    runs = LineRuns(docs.sparkSession)
    hashes = saved(line_hashes(docs, id_col, text_col, least_chars).distinct(), "line-hashes")
    for k in range(batches):
        runs.add(hashes.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k))
    repeated = saved(runs.lines().where(F.col("n_docs") >= least_docs), "repeated-lines")
    # names that no column of docs has
    owner, repeated_keys = (f"_{x}{'_' * max(map(len, docs.columns))}" for x in ("owner", "repeated"))
    dropped = (
        hashes.join(repeated, "key").where("doc_id < last_doc")
        .groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("key").alias(repeated_keys))
    )
    rows = docs.drop("n_lines", "n_dropped").withColumn(text_col, F.col(text_col).cast("string"))
    joined = rows.join(dropped, F.col(id_col) == F.col(owner), "left").drop(owner)
    names = [*rows.columns, "n_lines", "n_dropped"]
    text_at = names.index(text_col)

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(part.column(text_at).cast(pa.binary()).to_pylist(), part.column(repeated_keys).to_pylist(), strict=True):
                lines = (text or b"").split(b"\n")
                gone = set(drop or ())
                kept = [x for x in lines if len(x) < least_chars or _key_hash(x, least_chars) not in gone] if gone else lines
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            columns = part.columns[:-1]
            columns[text_at] = pa.array(texts, pa.binary()).cast(part.schema.field(text_at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names)

    counted = rows.withColumns({"n_lines": F.lit(0).cast("bigint"), "n_dropped": F.lit(0).cast("bigint")}).schema
    return joined.mapInArrow(cut, counted)

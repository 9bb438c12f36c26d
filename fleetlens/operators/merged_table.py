"""A table built from partial results that may arrive in any order and more than once.

Each batch writes its own partial result per key to its own folder.  Reading
combines the parts with functions for which order doesn't matter: maximum,
minimum or sum.  Writing a batch again replaces only its folder, so a
replay changes nothing.  Compaction folds all parts so far into a snapshot;
later reads take the newest snapshot and the parts after it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


def _newest(rows: DataFrame, folder: str) -> int | None:
    """The greatest number of the folders that ``rows`` are read from.  File names tell it, so no file is opened."""
    found = [file.rpartition(f"/{folder}=")[2] for file in rows.inputFiles() if f"/{folder}=" in file]
    return max((int(file.split("/")[0]) for file in found), default=None)


class MergedTable:
    """``schema`` holds the keys and the columns of ``merge``, which names each one's combining aggregate.

    ``folders`` names columns whose values get folders of their own, so that a read can leave most of them out.
    """

    def __init__(self, path: str, schema: StructType | str, merge: dict[str, Callable[[str], Column]], folders: tuple[str, ...] = ()):
        self.folders = folders
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.merge = merge
        self.keys = [c for c in self.schema.fieldNames() if c not in merge]

    def _written(self, spark: SparkSession, folder: str, number: str) -> DataFrame:
        schema = StructType([*self.schema.fields]).add(number, LongType())
        try:
            return spark.read.schema(schema).parquet(f"{self.path}/{folder}")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def _parts(self, spark: SparkSession) -> tuple[DataFrame, bool]:
        """The newest snapshot and all parts after it, and whether there is only the snapshot."""
        snapshots = self._written(spark, "snapshots", "through")
        last = _newest(snapshots, "snapshots/through")
        parts = self._written(spark, "parts", "batch")
        if last is None:
            return parts, False
        old = snapshots.where(F.col("through") == last).withColumnRenamed("through", "batch")
        parts = parts.where(F.col("batch") > last)
        return (old, True) if parts.isEmpty() else (old.unionByName(parts), False)

    def _combined(self, rows: DataFrame) -> DataFrame:
        if not self.merge:
            return rows.select(*self.keys).distinct()
        return rows.groupBy(*self.keys).agg(*[f(c).alias(c) for c, f in self.merge.items()]).select(*self.schema.fieldNames())

    def add(self, rows: DataFrame, batch: int | None = None) -> None:
        """Combine ``rows`` by key and write them as the part of ``batch``.

        Streams pass their batch number.  Other callers leave it out; then the
        part comes after all earlier ones.
        """
        batch = time.time_ns() if batch is None else batch
        self._combined(rows).write.mode("overwrite").partitionBy(*self.folders).parquet(f"{self.path}/parts/batch={batch}")

    def read(self, spark: SparkSession, where: Column | str | None = None, together: Sequence[str] = ()) -> DataFrame:
        """The combined rows.  ``where`` limits what is read and combined; it may use ``batch``.

        ``together`` names keys by which the caller groups next.  Rows are then combined where
        these keys put them, and aren't shuffled a second time.
        """
        rows, combined = self._parts(spark)
        rows = rows if where is None else rows.where(where)
        if combined:  # a snapshot has one row for each key
            return rows.select(*self.schema.fieldNames())
        return self._combined(rows.repartition(*together) if together else rows)

    def compact(self, spark: SparkSession) -> None:
        """Write everything so far as a snapshot.  Parts it covers are not read any more and may be deleted."""
        rows, combined = self._parts(spark)
        # a snapshot that is still the newest must not be written over while it is read
        last = None if combined else _newest(rows, "parts/batch")
        if last is not None:
            self._combined(rows).write.mode("overwrite").partitionBy(*self.folders).parquet(f"{self.path}/snapshots/through={last}")

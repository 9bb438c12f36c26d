"""Streaming reads of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLES


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of files) as a stream with its declared schema.

    New files that land in the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a glob lets the same path name a single file or a folder of part files
    return reader.parquet(os.path.join(base_dir, f"{name}.parque[t]"))

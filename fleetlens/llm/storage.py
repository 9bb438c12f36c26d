"""Where the operators keep intermediate tables.

Every intermediate result that later steps read more than once, or that must
not change when a lost executor's work is repeated, is written as Parquet to a
new folder under the session's shared checkpoint folder and read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for new output that no other run uses."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table, which has no lineage beyond its files."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

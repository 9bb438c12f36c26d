"""Loading the exported inventory tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import INVENTORY_TABLES
from fleetlens.sources import load_inventory


def inventory_summary(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load every inventory export with its declared schema and report rows, columns and the values of each column per table.

    Fails when a declared column is missing from an export.
    """
    ext = {"parquet": "parquet", "csv": "csv", "json": "json"}[fmt]
    parts = []
    for name in INVENTORY_TABLES:
        df = load_inventory(spark, os.path.join(base_dir, f"{name}.{ext}"), name, fmt)
        filled = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.count(c))])
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), filled.alias("filled")).select(
            F.lit(name).alias("table_name"), F.lit(fmt).alias("format"), "rows", F.lit(len(df.columns)).alias("columns"), "filled"
        ))
    return reduce(DataFrame.unionByName, parts)

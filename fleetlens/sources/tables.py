"""Typed scans of the input tables.

Tables are Parquet files or folders named ``<table>.parquet`` under a base
folder.  Each is read with its declared schema, so column pruning and filter
pushdown reach the scan and no job depends on schema inference.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from fleetlens.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


class MissingColumnError(ValueError):
    """A file lacks a column that the table's schema declares."""


def _is_nested(schema: StructType) -> bool:
    return any(isinstance(f.dataType, (ArrayType, MapType, StructType)) for f in schema.fields)


def load_inventory(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read an exported inventory table from Parquet, CSV or JSON with its declared schema.

    Columns are matched by name, in every file.  :class:`MissingColumnError`
    is raised when a file lacks a declared column.  JSON documents may leave out null
    members, so there a column only has to occur in some document.
    """
    schema, fmt = TABLES[table], fmt.lower()
    if fmt == "json":
        _require(table, path, schema, spark.read.json(path).columns)
        return spark.read.schema(schema).json(path)
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}; use parquet, csv or json")
    if fmt == "csv" and _is_nested(schema):
        raise ValueError(f"{table} has list columns and cannot be read from CSV")
    headers: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(spark.read.format(fmt).option("header", True).load(path).inputFiles()):
        columns = spark.read.format(fmt).option("header", True).load(file).columns
        _require(table, file, schema, columns)
        headers.setdefault(tuple(columns), []).append(file)
    if fmt == "parquet" or not headers:
        return spark.read.schema(schema).format(fmt).load(path)
    types = {f.name: f.dataType for f in schema.fields}
    parts = [
        spark.read.schema(StructType([StructField(c, types.get(c, StringType())) for c in columns])).option("header", True).csv(files)
        for columns, files in headers.items()
    ]
    return reduce(DataFrame.unionByName, [p.select(*schema.fieldNames()) for p in parts])


def _require(table: str, path: str, schema: StructType, columns: list[str]) -> None:
    missing = [c for c in schema.fieldNames() if c not in columns]
    if missing:
        raise MissingColumnError(f"{table} at {path} lacks declared column(s): {', '.join(missing)}")

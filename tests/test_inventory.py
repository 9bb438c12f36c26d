"""Loading inventory exports from Parquet, CSV and JSON with declared schemas."""

from __future__ import annotations

import os

import pytest

from fleetlens.sources import load_inventory, read_table
from fleetlens.sources.tables import MissingColumnError


def test_csv_and_json_round_trip(spark, small_dir, scratch):
    comps = read_table(spark, small_dir, "computers")
    comps.write.option("header", True).csv(os.path.join(scratch, "computers.csv"))
    comps.write.json(os.path.join(scratch, "computers.json"))
    want = sorted(map(tuple, comps.collect()))
    assert sorted(map(tuple, load_inventory(spark, os.path.join(scratch, "computers.csv"), "computers", "csv").collect())) == want
    assert sorted(map(tuple, load_inventory(spark, os.path.join(scratch, "computers.json"), "computers", "json").collect())) == want
    ups = read_table(spark, small_dir, "updates")
    ups.write.json(os.path.join(scratch, "updates.json"))
    got = load_inventory(spark, os.path.join(scratch, "updates.json"), "updates", "json")
    assert got.count() == ups.count() and got.schema == ups.schema


def test_missing_column_fails(spark, small_dir, scratch):
    comps = read_table(spark, small_dir, "computers").drop("last_sync")
    comps.write.parquet(os.path.join(scratch, "c.parquet"))
    comps.write.option("header", True).csv(os.path.join(scratch, "c.csv"))
    with pytest.raises(MissingColumnError):
        load_inventory(spark, os.path.join(scratch, "c.parquet"), "computers")
    with pytest.raises(MissingColumnError):
        load_inventory(spark, os.path.join(scratch, "c.csv"), "computers", "csv")
    with pytest.raises(ValueError):
        load_inventory(spark, os.path.join(scratch, "c.csv"), "servers", "csv")

"""The skew-safe ranking helpers agree with plain window functions, also for a hot group."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.functions.ranking import previous_within, ranked_within, running_within, values_at


@pytest.fixture()
def uncoalesced(spark):
    """Keep every range partition, so a hot group of a small test table spans several slices."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, before)


def test_previous_within_matches_lag_with_a_hot_group(uncoalesced):
    spark = uncoalesced
    # one group holds most rows, so range slicing cuts it across several partitions
    hot = [("h", "v", i, i * 3) for i in range(3000)]
    cold = [(f"c{i % 7}", "v", i, -i) for i in range(50)]
    odd = [("x", None, 5, 1), ("x", None, 2, 2)]  # a null key part still forms one group
    df = spark.createDataFrame(hot + cold + odd, "host string, volume string, t long, value long")
    got = previous_within(df, ["host", "volume"], ["t"], ["t", "value"], "p")
    want = df.withColumn("p", F.lag(F.struct("t", "value")).over(Window.partitionBy("host", "volume").orderBy("t")))

    def rows(frame):
        return sorted((r["host"], r["volume"] or "", r["t"], None if r["p"] is None else tuple(r["p"])) for r in frame.collect())

    assert rows(got) == rows(want)
    assert got.count() == df.count()
    slices = df.repartitionByRange("host", "volume", "t").where("host = 'h'").select(F.spark_partition_id()).distinct().count()
    assert slices > 1


@pytest.fixture()
def readings(uncoalesced):
    """One group holds most rows; another has no name."""
    rows = [("h", i, (i * 37) % 101) for i in range(3000)] + [("c", i, None) for i in range(3)]
    rows += [(None, i, i % 5) for i in range(2000)]
    return uncoalesced.createDataFrame(rows, "host string, t long, value long").repartition(6)


def test_ranks_keep_rows_without_a_group(readings):
    got = ranked_within(readings, ["host"], [F.col("t")])
    want = readings.withColumn("rank", F.row_number().over(Window.partitionBy("host").orderBy("t")))
    assert got.count() == readings.count()
    assert got.exceptAll(want).isEmpty()


@pytest.mark.parametrize("kind, total", [("max", F.max), ("sum", F.sum)])
def test_running_values_match_a_window(readings, kind, total):
    rows = readings if kind == "max" else readings.where("value is not null")
    got = running_within(rows, ["host"], ["t"], "value", kind)
    over = Window.partitionBy("host").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.withColumn("running", total("value").over(over))
    assert got.count() == rows.count()
    assert got.exceptAll(want).isEmpty()


def test_several_running_values_at_once(readings):
    rows = readings.where("value is not null").withColumn("half", F.col("value") / 2)
    got = running_within(rows, ["host"], ["t"], {"value": "upto", "half": "half_upto"}, "sum")
    assert got.where("upto <> 2 * half_upto").isEmpty()
    assert got.drop("half", "half_upto").exceptAll(running_within(rows.drop("half"), ["host"], ["t"], "value", "sum", "upto")).isEmpty()


def test_values_at_places_of_a_hot_group(readings):
    rows = readings.where("host is not null").withColumn("value", F.when(F.col("t") % 10 > 0, F.col("value")))
    got = {r["host"]: r for r in values_at(rows, ["host"], "value", {"first": lambda n: F.lit(1), "last": lambda n: n, "tenth": lambda n: F.lit(10)}).collect()}
    values = sorted((i * 37) % 101 for i in range(3000) if i % 10)
    assert tuple(got["h"]) == ("h", 2700, 300, values[0], values[-1], values[9])
    assert tuple(got["c"]) == ("c", 0, 3, None, None, None)


def test_failed_names_of_a_hot_title_are_joined_across_slices(uncoalesced):
    from datetime import datetime

    from fleetlens.operators.health import failed_installs_by_update

    spark = uncoalesced
    n = 2000
    # made up for the test: computer names, some repeated, one missing
    computers = [(f"c{i}", f"host{i % 1500:04d}") for i in range(n)] + [("cnull", None)]
    updates = [("u1", "Hot Fix"), ("u2", "hot fix"), ("u3", "Other")]
    t = datetime(2024, 1, 1)
    current = [(f"c{i}", "u1", 5, t) for i in range(n)] + [("c7", "u2", 5, t), ("cnull", "u1", 5, t),
                                                            ("c1", "u3", 5, t), ("c2", "u3", 2, t)]
    co = spark.createDataFrame(computers, "computer_id string, name string")
    up = spark.createDataFrame(updates, "update_id string, title string")
    cur = spark.createDataFrame(current, "computer_id string, update_id string, state int, changed_at timestamp")
    got = {r["update_title"]: r["computer_names"] for r in failed_installs_by_update(co, cur, up).collect()}
    names = {cid: name for cid, name in computers}
    hot = sorted([names[f"c{i}"] for i in range(n)] + [names["c7"]])
    assert got == {"Hot Fix": ", ".join(hot), "Other": names["c1"]}


def test_running_values_are_put_together_where_they_were_made(readings, capsys):
    readings.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        running_within(readings.where("value is not null"), ["host"], ["t"], "value", "sum").explain()
    finally:
        readings.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan

"""Exact row numbers, running values and order statistics within groups that may be very large.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group in one
task.  When one group holds a third of all rows, that task is the job.  Here
the rows are range-partitioned on (group, order keys), so a hot group is cut
into many sorted slices; each slice learns how many rows of its group come
before it from a small per-slice count table, and adds its local position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpointed

# Slice and sequence ids come from the physical partitioning, and the helpers
# below read them from several branches.  A checkpoint computes them once, so
# every branch sees the same ids; a lost executor reloads the written slices.


def _with_blocks(rows: DataFrame, blocks: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add to each row the columns of its (slice, group) block.  Null is a group like any other.

    ``blocks`` has at most slices + groups rows.  Adaptive execution broadcasts
    it when its measured size is small, else shuffles it.
    """
    keys = ["_slice", *group_cols]
    named = {c: f"_key{i}" for i, c in enumerate(keys)}
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in named.items()]
    return rows.join(blocks.withColumnsRenamed(named), same, "left").drop(*named.values())


def ranked_within(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group under ``order``.

    ``order`` must be a total order within each group (end it with a unique
    key), which also makes the numbering identical on recomputation.
    """
    keys = [F.col(c) for c in group_cols] + order
    sliced = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = checkpointed(sliced.withColumn("_slice", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id()))
    # one row per (slice, group): at most slices + groups rows
    blocks = tagged.groupBy("_slice", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    blocks = blocks.select("_slice", *group_cols, "_offset", "_first")
    return (
        _with_blocks(tagged, blocks, group_cols)
        .withColumn(name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int"))
        .drop("_slice", "_seq", "_offset", "_first")
    )


def previous_within(df: DataFrame, group_cols: list[str], order_cols: list[str], carry: list[str],
                    name: str = "prev") -> DataFrame:
    """Add ``name``: a struct of the ``carry`` columns of the previous row in the group, or null.

    The same result as ``lag(struct(carry)) over (partition by group order by
    order_cols)``, without sorting a whole group in one task.  Rows are
    range-partitioned on (group, order), so a hot group is cut into many
    slices.  Each slice takes its previous rows locally, and the first row of
    each (slice, group) block gets the last row of the block before it from a
    table of at most slices + groups rows.  ``order_cols`` must be unique
    within a group.
    """
    rec = F.struct(*[F.col(c) for c in carry])
    keys = [F.col(c) for c in group_cols + order_cols]
    sliced = checkpointed(df.repartitionByRange(*keys).withColumn("_slice", F.spark_partition_id()))
    local = sliced.withColumn(name, F.lag(rec).over(Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)))
    tails = sliced.groupBy("_slice", *group_cols).agg(F.max(F.struct(*order_cols, rec.alias("_r"))).alias("_t"))
    fills = tails.select(
        "_slice", *group_cols,
        F.lag(F.col("_t._r")).over(Window.partitionBy(*group_cols).orderBy("_slice")).alias("_fill"),
    ).where(F.col("_fill").isNotNull())
    inner = local.where(F.col(name).isNotNull())
    firsts = _with_blocks(local.where(F.col(name).isNull()).drop(name), fills, group_cols)
    return inner.unionByName(firsts.withColumnRenamed("_fill", name)).drop("_slice")


# How each kind of running value starts from what came before the slice.
RUNNING = {
    "sum": (F.sum, lambda before, here: F.coalesce(before, F.lit(0)) + here),
    "max": (F.max, F.greatest),
}


def running_within(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str | dict[str, str], kind: str,
                   name: str = "running") -> DataFrame:
    """Add ``name``: the ``sum`` or ``max`` of ``value`` from the first row of the group up to this one.

    The same result as an aggregate over ``rows between unbounded preceding and
    current row``, without sorting a whole group in one task.  For a maximum,
    null values count as missing; a sum needs values that are not null.
    A dict as ``value`` names several columns, each with the name of its running value.
    """
    names = value if isinstance(value, dict) else {value: name}
    total, combine = RUNNING[kind]
    keys = [F.col(c) for c in group_cols + order_cols]
    sliced = checkpointed(df.repartitionByRange(*keys).withColumn("_slice", F.spark_partition_id()))
    here = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sliced.groupBy("_slice", *group_cols).agg(*[total(c).alias(f"_before_{n}") for c, n in names.items()])
    blocks = blocks.select("_slice", *group_cols, F.count("_slice").over(earlier).alias("_earlier"),
                           *[total(f"_before_{n}").over(earlier).alias(f"_before_{n}") for n in names.values()])
    # only the first group of a slice can begin in an earlier one, so at most one block a slice is left to send
    carried = F.broadcast(blocks.where("_earlier > 0").drop("_earlier"))
    return (
        _with_blocks(sliced.withColumns({n: total(c).over(here) for c, n in names.items()}), carried, group_cols)
        .withColumns({n: combine(F.col(f"_before_{n}"), F.col(n)) for n in names.values()})
        .drop("_slice", *[f"_before_{n}" for n in names.values()])
    )


def values_at(df: DataFrame, group_cols: list[str], value: str, places: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per group, the exact values at given places of the sorted order.

    ``places`` maps a result column to a function from the number of values to a
    place, counted from 1.  Equal values are counted before the shuffle, and
    a hot group is cut into slices.  Columns: the group, ``values`` and ``nulls``
    (how many rows have a value and how many don't), and one per place, null
    for a group without values.  Group columns must not be null.
    """
    counts = df.groupBy(*group_cols, value).agg(F.count(value).alias("_n"), F.count_if(F.col(value).isNull()).alias("_nulls"))
    upto = running_within(counts, group_cols, [value], "_n", "sum", "_upto")
    sizes = upto.groupBy(*group_cols).agg(F.max("_upto").alias("values"), F.sum("_nulls").alias("nulls"))
    found = upto.where(F.col(value).isNotNull()).join(sizes, group_cols).groupBy(*group_cols).agg(
        *[F.min(F.when(F.col("_upto") >= place(F.col("values")), F.col(value))).alias(c) for c, place in places.items()]
    )
    return sizes.join(found, group_cols, "left")

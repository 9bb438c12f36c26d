"""Walking parent links: ancestors and descendants in an adjacency list.

Target groups and patch servers both form trees given as ``(id, parent_id)``
rows.  The walk is a loop of joins, one per level, until no path grows.  Each
path remembers a node that it passed, a later one whenever its length reaches a
power of two.  Meeting that node again means that the links form a cycle, which
raises; this finds cycles above the start as well.  Every few levels the frontier
is written with a reliable ``checkpoint()``, so a deep tree never builds a plan of
unbounded depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpointed

# Levels between reliable checkpoints of the frontier.
CHECKPOINT_EVERY = 4


class CycleError(ValueError):
    """Parent links form a cycle."""


def ancestor_paths(nodes: DataFrame, id_col: str, parent_col: str, starts: DataFrame | None = None) -> DataFrame:
    """All ``(start, node, depth)`` with ``node`` reached from ``start`` by ``depth`` parent steps.

    ``depth`` 0 is the start itself.  A parent that names no existing node ends
    the chain.  ``starts`` (a one-column frame of ids) limits the walk; by
    default every node is a start.
    """
    ids = nodes.select(F.col(id_col).alias("node")).distinct()
    edges = (
        nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent"))
        .where(F.col("parent").isNotNull())
        .join(ids.withColumnRenamed("node", "parent"), "parent", "left_semi")
    )
    first = ids["node"] if starts is None else F.col(starts.columns[0])
    frontier = (ids if starts is None else starts).select(first.alias("start"), first.alias("node"), first.alias("passed"))
    levels, depth = [], 0
    while True:
        levels.append(frontier.select("start", "node", F.lit(depth).alias("depth")))
        depth += 1
        frontier = frontier.join(edges, "node").select("start", F.col("parent").alias("node"), "passed")
        if depth % CHECKPOINT_EVERY == 0:
            frontier = checkpointed(frontier)
        paths, cycles = frontier.agg(F.count(F.lit(1)), F.count_if(F.col("node") == F.col("passed"))).first()
        if cycles:
            raise CycleError(f"parent links of {id_col} form a cycle")
        if not paths:
            break
        if depth & (depth - 1) == 0:
            frontier = frontier.withColumn("passed", F.col("node"))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out

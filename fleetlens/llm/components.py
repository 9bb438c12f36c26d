"""Connected components of a link table of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` that is not its component's smallest id.

    ``edges`` has two integer columns; direction, repeats and self-links do not
    matter.  ``component`` is the smallest id reachable.  Alternating star
    steps hang every id on the smallest neighbour seen so far, first for larger
    neighbours, then for smaller ones, until nothing changes.  A step never
    gathers a neighbourhood in one place: minima are pre-aggregated, written and
    joined back, so an id with very many links is split like any skewed join key.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    stars = saved(stars, "links")
    before = _fingerprint(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(saved(low, "lowest"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(low.withColumnRenamed("m", "v")).distinct()
        )
        stars = saved(small, "links")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))

"""Link similar vectors: an exact cosine join with cover trees.

Vectors are first gathered around pivots, the upper level of the tree; each
pivot's radius covers its vectors.  Pairs of blocks whose pivots are further
apart than both radii and the threshold hold no link and are never formed.
Each other pair goes to one task.  There, nested balls with halving radii are
compared from the top: a pair of balls is left when it is too far apart, counted
whole when it is so close that all its vectors link, and else split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import saved

LEAST_COSINE = 0.93
BLOCK_ROWS = 4000
MOST_PIVOTS = 4096
_LEAF, _BALLS = 64, 32
_SLACK = 1e-6  # radians; what lies closer to a bound is compared itself


@dataclass
class Ball:
    """Rows within ``radius`` (an angle) of a centre that is one of them, and the balls inside."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    inner: list[Ball] = field(default_factory=list)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1.0, 1.0))


def cover_tree(units: np.ndarray, rows: np.ndarray) -> Ball:
    """Balls within balls, each of at most half the radius.  Rows that lie too far apart for that stay together as a leaf."""
    ball = Ball(units[rows[0]], 0.0, rows)
    ball.radius = float(_angle(units[rows] @ ball.centre).max())
    if len(rows) > _LEAF and ball.radius > _SLACK:
        left, single = rows, []
        for _ in range(_BALLS):
            if not len(left):
                break
            near = _angle(units[left] @ units[left[0]]) <= ball.radius / 2
            (ball.inner if near.sum() > 1 else single).append(left[near])
            left = left[~near]
        rest = np.concatenate([*single, left])
        ball.inner = [cover_tree(units, r) for r in ball.inner]
        if ball.inner and len(rest):
            ball.inner.append(Ball(units[rest[0]], float(_angle(units[rest] @ units[rest[0]]).max()), rest))
    return ball


class DualSearch:
    """Counts each row's linked vectors and gathers links that connect them."""

    def __init__(self, units: np.ndarray, weight: np.ndarray, least_cosine: float):
        self.units, self.weight, self.least = units, weight, least_cosine
        self.reach = float(np.arccos(least_cosine))
        self.count = np.zeros(len(units), np.int64)
        self.links: list[np.ndarray] = []

    def _star(self, rows: np.ndarray, centre: np.ndarray | int) -> None:
        self.links.append(np.stack([rows, np.broadcast_to(centre, rows.shape)], 1))

    def _compare(self, a: np.ndarray, b: np.ndarray, same: bool) -> None:
        for start in range(0, len(a), 512):
            part = a[start : start + 512]
            linked = self.units[part] @ self.units[b].T >= self.least
            if same:
                linked[np.arange(len(part)), start + np.arange(len(part))] = False
            if not linked.any():
                continue
            ones = linked.astype(np.float64)
            self.count[part] += (ones @ self.weight[b]).astype(np.int64)
            if not same:
                self.count[b] += (self.weight[part] @ ones).astype(np.int64)
            # the smallest row that each one reaches in this comparison
            low_a, low_b = part.copy(), b.copy()
            while True:
                new_a = np.minimum(low_a, np.where(linked, low_b, len(self.units)).min(axis=1))
                new_b = np.minimum(low_b, np.where(linked, new_a[:, None], len(self.units)).min(axis=0))
                if (new_a == low_a).all() and (new_b == low_b).all():
                    break
                low_a, low_b = new_a, new_b
            self._star(part, low_a)
            self._star(b, low_b)

    def run(self, a: Ball, b: Ball) -> None:
        """Compare every row of ``a`` with every row of ``b``, or all pairs inside when both are the same ball."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            apart = 0.0 if a is b else float(_angle(a.centre @ b.centre))
            if apart - a.radius - b.radius > self.reach + _SLACK:
                continue
            if apart + a.radius + b.radius < self.reach - _SLACK:
                self.count[a.rows] += self.weight[b.rows].sum() - (self.weight[a.rows] if a is b else 0)
                if a is not b:
                    self.count[b.rows] += self.weight[a.rows].sum()
                    self._star(b.rows, a.rows[0])
                self._star(a.rows, a.rows[0])
            elif a is b:
                if a.inner:
                    stack += [(x, y) for k, x in enumerate(a.inner) for y in a.inner[k:]]
                else:
                    self._compare(a.rows, a.rows, same=True)
            elif a.inner and (not b.inner or a.radius >= b.radius):
                stack += [(x, b) for x in a.inner]
            elif b.inner:
                stack += [(a, x) for x in b.inner]
            else:
                self._compare(a.rows, b.rows, same=False)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes; what has no direction is left out."""
    import xxhash

    kinds = pa.schema([("vec_id", pa.int64()), ("part", pa.string()), ("vector", pa.int64()), ("unit", pa.binary())])
    for batch in batches:
        out = []
        for vec_id, part, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            vector = np.array(values, np.float64)  # null components become NaN
            norm = np.linalg.norm(vector / (np.abs(vector).max() or 1)) * np.abs(vector).max() if len(vector) else 0.0
            if np.isfinite(norm) and norm > 0:
                unit = (vector / norm).tobytes()
                out.append({"vec_id": vec_id, "part": f"{part}/{len(vector)}", "unit": unit,
                            "vector": int(np.uint64(xxhash.xxh3_64_intdigest(unit)).astype(np.int64))})
        yield pa.RecordBatch.from_pylist(out, kinds)


def _matrix(units: pd.Series | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def _cells(distinct: DataFrame, block_rows: int) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """``distinct`` with the ``cell`` of the nearest pivot and the ``angle`` to it; and the pivots.

    Pivots are chosen by hash, about ``MOST_PIVOTS`` at most; which ones they are changes no result.
    """
    share = min(1 / block_rows, MOST_PIVOTS / max(1, distinct.count()))
    chosen = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(share * (1 << 30))).select("part", "unit").toPandas()
    pivots = {part: _matrix(rows["unit"].tolist()) for part, rows in chosen.groupby("part")}
    shared = distinct.sparkSession.sparkContext.broadcast(pivots)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            rows["cell"], rows["angle"] = -1, np.pi
            for part, own in rows.groupby("part"):
                if part in shared.value:
                    cosine = _matrix(own["unit"].tolist()) @ shared.value[part].T
                    best = cosine.argmax(axis=1)
                    rows.loc[own.index, "cell"] = best
                    rows.loc[own.index, "angle"] = _angle(cosine[np.arange(len(own)), best])
            yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    cells = distinct.mapInArrow(nearest, "part string, vector bigint, vec_id bigint, n bigint, unit binary, cell bigint, angle double")
    return cells, pivots


def _near_blocks(cells: DataFrame, pivots: dict[str, np.ndarray], block_rows: int,
                 reach: float) -> tuple[DataFrame, DataFrame]:
    """``(part, cell, block, pair)``: the pairs of blocks in which each block is compared; and the cells' sizes."""
    size = saved(cells.groupBy("part", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("angle").alias("radius")), "cell-sizes")
    known = dict(iter(size.where("cell >= 0").toPandas().groupby("part")))  # one row for each pivot
    shared = cells.sparkSession.sparkContext.broadcast((pivots, known))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivots, known = shared.value
        for rows in batches:
            for part, cell, n, radius in zip(rows["part"], rows["cell"], rows["n"], rows["radius"], strict=True):
                others = pd.DataFrame({"cell": [cell], "n": [n]})  # a part without pivots is one cell
                if cell >= 0:
                    others = known[part][known[part]["cell"] >= cell]
                    apart = _angle(pivots[part][others["cell"]] @ pivots[part][cell])
                    others = others[apart - others["radius"] - radius <= reach + _SLACK]
                ni, nj = -(-n // block_rows), -(-others["n"] // block_rows)
                yield pd.DataFrame({"part": part, "i": cell, "j": others["cell"], "ni": ni, "nj": nj})

    near = size.mapInPandas(compare, "part string, i bigint, j bigint, ni bigint, nj bigint")
    grid = near.select("part", "i", "j", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("ni") - 1)).alias("bi"), "nj").select(
        "part", "i", "j", "bi", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("nj") - 1)).alias("bj")).where("i <> j or bi <= bj")
    pair = F.struct("i", "bi", "j", "bj").alias("pair")
    ends = F.array_distinct(F.array(F.struct(F.col("i").alias("cell"), F.col("bi").alias("block")), F.struct(F.col("j").alias("cell"), F.col("bj").alias("block"))))
    return grid.select("part", pair, F.explode(ends).alias("e")).select("part", "e.cell", "e.block", "pair"), size


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", part_col: str = "label",
                   least_cosine: float = LEAST_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(id, n_links, component_id, kept)`` of every vector.

    Vectors link when ``part_col`` is equal and not null and their cosine, in
    double precision, is ``least_cosine`` or more.  ``n_links`` counts the others that one links
    with; ``component_id`` is the smallest id reachable by links; ``kept`` marks
    the vector of that id.  Vectors that are null, empty or zero, or hold null or
    non-finite components, and vectors of different lengths don't link.
    Every row comes back once.  Rows that share an id share its results: the most links and
    the smallest component; rows without an id link with nothing.
    """
    ids = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"))
    given = vectors.where(F.col(id_col).isNotNull() & F.col(part_col).isNotNull() & F.col(vector_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(part_col).cast("string").alias("part"), F.col(vector_col).cast("array<double>"))
    units = saved(given.mapInArrow(_units, "vec_id bigint, part string, vector bigint, unit binary"), "units")
    distinct = saved(units.groupBy("part", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n"), F.first("unit").alias("unit")), "vectors")
    cells, pivots = _cells(distinct, block_rows)
    cells = saved(cells, "cells")
    near, size = _near_blocks(cells, pivots, block_rows, float(np.arccos(least_cosine)))
    blocks = size.select("part", "cell", F.ceil(F.col("n") / block_rows).alias("blocks"))
    dealt = cells.join(blocks, ["part", "cell"]).withColumn("block", F.pmod(F.xxhash64("vector"), F.col("blocks")))
    least = least_cosine

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", ignore_index=True)
        search = DualSearch(_matrix(rows["unit"].tolist()), rows["n"].to_numpy(), least)
        first = rows["pair"].iloc[0]
        in_a = ((rows["cell"] == first["i"]) & (rows["block"] == first["bi"])).to_numpy()
        sides = [cover_tree(search.units, np.flatnonzero(side)) for side in (in_a, ~in_a) if side.any()]
        if first["i"] == first["j"] and first["bi"] == first["bj"]:
            search.run(sides[0], sides[0])
        elif len(sides) == 2:
            search.run(*sides)
        vec_id = rows["vec_id"].to_numpy()
        links = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *search.links]), axis=0)
        links = links[links[:, 0] != links[:, 1]]
        counted = np.flatnonzero(search.count)
        return pd.DataFrame({"vec_id": np.concatenate([vec_id[links[:, 0]], vec_id[counted]]),
                             "other": pd.array(np.concatenate([vec_id[links[:, 1]], vec_id[counted]]), "Int64"),
                             "n": np.concatenate([np.zeros(len(links), np.int64), search.count[counted]])})

    found = dealt.join(near, ["part", "cell", "block"]).select("part", "pair", "cell", "block", "vec_id", "n", "unit")
    found = saved(found.groupBy("part", "pair").applyInPandas(join, "vec_id bigint, other bigint, n bigint"), "vector-links")
    groups = connected_components(found.select("vec_id", "other"))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("links"))
    by_vector = (
        distinct.select("part", "vector", "vec_id", "n").join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("part", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    linked = units.select("vec_id", "part", "vector").join(by_vector, ["part", "vector"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    out = ids.join(linked, "vec_id", "left").select(
        F.col("vec_id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col(id_col) == F.col("component_id"))

"""Group near-duplicate texts: an exact Jaccard join of word shingles with a prefix tree.

Texts with equal shingle sets are one set from the start.  Sets that may link
are brought together by minwise hashes: two sets at the least similarity share
none of ``BANDS`` bands with a probability below one in a billion, whatever
their sizes, and a less similar pair rarely shares any.  Each gathering of sets
is then joined exactly.  Its sets go into a prefix tree with the most common
shingles first.  A search walks down the tree, keeps the overlap that all sets
below a node share, and leaves a branch when what remains can't make the
similarity any more, or when everything below is already in the same group.

A very large gathering is dealt to blocks, each joined on its own.  A few of its
sets go to every block, which connects the copies in all blocks in one pass.
Only what is outside the gathering's largest group then has to meet all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import saved
from fleetlens.llm.words import spaced_words

SHINGLE = 5  # words
PERCENT = 75
BANDS, BAND_ROWS = 80, 5
BLOCK_SHINGLES = 500_000
SHARED = 8  # the sets in every block make up about one part in so many of a block
_RANDOM = np.random.default_rng(10)
_FACTOR = _RANDOM.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RANDOM.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)
_ODD = _RANDOM.integers(0, 2**62, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, words: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; fewer words are one shingle, none are none."""
    import xxhash

    found = spaced_words(text)
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(hashes))
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(mixed)]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; sets share a band's key if their ``BAND_ROWS`` minwise hashes agree."""
    low = np.full(len(_FACTOR), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(16)).astype(np.uint32)
    for start in range(0, len(short), 512):
        low = np.minimum(low, (short[start : start + 512, None] * _FACTOR + _SHIFT).min(axis=0))
    keys = (low.astype(np.uint64).reshape(BANDS, BAND_ROWS) * _ODD).sum(axis=1, dtype=np.uint64)
    return keys ^ (keys >> np.uint64(31))


def _signatures(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        kinds = (pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            out = []
            for text in batch["text"].to_pylist():
                own = shingle_set(text, words)
                key = np.uint64(xxhash.xxh3_64_intdigest(own.tobytes())).astype(np.int64)
                out.append((len(own), key if len(own) else None, band_keys(own).tobytes() if len(own) else None))
            columns = zip(*out, strict=True) if out else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "text_key", "n_shingles", "set_id", "bands"])

    return rows


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(ids, BANDS))], ["band", "set_id"])


def _links(a: np.ndarray, b: np.ndarray, band: np.ndarray | None = None) -> pa.RecordBatch:
    keys = pa.nulls(len(a), pa.int64()) if band is None else pa.array(band)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), keys], ["a", "b", "band"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``(band, set_id)`` sorted: a link from each set to the first one with its key.

    The first and the last key of a partition may go on in the next one, so for
    these the first set comes with its key too.
    """
    begun = None  # the key with which the last batch ended, and its first set
    for batch in batches:
        if not batch.num_rows:
            continue
        band, ids = batch["band"].to_numpy(), batch["set_id"].to_numpy()
        new = np.concatenate([[True], band[1:] != band[:-1]])
        first = ids[new]
        if begun is None:
            yield _links(first[:1], first[:1], band[:1])
        elif begun[0] == band[0]:
            first[0] = begun[1]
        begun = band[-1], first[-1]
        first = first[np.cumsum(new) - 1]
        other = first != ids
        yield _links(ids[other], first[other])
    if begun is not None:
        yield _links(np.array([begun[1]]), np.array([begun[1]]), np.array([begun[0]]))


def _gathered(signatures: DataFrame) -> DataFrame:
    """``(id, component)`` of sets that share a band, directly or through others."""
    sets = signatures.where("n_shingles > 0").select("set_id", "bands")
    keys = sets.mapInArrow(_band_rows, "band bigint, set_id bigint").repartitionByRange("band", "set_id").sortWithinPartitions("band", "set_id")
    met = saved(keys.mapInArrow(_meetings, "a bigint, b bigint, band bigint").distinct(), "meetings")
    edges = met.where("band is not null")
    across = edges.join(edges.groupBy("band").agg(F.min("a").alias("low")), "band").select("a", F.col("low").alias("b"))
    return connected_components(met.where("a <> b").select("a", "b").unionByName(across))


class _Node:
    __slots__ = ("children", "group", "longest", "shingles", "shortest", "sets")

    def __init__(self, shingles: np.ndarray, shortest: int, longest: int, group: int):
        self.shingles, self.shortest, self.longest, self.group = shingles, shortest, longest, group
        self.children: dict[int, _Node] = {}
        self.sets: list[int] = []


class PrefixTree:
    """Sets of small integers, each sorted, in a tree in which equal beginnings are stored once.

    ``group`` of a node is a set in the one group that all sets below are in, or -1.
    """

    def __init__(self, percent: int, n_shingles: int, n_sets: int):
        self.percent, self.root = percent, _Node(np.zeros(0, np.int64), 1 << 60, 0, -1)
        self.inside = np.zeros(n_shingles, bool)
        self.parent = list(range(n_sets))

    def find(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def link(self, own: np.ndarray, number: int) -> None:
        """Put the set into a group with every set in the tree that is similar enough."""
        self.inside[own] = True
        size, percent, find = len(own), self.percent, self.find
        stack = [(child, 0, 0) for child in self.root.children.values()]
        while stack:
            node, shared, passed = stack.pop()
            if node.group >= 0 and find(node.group) == find(number):
                continue
            shared += int(np.count_nonzero(self.inside[node.shingles]))
            passed += len(node.shingles)
            # own shingles up to here that aren't on the way are in no set below
            left = size - int(np.searchsorted(own, node.shingles[-1], "right"))
            length = min(max(passed + left, node.shortest), node.longest)
            overlap = shared + min(left, length - passed)
            if 100 * overlap < percent * (size + length - overlap):
                continue
            if node.sets and 100 * shared >= percent * (size + passed - shared):
                for other in node.sets:
                    self.parent[find(other)] = find(number)
            if node.children:
                groups = {find(c.group) if c.group >= 0 else -1 for c in node.children.values()} | {find(s) for s in node.sets}
                node.group = groups.pop() if len(groups) == 1 else -1
                stack += [(child, shared, passed) for child in node.children.values()]
        self.inside[own] = False

    def add(self, own: np.ndarray, number: int) -> None:
        node, at = self.root, 0
        while at < len(own):
            child = node.children.get(int(own[at]))
            if child is None:
                child = node.children[int(own[at])] = _Node(own[at:], len(own), len(own), number)
                child.sets.append(number)
                return
            width = min(len(child.shingles), len(own) - at)
            differ = np.flatnonzero(child.shingles[:width] != own[at : at + width])
            same = int(differ[0]) if len(differ) else width
            if same < len(child.shingles):  # split the stretch where the sets part
                upper = _Node(child.shingles[:same], child.shortest, child.longest, child.group)
                child.shingles = child.shingles[same:]
                upper.children[int(child.shingles[0])] = child
                node.children[int(own[at])] = child = upper
            child.shortest, child.longest = min(child.shortest, len(own)), max(child.longest, len(own))
            if child.group >= 0 and self.find(child.group) != self.find(number):
                child.group = -1
            node, at = child, at + same
        node.sets.append(number)


def join_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set, the number of one set in its group; similar sets are in one group."""
    sizes = [len(s) for s in sets]
    values, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    ranked = [np.sort(x) for x in np.split(rank[numbers], np.cumsum(sizes)[:-1])]
    tree = PrefixTree(percent, len(values), len(sets))
    for k in np.argsort(sizes, kind="stable").tolist():
        tree.link(ranked[k], k)
        tree.add(ranked[k], k)
    return [tree.find(k) for k in range(len(sets))]


def _shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``(set_id, meeting, pairs, shingles)`` for ``wanted`` ``(doc_id, text_key, set_id, meeting, pairs)``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x, words).tobytes() for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], ["set_id", "meeting", "pairs", "shingles"])

    wanted = wanted.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    same = docs["doc_id"].eqNullSafe(wanted["_doc_id"]) & docs["text_key"].eqNullSafe(wanted["_text_key"])
    # the list of wanted texts grows with the corpus, so it is never broadcast
    texts = docs.join(wanted.hint("merge"), same).select("text", "set_id", "meeting", "pairs")
    schema = "set_id bigint, meeting bigint, pairs array<struct<i:bigint,j:bigint>>, shingles binary"
    return texts.mapInArrow(hashed, schema)


def _joined(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` links that connect the similar sets of each task.

    ``sets`` has ``(set_id, meeting, pairs, shingles)``; a set takes part in the task of each of its ``pairs`` of blocks.
    """

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["set_id"].to_numpy()
        group = join_sets([np.frombuffer(x, np.uint64) for x in rows["shingles"]], percent)
        return pd.DataFrame({"a": ids, "b": ids[group]})

    rows = sets.withColumn("pair", F.explode("pairs")).drop("pairs")
    return rows.groupBy("meeting", "pair").applyInPandas(join, "a bigint, b bigint").where("a <> b")


def _blocks(shingles: Column, block_shingles: int) -> Column:
    return F.ceil(F.coalesce(F.sum(shingles), F.lit(0)) / block_shingles)


def _linked_sets(docs: DataFrame, members: DataFrame, words: int, percent: int, block_shingles: int) -> DataFrame:
    """``(a, b)`` links that connect similar sets; ``members`` has ``(doc_id, text_key, set_id, n_shingles, meeting)``."""
    columns = ["doc_id", "text_key", "set_id", "meeting"]
    number = F.xxhash64("set_id")
    blocks = members.groupBy("meeting").agg(_blocks(F.col("n_shingles"), block_shingles).alias("blocks"))
    dealt = saved(members.join(blocks, "meeting"), "meeting-blocks")
    everywhere = F.pmod(F.xxhash64("set_id", "meeting"), SHARED * F.col("blocks")) == 0
    own = F.when(everywhere, F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).otherwise(F.array(F.pmod(number, F.col("blocks"))))
    pairs = F.transform(own, lambda k: F.struct(k.alias("i"), k.alias("j")))
    sets = _shingle_sets(docs, dealt.select(*columns, pairs.alias("pairs")), words)
    large = dealt.where("blocks > 1").drop("blocks")
    if large.isEmpty():
        return saved(_joined(sets, percent), "block-links")

    sets = saved(sets, "shingle-sets")  # so that the texts are shuffled only once
    links = saved(_joined(sets, percent), "block-links")
    groups = connected_components(links.join(large.select(F.col("set_id").alias("a")), "a", "left_semi"))
    grouped = large.join(groups, large["set_id"] == groups["id"], "left").withColumn("component", F.coalesce("component", "set_id"))
    grouped = saved(grouped.drop("id"), "block-groups")
    sizes = grouped.groupBy("meeting", "component").agg(F.sum("n_shingles").alias("n"))
    largest = sizes.groupBy("meeting").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
    parted = saved(grouped.join(largest, "meeting").withColumn("inside", F.col("component") == F.col("largest")), "block-parts")
    counts = parted.groupBy("meeting").agg(_blocks(F.expr("if(inside, 0, n_shingles)"), block_shingles).alias("outer"),
                                           _blocks(F.expr("if(inside, n_shingles, 0)"), block_shingles).alias("inner"))
    # blocks outside the largest group come first and meet all blocks; those inside it meet only these
    placed = parted.join(counts.where("outer > 0"), "meeting").withColumn(
        "block", F.when(F.col("inside"), F.col("outer") + F.pmod(number, F.col("inner"))).otherwise(F.pmod(number, F.col("outer"))))
    last = F.col("outer") - 1 + F.when(F.col("inside"), 0).otherwise(F.col("inner"))
    pairs = F.transform(F.sequence(F.lit(0).cast("bigint"), last),
                        lambda k: F.struct(F.least(k, F.col("block")).alias("i"), F.greatest(k, F.col("block")).alias("j")))
    again = sets.drop("meeting", "pairs").join(placed.select("set_id", "meeting", pairs.alias("pairs")), "set_id")
    return links.unionByName(_joined(again, percent))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE,
                    percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``(id, n_shingles, component_id)``: the group of near-duplicates of each document.

    Words are what stands between ASCII white space, with A-Z lower-cased.  Two
    documents link when their distinct shingles of ``words`` words have a
    Jaccard similarity of ``percent`` or more, which must be at least 75; a text of fewer
    words is one shingle.  ``component_id`` is the smallest id reachable by
    links.  Empty, blank and null texts have no shingles and link with nothing.
    Rows that repeat an id are judged each by its own text.  A row without an id
    links like any other; ``component_id`` is null where no row of a group has one.
    """
    text = F.col(text_col).cast("binary")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    signatures = saved(rows.mapInArrow(_signatures(words), "doc_id bigint, text_key bigint, n_shingles bigint, set_id bigint, bands binary"), "signatures")
    met = _gathered(signatures)
    known = signatures.select("doc_id", "n_shingles", "set_id")
    source = F.min(F.struct("doc_id", "text_key"))
    sets = signatures.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("lowest"), source["doc_id"].alias("doc_id"), source["text_key"].alias("text_key"), F.first("n_shingles").alias("n_shingles"))
    sets = saved(sets, "sets")
    # the smallest id of a meeting isn't in the table of its members
    meeting = met.select(F.col("id").alias("set_id"), F.col("component").alias("meeting"))
    meeting = meeting.unionByName(meeting.select(F.col("meeting").alias("set_id"), "meeting").distinct())
    groups = connected_components(_linked_sets(rows, sets.drop("lowest").join(meeting, "set_id"), words, percent, block_shingles))
    grouped = sets.join(groups, sets["set_id"] == groups["id"], "left").select("set_id", "lowest", F.coalesce("component", "set_id").alias("root"))
    grouped = saved(grouped, "groups")
    labels = grouped.join(grouped.groupBy("root").agg(F.min("lowest").alias("component_id")), "root").select("set_id", "component_id")
    return known.join(labels, "set_id", "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))

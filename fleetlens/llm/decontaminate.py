"""Find benchmark passages in training text and drop the documents that hold too much of them.

Every task builds a suffix array over the words of its own batch of training
text, a shard.  Each suffix of the test items is then looked up in it by binary
search, which yields the places where the whole window occurs.  The test items
are the stated query set: they go to the tasks in blocks of a bounded number of
words, one pass for each block.  After every few blocks the result is written, so
that a task never holds more of them, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved
from fleetlens.llm.words import alnum_words

WINDOW = 13  # words
BLOCK_WORDS = 1_000_000
BLOCKS_AT_ONCE = 4

_FOUND = "_bench_found"
_FOUND_TYPE = "struct<n_words:bigint,spans:array<int>,items:array<bigint>,longest:int>"


@dataclass
class TestBlock:
    """Distinct windows of some test items, as word numbers from 1, with the items that hold each."""

    vocabulary: dict[bytes, int]
    keys: np.ndarray  # one fixed-width string per window: its word numbers, big-endian
    lengths: np.ndarray  # words per window
    item_from: np.ndarray  # where each window's items begin in ``items``
    items: np.ndarray
    following: np.ndarray  # pairs of windows of which some item has the second one word after the first, as first * len(keys) + second


def _packed(rows: np.ndarray) -> np.ndarray:
    """Each row of numbers as one string that sorts like the row."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def test_block(rows: list[Row], window: int = WINDOW) -> TestBlock | None:
    """Index the windows of test items; an item of fewer words is one window, one without words has none."""
    vocabulary: dict[bytes, int] = {}
    windows: dict[tuple[int, ...], int] = {}
    items: list[set[int]] = []
    following: set[tuple[int, int]] = set()
    for row in rows:
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in alnum_words(row.text and row.text.encode())]
        before = -1
        for start in range(max(1, len(ids) - window + 1) if ids else 0):
            key = tuple(ids[start : start + window])
            at = windows.setdefault(key, len(windows))
            if at == len(items):
                items.append(set())
            if row.item_id is not None:
                items[at].add(row.item_id)
            if before >= 0:
                following.add((before, at))
            before = at
    if not windows:
        return None
    padded = np.zeros((len(windows), window), np.uint32)
    for key, at in windows.items():
        padded[at, : len(key)] = key
    counts = np.array([len(x) for x in items])
    return TestBlock(vocabulary, _packed(padded), np.array([len(k) for k in windows]),
                     np.concatenate([[0], np.cumsum(counts)]), np.array([i for x in items for i in sorted(x)], np.int64),
                     np.array([a * len(windows) + b for a, b in following], np.int64))


class SuffixArray:
    """Suffixes of a shard's word numbers, sorted by their first ``width`` words.

    Only suffixes that start like some test window are kept; no other one can match.
    """

    def __init__(self, ids: np.ndarray, block: TestBlock, width: int):
        depth = int(min(3, block.lengths.min()))
        base = np.uint64(len(block.vocabulary) + 1)
        heads = np.frombuffer(block.keys.tobytes(), ">u4").reshape(len(block.keys), width)[:, :depth]
        padded = np.concatenate([ids, np.zeros(width, ids.dtype)])
        code, wanted = np.zeros(len(ids), np.uint64), np.zeros(len(heads), np.uint64)
        for k in range(depth):
            code = code * base + padded[k : k + len(ids)]
            wanted = wanted * base + heads[:, k]
        starts = np.flatnonzero(ids)
        starts = starts[np.isin(code[starts], np.unique(wanted))]
        keys = _packed(padded[starts[:, None] + np.arange(width)]) if len(starts) else np.zeros(0, f"S{4 * width}")
        order = np.argsort(keys, kind="stable")
        self.starts, self.keys, self.width = starts[order], keys[order], width

    def find(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window, the range of suffixes that begin with it."""
        after = np.frombuffer(windows.tobytes(), ">u4").reshape(len(windows), self.width).copy()
        after[np.arange(self.width) >= lengths[:, None]] = 0xFFFFFFFF
        return np.searchsorted(self.keys, windows), np.searchsorted(self.keys, _packed(after), "right")


def _merged(old: list[int], new: np.ndarray) -> np.ndarray:
    """The union of two lists of [start, end) pairs, flat."""
    pairs = np.concatenate([np.array(old, np.int64).reshape(-1, 2), new.reshape(-1, 2)])
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    ends = np.maximum.accumulate(pairs[:, 1]) if len(pairs) else pairs[:, 1]
    first = np.concatenate([[True], pairs[1:, 0] > ends[:-1]]) if len(pairs) else np.zeros(0, bool)
    return np.stack([pairs[first, 0], ends[np.concatenate([first[1:], [True]])]], 1).ravel() if len(pairs) else pairs.ravel()


def _search(texts: list[bytes | None], before: list[dict | None], block: TestBlock | None, window: int) -> list[dict]:
    """What each text holds of the block's windows, added to what earlier blocks found."""
    nothing = {"spans": [], "items": [], "longest": 0}
    if block is None:
        return [{**(old or nothing), "n_words": len(alnum_words(text))} for text, old in zip(texts, before, strict=True)]
    get, parts, sizes = block.vocabulary.get, [], []
    for text in texts:
        words = alnum_words(text)
        sizes.append(len(words))
        parts.append(np.fromiter(map(get, words, repeat(0)), np.uint32, len(words)))
        parts.append(np.zeros(1, np.uint32))  # no window runs on into the next text
    ids = np.concatenate([np.zeros(0, np.uint32), *parts])
    bounds = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64) + 1)])
    shard = SuffixArray(ids, block, window)
    low, high = shard.find(block.keys, block.lengths)
    hit = np.repeat(np.arange(len(low)), high - low)
    offset = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    place = shard.starts[low[hit] + offset]
    order = np.argsort(place, kind="stable")
    hit, place = hit[order], place[order]
    length = block.lengths[hit]
    # a verbatim match runs on while the next word starts a next window; shorter items stand alone
    whole = np.flatnonzero(length == window)
    first, second = hit[whole][:-1], hit[whole][1:]
    goes_on = (np.diff(place[whole]) == 1) & np.isin(first * len(block.keys) + second, block.following)
    run = np.cumsum(np.concatenate([[0], ~goes_on]))[: len(whole)]
    match_words = length.copy()
    match_words[whole] = np.bincount(run)[run] + window - 1
    owner = np.searchsorted(bounds, place, "right") - 1
    at = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    for k, (size, old) in enumerate(zip(sizes, before, strict=True)):
        old = old or nothing
        found = slice(at[k], at[k + 1])
        if at[k] < at[k + 1]:
            spans = np.stack([place[found], place[found] + length[found]], 1) - bounds[k]
            windows = np.unique(hit[found])
            items = {int(i) for w in windows for i in block.items[block.item_from[w] : block.item_from[w + 1]]}
            old = {"spans": _merged(old["spans"], spans).tolist(), "items": sorted(items.union(old["items"])),
                   "longest": max(old["longest"], int(match_words[found].max()))}
        out.append({**old, "n_words": size})
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW,
                      block_words: int = BLOCK_WORDS, keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``_bench_found``: what each text holds of the test items.

    Its fields: ``n_words``; ``spans``, the word ranges [start, end) inside
    windows of ``window`` test words, flat and disjoint; ``items``, the ids of
    the items found; and ``longest``, the words of the longest stretch in which
    every window follows the one before it in some item of the same block.
    ``benchmark`` has ``item_id`` and ``text``.  Null and empty texts have no
    words and hold nothing; items without words are found nowhere.  An item
    without an id gives spans but no entry in ``items``.  With
    ``keep_text=False`` the text doesn't travel back from the search.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + total // (2 * block_words)  # a word and the gap after it take two bytes at least
    found = docs.withColumn(_FOUND, F.lit(None).cast(_FOUND_TYPE))
    names = found.columns
    text_at, found_at = names.index(text_col), names.index(_FOUND)
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()
        shared = spark.sparkContext.broadcast(test_block(rows, window))
        kept = [c for c in names if c != text_col or keep_text or k < n_blocks - 1]

        def search(batches: Iterator[pa.RecordBatch], shared=shared, kept=kept) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(text_at).cast(pa.binary()).to_pylist()
                new = pa.array(_search(texts, batch.column(found_at).to_pylist(), shared.value, window),
                               batch.schema.field(found_at).type)
                yield pa.RecordBatch.from_arrays([new if c == _FOUND else batch.column(names.index(c)) for c in kept], names=kept)

        found = found.mapInArrow(search, found.select(*kept).schema)
        if k % BLOCKS_AT_ONCE == BLOCKS_AT_ONCE - 1 and k < n_blocks - 1:
            found = saved(found, "benchmark-matches")
    return found


def _hit_words() -> Column:
    """Words inside the spans: the ends less the starts."""
    signed = F.transform(F.col(_FOUND)["spans"], lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, x: total + x)


def _contaminated(hit: Column, words: Column, one_in: int) -> Column:
    return (hit > 0) & (hit * one_in >= words)


def with_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", one_in: int = 20) -> DataFrame:
    """``docs`` without their text, with ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``longest_match``
    and ``contaminated``.

    ``n_hit`` counts the words inside test windows.  A document is contaminated
    when they are at least one word in ``one_in``, and not none.
    ``items_sha256`` is the digest of the item ids found, sorted as strings and
    comma-joined.  Columns of these names in ``docs`` are replaced.
    """
    found = F.col(_FOUND)
    items = F.array_join(F.array_sort(F.transform(found["items"], lambda x: x.cast("string"))), ",")
    return benchmark_matches(docs, benchmark, text_col, keep_text=False).withColumns({
        "n_words": found["n_words"],
        "n_hit": _hit_words(),
        "n_items": F.size(found["items"]).cast("bigint"),
        "items_sha256": F.sha2(items.cast("binary"), 256),
        "longest_match": found["longest"],
        "contaminated": _contaminated(_hit_words(), found["n_words"], one_in),
    }).drop(_FOUND)


def decontaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", one_in: int = 20) -> DataFrame:
    """The documents that :func:`with_overlap` doesn't call contaminated, with their own columns."""
    found = benchmark_matches(docs, benchmark, text_col)
    return found.where(~_contaminated(_hit_words(), F.col(_FOUND)["n_words"], one_in)).drop(_FOUND)

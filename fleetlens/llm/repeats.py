"""Remove byte strings that occur earlier in the corpus, with run-length compressed suffix indexes.

Two equal strings of ``length`` bytes have the same smallest hash of a few
bytes, at the same place.  That place is an anchor.  Each start of a string
belongs to one anchor, so a text falls into stretches of starts, and equal
strings always lie in stretches with equal anchors.  Anchors that occur once
are dropped.  Of each set of equal stretches only the first has to be looked
at; the others repeat it whole.  The first ones go to small indexes by anchor:
a Burrows-Wheeler transform, kept as runs, with positions sampled where runs
begin.  Streaming through the text from sample to sample gives the length of
the match at every position, and so the strings that occur earlier.  An anchor
with too many different stretches for one index has each of its strings hashed
instead, and the first place of every hash is found by all tasks together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved

LENGTH = 100  # bytes
_BATCH = 1 << 17  # bytes hashed together; the arrays then fit the processor's cache
_INDEX = 1 << 15  # bytes in one index, or one anchor's stretches; small ones sort fastest
_LARGEST = 1 << 18  # bytes of one anchor's stretches that still go to an index
_MIX = np.random.default_rng(20).integers(0, 2**63, 32, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = np.random.default_rng(21).integers(0, 2**64, 256, dtype=np.uint64)


def _hashes(data: np.ndarray, most: int) -> dict[int, np.ndarray]:
    """Hashes of the 1, 2, 4 ... ``most`` bytes from each place on."""
    out, n = {1: _BYTES[data]}, 1
    while n < most:
        last = out[n]
        h = last[:-n] * _MIX[n.bit_length()] + last[n:] if len(last) > n else last[:0]
        out[2 * n] = h ^ (h >> np.uint64(29))
        n *= 2
    return out


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Of texts that lie end to end: anchor hash, stretch hash, first start and number of starts of each stretch."""
    seed = 1 << (max(1, length // 3).bit_length() - 1)
    block = 1 << (length.bit_length() - 1)
    hashes = _hashes(data, block)
    bits = np.uint64(len(data).bit_length())
    places = np.arange(len(hashes[seed]), dtype=np.uint64)
    low = (np.uint64(1) << bits) - np.uint64(1)
    anchor = (_window_min((hashes[seed] & ~low) | places, length - seed + 1) & low).astype(np.int64)
    sizes = np.diff(bounds) - length + 1
    fits = sizes > 0
    starts = np.repeat(bounds[:-1][fits] - np.concatenate([[0], np.cumsum(sizes[fits])[:-1]]), sizes[fits]) + np.arange(sizes[fits].sum())
    anchor = anchor[starts]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
    count = np.diff(np.concatenate([first, [len(starts)]]))
    at, anchor = starts[first], anchor[first]
    rest = count + length - 1 - block  # from the first block of the stretch to its last
    whole = (anchor - at).astype(np.uint64) * _MIX[20] + count.astype(np.uint64)
    for part in range(4):
        whole = (whole ^ (whole >> np.uint64(31))) * _MIX[21 + part] + hashes[block][at + rest * part // 3]
    return hashes[seed][anchor], whole, at, count


def stretches(docs: DataFrame, length: int) -> DataFrame:
    """``(anchor, whole, doc_id, start, n)`` of every stretch in ``docs(doc_id, text binary)``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(parts: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            bounds = np.concatenate([[0], np.cumsum([len(x[2]) for x in parts])])
            anchor, whole, at, count = _stretches(np.frombuffer(b"".join(x[2] for x in parts), np.uint8), bounds, length)
            owner = np.searchsorted(bounds, at, "right") - 1
            ids, shift = np.array([x[0] for x in parts], np.int64), np.array([x[1] for x in parts]) - bounds[:-1]
            return pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(ids[owner]),
                 pa.array(at + shift[owner]), pa.array(count.astype(np.int32))], ["anchor", "whole", "doc_id", "start", "n"])

        parts, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for start in range(0, len(text or b"") - length + 1, _BATCH):
                    parts.append((doc_id, start, text[start : start + _BATCH + length - 1]))
                    size += len(parts[-1][2])
                    if size >= _BATCH:
                        yield flush(parts)
                        parts, size = [], 0
        if parts:
            yield flush(parts)

    return docs.mapInArrow(rows, "anchor bigint, whole bigint, doc_id bigint, start bigint, n int")


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, stretch and place: those of anchors that occur again.

    ``first`` says whether a row is the first of its stretch here.  The first and the
    last anchor of a partition may go on in the next one, so they always stay.
    """
    held = before = None  # the last row so far, which the next one decides, and the anchor and stretch of the row before it
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch])
        anchor, whole = (rows[c].to_numpy() for c in ("anchor", "whole"))
        last = before or (None, None)
        same = np.concatenate([[last[0] == anchor[0]], anchor[1:] == anchor[:-1]])
        first = ~same | np.concatenate([[last[1] != whole[0]], whole[1:] != whole[:-1]])
        stays = same | np.append(same[1:], False)
        stays[0] |= before is None
        n = len(rows) - 1
        yield from rows.slice(0, n).append_column("first", pa.array(first[:n])).filter(pa.array(stays[:n])).to_batches()
        held = batch.slice(batch.num_rows - 1)
        before = (anchor[n - 1], whole[n - 1]) if n else before
    if held is not None:
        same = before == (held["anchor"][0].as_py(), held["whole"][0].as_py())
        yield held.append_column("first", pa.array([not same]))


def _suffix_order(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Places of texts that each end with a 0 of their own, sorted by what follows them.

    ``left`` has the symbols up to the end of the text, the 0 not counted.
    """
    n, step = len(symbols), 7
    padded = np.concatenate([symbols, np.zeros(step, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(step):
        key = (key << 9) | np.where(left >= k, padded[k : k + n], 0)
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], np.diff(key[order]) != 0]) | (left[order] < step)  # a 0 differs from any other
    while not new.all():
        rank = np.empty(n + step, np.int64)
        rank[n:] = 0
        rank[order] = np.cumsum(new)
        key = rank[:n] * (n + 1) + rank[step : step + n]
        order = np.argsort(key)
        new = np.concatenate([[True], np.diff(key[order]) != 0])
        step *= 2
    return order


class RunIndex:
    """The Burrows-Wheeler transform of some texts as runs, with the places where runs begin."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(t) + 1 for t in texts])
        self.starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
        ends = self.starts + sizes - 1
        data[ends] = 0
        self.symbols = data
        self.order = _suffix_order(data, np.repeat(ends, sizes) - np.arange(len(data)))
        before = data[self.order - 1]
        heads = np.flatnonzero(np.concatenate([[True], (np.diff(before) != 0) | (before[1:] == 0)]))
        self.run_symbol, self.run_length = before[heads], np.diff(np.concatenate([heads, [len(data)]]))
        self.sample, self.above = self.order[heads], self.order[heads - 1]

    def match_lengths(self) -> np.ndarray:
        """For each place, how far it agrees with the suffix sorted just before it.

        Only samples are compared.  Within a run, the suffix before a place moves on with
        it, so the match is shorter by one at each step.
        """
        length, going, k = np.zeros(len(self.sample), np.int64), np.arange(1, len(self.sample)), 0
        while len(going):
            here = self.symbols[self.sample[going] + k]
            going = going[(here > 0) & (here == self.symbols[self.above[going] + k])]
            k += 1
            length[going] = k
        by_place = np.argsort(self.sample)
        place = np.arange(len(self.symbols))
        nearest = by_place[np.searchsorted(self.sample[by_place], place, "right") - 1]
        return length[nearest] - (place - self.sample[nearest])

    def found_before(self, length: int) -> np.ndarray:
        """Whether the ``length`` symbols from each place on also begin at a smaller place."""
        match = self.match_lengths()[self.order]
        group_from = np.flatnonzero(np.concatenate([[True], match[1:] < length]))
        earliest = np.repeat(np.minimum.reduceat(self.order, group_from), np.diff(np.concatenate([group_from, [len(match)]])))
        out = np.zeros(len(match), bool)
        out[self.order] = self.order != earliest
        return out


def _earlier(length: int, anchors: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From distinct stretches with their bytes, sorted by anchor: the byte ranges found in an earlier one."""

    def ranges(rows: list[dict]) -> pa.RecordBatch:
        rows.sort(key=lambda r: (r["doc_id"], r["start"]))
        index = RunIndex([r["data"] for r in rows])
        hit = np.flatnonzero(index.found_before(length))
        edge = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
        first, last = hit[edge], hit[np.concatenate([edge[1:], [len(hit)]]) - 1] if len(hit) else hit
        owner = np.searchsorted(index.starts, first, "right") - 1
        ids, shift = np.array([r["doc_id"] for r in rows]), np.array([r["start"] for r in rows]) - index.starts
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[owner], pa.int64()), pa.array(first + shift[owner]), pa.array(last + shift[owner] + length)], ["doc_id", "start", "end"])

    rows, size = [], 0
    for _, group in groupby((row for batch in anchors for row in batch.to_pylist()), key=itemgetter("anchor")):
        group = list(group)
        if len(group) > 1:  # strings of one stretch all differ, as each has its anchor at another place
            rows += group
            size += sum(len(row["data"]) for row in group)
        if size >= _INDEX:
            yield ranges(rows)
            rows, size = [], 0
    if rows:
        yield ranges(rows)


def _start_hashes(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches with their bytes: two hashes, which together cover the string, for each start ``k`` of a stretch."""
    block = 1 << (length.bit_length() - 1)
    for batch in batches:
        for part in (batch.slice(k, 1000) for k in range(0, len(batch), 1000)):
            texts = part.column("data").to_pylist()
            sizes = np.array([len(t) for t in texts])
            hashes = _hashes(np.frombuffer(b"".join(texts), np.uint8), block)[block].view(np.int64)
            counts = sizes - length + 1
            row = np.repeat(np.arange(len(texts)), counts)
            k = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
            at = (np.cumsum(sizes) - sizes)[row] + k
            anchor, doc_id, start = (part.column(c).to_numpy()[row] for c in ("anchor", "doc_id", "start"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor, hashes[at], hashes[at + length - block], doc_id, start, k.astype(np.int32))],
                ["anchor", "head", "tail", "doc_id", "start", "k"])


def _earlier_by_hash(parts: DataFrame, length: int) -> DataFrame:
    """The byte ranges that ``_earlier`` finds, for anchors with any number of distinct stretches."""
    starts = parts.mapInArrow(lambda rows: _start_hashes(length, rows), "anchor bigint, head bigint, tail bigint, doc_id bigint, start bigint, k int")
    first = starts.groupBy("anchor", "head", "tail").agg(F.min(F.struct("doc_id", "start", "k")).alias("p"))
    new = first.groupBy("p.doc_id", "p.start").agg(F.collect_list("p.k").alias("new"))
    stretch = parts.select("doc_id", "start", (F.length("data") - length).alias("last"))
    again = F.array_except(F.sequence(F.lit(0), "last"), F.coalesce("new", F.array().cast("array<int>")))
    runs = stretch.join(new, ["doc_id", "start"], "left").select("doc_id", "start", again.alias("again")).select(
        "doc_id", "start", F.explode(F.arrays_zip(
            F.filter("again", lambda k: ~F.array_contains("again", k - 1)).alias("from"),
            F.filter("again", lambda k: ~F.array_contains("again", k + 1)).alias("to"))).alias("run"))
    return runs.select("doc_id", (F.col("start") + F.col("run.from")).alias("start"), (F.col("start") + F.col("run.to") + length).alias("end"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, start, end)``: byte ranges of ``docs(doc_id, text binary)`` whose strings of ``length`` occur earlier.

    Ranges may overlap; their union is exact.
    """
    order = ["anchor", "whole", "doc_id", "start"]
    sorted_rows = stretches(docs, length).repartitionByRange(*order).sortWithinPartitions(*order)
    again = saved(sorted_rows.mapInArrow(_repeated, "anchor bigint, whole bigint, doc_id bigint, start bigint, n int, first boolean"), "stretches")
    # a stretch that goes on in the next partition has a first row in both
    place = F.struct("doc_id", "start", "n")
    firsts = again.where("first").groupBy("anchor", "whole").agg(F.min(place).alias("p"), F.collect_list(place).alias("all"))
    firsts = saved(firsts, "first-stretches")
    spill = firsts.where(F.size("all") > 1).select(F.explode(F.array_except("all", F.array("p"))).alias("p")).select("p.*")
    copies = again.where("not first").select("doc_id", "start", "n").unionByName(spill)
    large = firsts.groupBy("anchor").agg(F.sum(F.col("p.n") + (length - 1)).alias("size")).where(F.col("size") > _LARGEST)
    large = saved(large.select("anchor", F.lit(True).alias("large")), "large-anchors")
    any_large = not large.isEmpty()
    marked = firsts.join(large, "anchor", "left") if any_large else firsts.withColumn("large", F.lit(None).cast("boolean"))
    wanted = marked.groupBy(F.col("p.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("anchor", F.col("p.start").alias("start"), F.col("p.n").alias("n"), F.coalesce("large", F.lit(False)).alias("large"))).alias("parts"))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                {"anchor": part["anchor"], "large": part["large"], "doc_id": doc_id, "start": part["start"],
                 "data": text[part["start"] : part["start"] + part["n"] + length - 1]}
                for doc_id, text, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True) for part in parts
            ]
            yield pa.RecordBatch.from_pylist(out, pa.schema([("anchor", pa.int64()), ("large", pa.bool_()), ("doc_id", pa.int64()), ("start", pa.int64()), ("data", pa.binary())]))

    parts = docs.join(wanted, "doc_id").select("doc_id", "text", "parts").mapInArrow(
        slices, "anchor bigint, large boolean, doc_id bigint, start bigint, data binary")
    parts = saved(parts, "stretch-texts") if any_large else parts
    small = parts.where("not large").drop("large").repartition("anchor").sortWithinPartitions("anchor")
    earlier = small.mapInArrow(lambda rows: _earlier(length, rows), "doc_id bigint, start bigint, end bigint")
    if any_large:
        earlier = earlier.unionByName(_earlier_by_hash(parts.where("large").drop("large"), length))
    return earlier.unionByName(copies.select("doc_id", "start", (F.col("start") + F.col("n") + (length - 1)).alias("end")))


def _in_place(rows: DataFrame) -> DataFrame:
    """``rows(_id, text)`` with ``doc_id``, which is unique and rises with ``_id``: the id itself where all are unique."""
    if rows.groupBy("_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or _id is null").isEmpty():
        return rows.withColumn("doc_id", F.col("_id"))
    order = [F.col("_id").asc_nulls_last(), F.md5(F.coalesce("text", F.lit(b"")))]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(sorted_rows.withColumn("doc_id", F.monotonically_increasing_id()), "ordered-texts")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)``: each text's UTF-8 bytes without those found earlier.

    A byte goes when a string of ``length`` bytes over it also starts earlier:
    in a document with a smaller id, or further ahead in the same one.  All
    strings are judged on the texts as given.  ``kept`` is binary, since a cut
    may fall inside a character; ``n_spans`` counts the maximal removed runs.
    A null text is empty.  Rows that share an id follow each other by a hash of their text, and rows
    without one come last, so of equal rows the first keeps its text.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).cast("binary").alias("text"))
    rows = _in_place(rows)
    spans = repeated_ranges(rows.select("doc_id", "text"), length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text, kept, end, n_spans = text or b"", [], 0, 0
                for start, stop in sorted((x["start"], x["end"]) for x in found or ()):
                    if start > end or not n_spans:
                        kept.append(text[end:start])
                        n_spans += 1
                    end = max(end, stop)
                kept = b"".join([*kept, text[end:]])
                out.append({"doc_id": doc_id, "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": n_spans, "kept": kept})
            yield pa.RecordBatch.from_pylist(out, pa.schema([(c, pa.int64()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")] + [("kept", pa.binary())]))

    joined = rows.join(spans, "doc_id", "left").select("_id", "text", "spans")
    out = joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return out.withColumnRenamed("doc_id", id_col)

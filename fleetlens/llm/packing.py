"""Pack documents into training sequences of a fixed number of tokens.

Pieces are dealt to groups of a bounded size, and each group is packed by
vector best fit: a piece uses up tokens, one document slot and attention cost
(the square of its length), and goes to the open sequence that has room for all
three and suits it best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved
from fleetlens.llm.tokens import text_encoder, tokenizer_folder

END_ID = 2
GROUP_PIECES = 10_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most, and how much each measure counts in choosing it.

    ``rule`` is ``"norm"`` (the least weighted norm of what stays free) or
    ``"dot"`` (the greatest weighted product of the piece's needs and what is free).
    The defaults leave documents and attention cost free to fill a sequence.
    """

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokens: int = 1024,
                 end_id: int = END_ID, tokenizer_dir: str | None = None) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)`` of every document's ids with ``end_id`` after them.

    Only a document of more than ``tokens`` ids is cut; then all pieces but the
    first have that length.  A null text is empty.
    """
    folder = tokenizer_folder(tokenizer_dir)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(folder)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                edges = [0, *range(len(ids) % tokens or tokens, len(ids) + 1, tokens)]
                data = ids.tobytes()
                out += [(doc_id, k, a, b - a, zlib.crc32(data[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            columns = zip(*out, strict=True) if out else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return rows.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint").withColumnRenamed("doc_id", id_col)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; longest pieces are placed first."""
    most = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    weights = np.array(capacity.weights)
    bin_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free = np.empty((256, 3))
    number = np.empty(256, np.int64)
    n_open = n_bins = 0
    for k in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[k], 1, lengths[k] ** 2], np.float64)
        if (need > most).any():
            raise ValueError(f"a piece of {lengths[k]} tokens does not fit any sequence")
        left = free[:n_open] - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            if capacity.rule == "dot":
                at = fits[np.argmax((free[fits] / most * (need / most)) @ weights)]
            else:
                at = fits[np.argmin((left[fits] / most) ** 2 @ weights)]
        else:
            if n_open == len(number):
                free, number = np.concatenate([free, free]), np.concatenate([number, number])
            at = n_open
            free[at], number[at] = most, n_bins
            n_open += 1
            n_bins += 1
        bin_of[k], offset[k] = number[at], capacity.tokens - free[at, 0]
        free[at] -= need
        if free[at].min() <= 0:  # full: the last open one takes its place
            n_open -= 1
            free[at], number[at] = free[n_open], number[n_open]
    return bin_of, offset


def packed(pieces: DataFrame, capacity: Capacity | None = None, id_col: str = "doc_id",
           group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; ``pieces`` must be a written table.

    Sequences are filled without gaps from 0.  Groups grow in number with the
    input, not in size, and each leaves one or two sequences partly filled.
    """
    capacity = capacity or Capacity()
    groups = 1 + pieces.count() // group_pieces
    spread = F.pmod(F.xxhash64(id_col, "piece"), F.lit(groups)).alias("_group")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([id_col, "piece"])
        bins, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(rows["_group"].to_numpy() << 32) + bins, offset=offset).drop(columns="_group")

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    return pieces.select("*", spread).groupBy("_group").applyInPandas(pack, schema)


def packed_documents(docs: DataFrame, capacity: Capacity | None = None, id_col: str = "doc_id", text_col: str = "text",
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Cut documents into pieces and pack them: one row per piece, with its place."""
    capacity = capacity or Capacity()
    pieces = token_pieces(docs, id_col, text_col, capacity.tokens, tokenizer_dir=tokenizer_dir)
    return packed(saved(pieces, "pieces"), capacity, id_col)

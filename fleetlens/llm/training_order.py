"""Write token sequences to disk in the order in which training reads them.

A keyed Feistel network permutes the numbers 0 to N-1, so each sequence gets
its place in the training order without sorting random keys or keeping a list.
Shard ``k`` holds the places from ``k * stride`` on, in order, and every
sequence has the same number of bytes.  A reader that stopped at place ``p``
opens shard ``p // stride`` and skips ``p % stride`` rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.packing import END_ID
from fleetlens.llm.storage import new_folder, saved
from fleetlens.llm.tokens import text_encoder, tokenizer_folder

ROUNDS = 6


def permuted(numbers: np.ndarray, size: int, key: str, rounds: int = ROUNDS) -> np.ndarray:
    """The places of ``numbers`` in a permutation of 0 to ``size - 1`` that depends on ``key``."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = [np.uint64(int.from_bytes(hashlib.sha256(f"{key}/{k}".encode()).digest()[:8], "little")) for k in range(rounds)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        return (left << half) | right

    out = once(numbers.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= size)):  # walk on along the cycle until back in range
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, id_col: str, text_col: str, tokens: int, end_id: int, folder: str) -> DataFrame:
    """``(part, row, doc_ids, n_tokens, ids)``: the texts of each input partition end to end, cut into sequences.

    ``ids`` has little-endian unsigned 16-bit ids.  The last sequence of a
    partition is filled up with ``end_id``; ``n_tokens`` counts the others.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode, row = TaskContext.get().partitionId(), text_encoder(folder), 0
        buffer, owners, have = [], [], 0
        kinds = pa.schema([("part", pa.int32()), ("row", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.int32()), ("ids", pa.binary())])

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal buffer, owners, have, row
            ids = np.concatenate(buffer)
            ends = np.cumsum([len(x) for x in buffer])
            out = []
            for start in range(0, len(ids) if last else len(ids) - tokens + 1, tokens):
                own = ids[start : start + tokens]
                a, b = np.searchsorted(ends, [start, start + len(own) - 1], "right")
                full = np.concatenate([own, np.full(tokens - len(own), end_id)]) if len(own) < tokens else own
                out.append({"part": part, "row": row, "doc_ids": owners[a : b + 1], "n_tokens": len(own), "ids": full.astype("<u2").tobytes()})
                row += 1
            used = len(ids) - len(ids) % tokens
            a = int(np.searchsorted(ends, used, "right"))
            buffer, owners, have = [ids[used : ends[a]], *buffer[a + 1 :]] if a < len(ends) else [], owners[a:], len(ids) - used
            return pa.RecordBatch.from_pylist(out, kinds)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                buffer.append(np.append(encode(text or ""), np.uint32(end_id)))
                owners.append(doc_id)
                have += len(buffer[-1])
                if have >= 1000 * tokens:
                    yield flush(last=False)
        if have:
            yield flush(last=True)

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return rows.mapInArrow(cut, "part int, row bigint, doc_ids array<bigint>, n_tokens int, ids binary")


def training_shards(docs: DataFrame, path: str | None = None, key: str = "epoch-0", tokens: int = 1024, stride: int = 8192,
                    id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as shards of token sequences in training order and return the written table.

    Its columns: ``slot``, the place in the order; ``shard`` and ``shard_row``;
    ``doc_ids``, the documents in the sequence; ``n_tokens``; and ``ids``.
    Each shard is one folder with one file.  Documents that are read in the same
    partitions and order, with the same ``key``, give the same order; other file
    sizes or numbers of cores may give another.  A null text is empty and leaves only its end id.
    """
    spark = docs.sparkSession
    path = path or new_folder(spark, "training-order")
    sequences = saved(token_sequences(docs, id_col, text_col, tokens, end_id, tokenizer_folder(tokenizer_dir)), "sequences")
    counts = sorted((r["part"], r["n"]) for r in sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect())
    size = sum(n for _, n in counts)
    before = dict(zip((part for part, _ in counts), np.cumsum([0, *(n for _, n in counts)]).tolist(), strict=False))

    @F.pandas_udf("bigint")
    def slot(part: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series(permuted(part.map(before).to_numpy(np.int64) + row.to_numpy(np.int64), size, key))

    shards = max(1, -(-size // stride))
    placed = sequences.select(slot("part", "row").alias("slot"), "doc_ids", "n_tokens", "ids")
    placed = placed.withColumns({"shard": F.expr(f"int(slot div {stride})"), "shard_row": F.pmod("slot", F.lit(stride)).cast("int")})
    (
        placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")
        .write.option("compression", "zstd").partitionBy("shard").parquet(path)
    )
    return spark.read.schema(placed.schema).parquet(path)


"""Repair conversations whose turns are lost, empty, repeated, cut off or given to the wrong speaker.

A sound conversation may begin with a system turn; then user and assistant
alternate, and the assistant ends it.  Its turns are aligned with such targets of
every length that could still be cheapest: a turn is kept, given to the other speaker
or deleted, or an empty one is put in.  A plain repair gives the cost to beat
and so bounds how far an alignment may stray from the diagonal.  Long conversations are
aligned in stretches for every way to enter and leave one, and the stretches are
then joined, so the work grows with the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import ranked_within
from fleetlens.functions.text import int_div
from fleetlens.llm.storage import saved

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
STRETCH = 32
JOINED_AT_ONCE = 64
_WHITE = " \t\n\x0b\x0c\r"
_LEGAL = ("su", "ua", "au")
# Where a sound conversation can stand: at its start, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_ENDS = (START, ASSISTANT)

Script = tuple[int, str]


@lru_cache(maxsize=100_000)
def stretch_scripts(codes: str) -> dict[tuple[int, int], Script]:
    """The cheapest ``(cost, edits)`` for a stretch of turns, by where the conversation stands before and after it.

    A turn's code is its role's initial (``o`` for others), in upper case if the text is
    cut off, or ``x`` if it must go.  Edits are Keep, Rerole, Delete and Insert by their initials;
    of equal costs, the least text is taken.
    """
    n = len(codes)
    keepable = [sum(c != "x" for c in codes[i:]) for i in range(n + 1)]
    cut = [CUT_OFF * c.isupper() for c in codes]
    letters = [c.lower() for c in codes if c != "x"]
    wrong = [sum(c != "ua"[(k + phase) % 2] for k, c in enumerate(letters)) for phase in (0, 1)]
    # a plain repair: give turns to the speaker whose turn it is, and end with at most two new ones
    to_beat = DELETE * (n - len(letters)) + sum(cut) + REROLE * max(wrong) + 2 * INSERT
    best: dict[tuple[int, int], Script] = {(k, k): (DELETE * n, "D" * n) for k in range(4)}

    def offer(way: tuple[int, int], script: Script) -> None:
        best[way] = min(best.get(way, script), script)

    for last in "ua":
        letter = [last, "ua"["au".index(last)]]  # by how many letters are left, odd or even
        costs: list[dict[int, int]] = [{} for _ in range(n + 1)]
        for i in range(n, -1, -1):
            free, room = keepable[i], to_beat - DELETE * (n - i - keepable[i])
            row, below = costs[i], costs[i + 1] if i < n else {}
            for left in range(max(0, free - room // DELETE), free + room // INSERT + 1):
                ways = [0] if i == n and not left else []
                if left - 1 in row:
                    ways.append(INSERT + row[left - 1])
                if left in below:
                    ways.append(DELETE + below[left])
                if left - 1 in below and codes[i] != "x":
                    ways.append(cut[i] + REROLE * (codes[i].lower() != letter[(left - 1) % 2]) + below[left - 1])
                if ways:
                    row[left] = min(ways)

        def script(i: int, left: int) -> str:
            """The least of the cheapest edits from turn ``i`` on."""
            edits = []
            while i < n or left:
                cost = costs[i][left]
                if i < n and costs[i + 1].get(left) == cost - DELETE:
                    edits.append("D")
                    i += 1
                elif left and costs[i].get(left - 1) == cost - INSERT:
                    edits.append("I")
                    left -= 1
                else:
                    edits.append("K" if codes[i].lower() == letter[(left - 1) % 2] else "R")
                    i, left = i + 1, left - 1
            return "".join(edits)

        end = USER if last == "u" else ASSISTANT
        for first, enters in (("u", (START, SYSTEM, ASSISTANT)), ("a", (USER,))):
            lengths = [m for m in costs[0] if m and letter[(m - 1) % 2] == first]
            cheapest = min((costs[0][m] for m in lengths), default=None)
            for m in lengths:
                if costs[0][m] == cheapest:
                    for enter in enters:
                        offer((enter, end), (cheapest, script(0, m)))
        for i, code in enumerate(codes):
            if code in "sS":
                before = DELETE * i + cut[i]
                lengths = [m for m in costs[i + 1] if m == 0 or letter[(m - 1) % 2] == "u"]
                for m in lengths:
                    way, cost = (START, end if m else SYSTEM), before + costs[i + 1][m]
                    if way not in best or cost <= best[way][0]:
                        offer(way, (cost, "D" * i + "K" + script(i + 1, m)))
    return best


def joined_scripts(one: dict[tuple[int, int], Script], two: dict[tuple[int, int], Script]) -> dict[tuple[int, int], Script]:
    """The cheapest scripts for two neighbouring stretches together."""
    best: dict[tuple[int, int], Script] = {}
    for (enter, middle), (cost, edits) in one.items():
        for leave in range(4):
            if (middle, leave) in two:
                more, rest = two[middle, leave]
                script = (cost + more, edits + rest)
                best[enter, leave] = min(best.get((enter, leave), script), script)
    return best


def judged_turns(messages: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``(conv, turn, role, text, at, fault)``: turns in order from 1, each with its first fault or null.

    Null roles and texts count as one space.  Turns of one number are ordered by role and text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text")))
    rows = messages.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role, text)
    rows = rows.withColumn("said", F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary")))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.left("text", F.lit(64)), F.col("said")]
    rows = saved(ranked_within(rows, ["conv"], order, "at"), "ordered-turns")
    again = rows.groupBy("conv", "said").agg(F.min("at").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    again = again.select(F.col("conv").alias("_conv"), F.col("said").alias("_said"), "_first")
    rows = rows.join(again, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said")), "left")
    end = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("at") > F.col("_first"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return saved(rows.select("conv", "turn", "role", "text", "at", fault.alias("fault")), "judged-turns")


def _in_order(value: Column) -> Column:
    return F.transform(F.array_sort(F.collect_list(F.struct("at", value.alias("v")))), lambda x: x["v"])


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """``(conv, illegal, cost, audit)`` per conversation of :func:`judged_turns`.

    ``illegal`` counts neighbours whose roles can't follow each other; ``audit`` holds the edits' initials.
    """
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    stretches = turns.groupBy("conv", int_div(F.col("at") - 1, F.lit(STRETCH)).alias("part")).agg(
        F.array_join(_in_order(code), "").alias("codes"), F.array_join(_in_order(initial), "").alias("initials"))
    conv_type = turns.schema["conv"].dataType.simpleString()
    schema = f"conv {conv_type}, part bigint, roles string, illegal bigint, ways array<int>, costs array<bigint>, edits array<string>"

    def packed(found: dict[tuple[int, int], Script]) -> dict:
        return {"ways": [4 * a + b for a, b in found], "costs": [c for c, _ in found.values()], "edits": [e for _, e in found.values()]}

    def unpacked(row: dict) -> dict[tuple[int, int], Script]:
        return {divmod(way, 4): (c, e) for way, c, e in zip(row["ways"], row["costs"], row["edits"], strict=True)}

    def bad(roles: str) -> int:
        return sum(roles[k : k + 2] not in _LEGAL for k in range(len(roles) - 1))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([
                {"conv": r["conv"], "part": r["part"], "roles": r["initials"][0] + r["initials"][-1], "illegal": bad(r["initials"])}
                | packed(stretch_scripts(r["codes"])) for r in batch.to_pylist()], out_schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                parts = r["parts"]
                between = sum(bad(a["roles"][1] + b["roles"][0]) for a, b in zip(parts, parts[1:]))
                rows.append({"conv": r["conv"], "part": r["part"], "roles": parts[0]["roles"][0] + parts[-1]["roles"][1],
                             "illegal": between + sum(p["illegal"] for p in parts)} | packed(reduce(joined_scripts, map(unpacked, parts))))
            yield pa.RecordBatch.from_pylist(rows, out_schema)

    conv_arrow = pa.int64() if conv_type == "bigint" else pa.int32() if conv_type == "int" else pa.string()
    out_schema = pa.schema([("conv", conv_arrow), ("part", pa.int64()), ("roles", pa.string()), ("illegal", pa.int64()),
                            ("ways", pa.list_(pa.int32())), ("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string()))])
    parts = saved(stretches.mapInArrow(align, schema), "stretches")
    while not parts.where("part > 0").isEmpty():
        wider = parts.groupBy("conv", int_div("part", F.lit(JOINED_AT_ONCE)).alias("_part")).agg(
            F.array_sort(F.collect_list(F.struct("part", "roles", "illegal", "ways", "costs", "edits"))).alias("parts"))
        parts = saved(wider.withColumnRenamed("_part", "part").mapInArrow(join, schema), "stretches")
    ends = F.filter(F.arrays_zip("costs", "edits", "ways"), lambda x: x["ways"].isin(*_ENDS))
    return parts.withColumn("best", F.array_min(ends)).select("conv", "illegal", F.col("best.costs").alias("cost"), F.col("best.edits").alias("audit"))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``(conv, position, edit, role, text)`` after applying ``audit`` to the turns of :func:`judged_turns`."""
    conv_type = turns.schema["conv"].dataType.simpleString()

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, audit in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                at, roles = 0, []
                # a sound conversation of an odd number of turns begins with a system turn
                system = (len(audit) - audit.count("D")) % 2
                kept: list[tuple[int | None, str]] = []
                for edit in audit:
                    at += edit != "I"
                    if edit != "D":
                        roles.append(("user", "assistant")[(len(kept) - system) % 2])
                        kept.append((None if edit == "I" else at, edit))
                if kept:
                    yield pa.RecordBatch.from_arrays([
                        pa.array([conv.as_py()] * len(kept), batch.column(0).type), pa.array(range(len(kept)), pa.int64()),
                        pa.array([a for a, _ in kept], pa.int64()), pa.array([e for _, e in kept], pa.string()), pa.array(roles, pa.string())],
                        ["conv", "position", "_at", "edit", "_role"])

    script = edits.select(F.col("conv"), "audit").mapInArrow(steps, f"conv {conv_type}, position bigint, _at bigint, edit string, _role string")
    said = turns.select(F.col("conv").alias("_conv"), F.col("at").cast("bigint").alias("_turn"), "role", "text")
    return script.join(said, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("_at") == F.col("_turn")), "left").select(
        "conv", "position", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("_role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv, sha256)`` of each conversation's ``role:text`` lines, read in order without holding them together."""
    conv_type = repaired.schema["conv"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = row["conv"], hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{row['role']}:{row['text']}".encode())
            kind = batch.schema.field("conv").type
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], ["conv", "sha256"])

    in_order = repaired.select("conv", "position", "role", "text").repartition("conv").sortWithinPartitions("conv", "position")
    return in_order.mapInArrow(digests, f"conv {conv_type}, sha256 string")


def repair_report(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that repair it, and a digest of the result.

    Columns: the conversation; ``gaps`` in its turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault; ``illegal`` neighbours; ``cost`` and ``audit`` of the edits; and
    ``repaired_sha256``.  Other columns are ignored.  Null is a conversation like any other.
    """
    turns = judged_turns(messages, conv_col, turn_col, role_col, text_col)
    edits = saved(cheapest_edits(turns), "edits")
    texts = conversation_digests(repaired_turns(turns, edits)).select(F.col("conv").alias("_conv"), "sha256")
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = turns.groupBy(F.col("conv").alias("_of")).agg(
        F.coalesce(missing, F.lit(0)).cast("bigint").alias("gaps"), *[F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")])
    return (
        edits.join(faults, F.col("conv").eqNullSafe(F.col("_of")))
        .join(texts, F.col("conv").eqNullSafe(F.col("_conv")), "left")
        .select(F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
    )

"""Mix documents from sources that may overlap, so that each source gets its share of the words.

Documents are added up by the combination of sources they belong to.  Between
these combinations and the sources' targets runs a flow of words: each pass over
a combination's documents costs more than the one before, so a text is repeated
only where targets can't be met without.  A combination's words are then taken from its
documents: all of them for every full pass, and a seeded selection for the rest.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import running_within
from fleetlens.functions.text import int_div
from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import saved

MOST_REPEATS = 3
# The cost of a combination's words rises in this many steps within each pass.
STEPS = 4


def n_words(text: Column) -> Column:
    """Number of runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def capped_targets(sources: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``: the source's share of all ``size`` by ``weight``, but no more than ``most`` times its own.

    What the capped sources leave goes to the others by weight, until none is above its cap.
    """
    sources = saved(sources.withColumns({"size": F.col("size").cast("bigint"), "weight": F.col("weight").cast("double")}), "sources")
    cap, share = F.col("size") * most, 0.0
    while True:
        # the share of one unit of weight, given which sources reach their caps at the share before
        full = cap <= F.lit(share) * F.col("weight")
        total, capped, weight = sources.agg(F.sum("size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or (total - (capped or 0)) / weight <= share:
            return sources.withColumn("target", F.least(cap.cast("double"), F.lit(share) * F.col("weight")))
        share = (total - (capped or 0)) / weight


def routes(sizes: list[int], members: list[list[int]], quotas: list[int], most: int = MOST_REPEATS) -> list[dict[int, int]]:
    """Words of each combination that count for each source: a flow that fills the quotas as far as possible at least cost.

    Combination ``k`` has ``sizes[k]`` words a pass and belongs to the sources
    ``members[k]``.  Costs rise with each step of a pass, so raising the cheapest
    steps first, with flow rerouted where that makes room, gives a cheapest flow.
    """
    left = list(quotas)
    flow: list[dict[int, int]] = [{} for _ in sizes]
    users: list[set[int]] = [set() for _ in quotas]
    stuck: set[int] = set()

    def path(start: int) -> list[int] | None:
        """Combinations and sources in turn, from ``start`` to a source with room; None if there is none."""
        came: dict[int, tuple[int, int]] = {}
        seen, todo = {start}, deque([start])
        while todo:
            k = todo.popleft()
            for s in members[k]:
                if s in came:
                    continue
                came[s] = (k, -1)
                if left[s]:
                    back = [s, k]
                    while k != start:
                        s = via[k]
                        k = came[s][0]
                        back += [s, k]
                    return back[::-1]
                for other in users[s] - seen:
                    via[other] = s
                    seen.add(other)
                    todo.append(other)
        return None

    for step in range(most * STEPS):
        part = step % STEPS
        for k, size in enumerate(sizes):
            room = size * (part + 1) // STEPS - size * part // STEPS
            while room and k not in stuck:
                via: dict[int, int] = {}
                way = path(k)
                if way is None:
                    stuck.add(k)
                    break
                # every second hop takes words back that another combination gave the source
                undone = [(way[i + 1], way[i]) for i in range(1, len(way) - 1, 2)]
                amount = min([room, left[way[-1]], *(flow[c][s] for c, s in undone)])
                for i in range(0, len(way), 2):
                    flow[way[i]][way[i + 1]] = flow[way[i]].get(way[i + 1], 0) + amount
                    users[way[i + 1]].add(way[i])
                for c, s in undone:
                    flow[c][s] -= amount
                    if not flow[c][s]:
                        users[s].discard(c)
                left[way[-1]] -= amount
                room -= amount
    return [{s: n for s, n in f.items() if n} for f in flow]


def routed(combinations: DataFrame, targets: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """``(sources, source, words)``: how many words of each combination count for each source.

    ``combinations`` holds distinct (sources, size), ``targets`` (source, target).
    Sources that share no documents, not even through others, are solved apart,
    so a task holds the combinations of connected sources, never documents.
    """
    ids = F.transform("sources", lambda s: F.xxhash64(s))
    keyed = combinations.select("sources", "size", ids.alias("_ids"))
    links = keyed.select(F.array_min("_ids").alias("a"), F.explode("_ids").alias("b"))
    joined = saved(connected_components(links), "linked-sources")

    def with_group(rows: DataFrame, key: Column) -> DataFrame:
        rows = rows.withColumn("_id", key).join(joined.withColumnRenamed("id", "_id"), "_id", "left")
        return rows.withColumn("_group", F.coalesce("component", "_id")).drop("_id", "component", "_ids")

    def solve(_, ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        ours = ours.assign(_order=[str(list(x)) for x in ours["sources"]]).sort_values("_order")
        names = sorted(theirs["source"], key=lambda s: (s is None, s or ""))
        quota = dict(zip(theirs["source"], theirs["target"]))
        at = {s: k for k, s in enumerate(names)}
        members = [[at[s] for s in x if s in at] for x in ours["sources"]]
        found = routes([int(n) for n in ours["size"]], members, [round(quota[s]) for s in names], most)
        rows = [(x, names[s], n) for x, f in zip(ours["sources"], found) for s, n in f.items()]
        return pd.DataFrame(rows, columns=["sources", "source", "words"])

    left = with_group(keyed, F.array_min("_ids")).groupBy("_group")
    right = with_group(targets.select("source", "target"), F.xxhash64("source")).groupBy("_group")
    return left.cogroup(right).applyInPandas(solve, "sources array<string>, source string, words bigint")


def mixed(docs: DataFrame, targets: DataFrame, seed: int = 0, most: int = MOST_REPEATS) -> DataFrame:
    """``docs`` with ``repeats``: how often the mix takes each document, from 0 to ``most``.

    ``docs`` has ``sources``, an array of the names of all its sources (null is a
    name too), and ``size``; leave long texts out and join them later.  ``targets`` has (source,
    target) in words.  Whole documents are taken, in an order that depends on the seed and the row,
    until the next would exceed what the combination still needs; smaller ones then fill the gap.
    Equal rows count one by one.  Documents without a source or words are never taken.
    """
    combination = F.array_sort(F.array_distinct("sources"))
    docs = docs.drop("repeats")
    rows = docs.withColumns({"_from": combination, "_key": F.xxhash64(F.lit(seed), *docs.columns)})
    rows = saved(rows.withColumn("_row", F.monotonically_increasing_id()), "mix-documents")
    usable = rows.where((F.size("_from") > 0) & (F.col("size") > 0))
    combinations = saved(usable.groupBy(F.col("_from").alias("sources")).agg(F.sum("size").alias("size")), "mix-combinations")
    words = routed(combinations, targets, most).groupBy("sources").agg(F.sum("words").alias("words"))
    full = int_div("words", "size")
    needs = saved(combinations.join(words, "sources").select(
        F.col("sources").alias("_from"), full.cast("int").alias("_full"), (F.col("words") - full * F.col("size")).alias("_rest")), "mix-needs")

    open_ = usable.join(needs.where("_rest > 0"), "_from").select("_from", "_rest", "_key", "_row", "size")
    upto = saved(running_within(open_, ["_from"], ["_key", "_row"], "size", "sum", "_upto"), "mix-order")
    first = upto.where("_upto <= _rest")
    gaps = needs.where("_rest > 0").join(first.groupBy("_from").agg(F.max("_upto").alias("_done")), "_from", "left").select(
        "_from", (F.col("_rest") - F.coalesce("_done", F.lit(0))).alias("_gap"))
    # a few candidates of every magnitude are enough to fill a gap smaller than one document
    small = upto.where("_upto > _rest").groupBy(
        "_from", F.floor(F.log2("size")).alias("_magnitude"), F.pmod("_key", F.lit(4)).alias("_slot")).agg(
        F.min(F.struct("_key", "_row", "size")).alias("_doc")).join(gaps, "_from").where("_doc.size <= _gap")
    taken = F.aggregate(
        F.array_sort(F.collect_list(F.struct((-F.col("_doc.size")).alias("order"), "_doc._key", "_doc._row"))),
        F.struct(F.first("_gap").alias("gap"), F.array().cast("array<bigint>").alias("rows")),
        lambda got, d: F.when(-d["order"] <= got["gap"], F.struct(
            (got["gap"] + d["order"]).alias("gap"), F.concat(got["rows"], F.array(d["_row"])).alias("rows"))).otherwise(got))
    fill = small.groupBy("_from").agg(taken.alias("_t")).select(F.explode("_t.rows").alias("_row"))
    once_more = first.select("_row").unionByName(fill).withColumn("_more", F.lit(1))
    out = rows.join(needs.select("_from", "_full"), "_from", "left").join(once_more, "_row", "left")
    repeats = F.when(F.col("size") > 0, F.coalesce("_full", F.lit(0)) + F.coalesce("_more", F.lit(0))).otherwise(0)
    return out.withColumn("repeats", repeats).select(*docs.columns, "repeats")

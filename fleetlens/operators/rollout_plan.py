"""The order in which to roll out updates so that each closes the most open installs.

An open install is closed by its own update and by newer ones that replace it, if the
computer can still take them.  Choosing the update that closes most, again and
again, needs only how many installs the same set of updates would close, so
all installs are first counted by that set.  Sets without a common update don't affect each other and are
planned apart; sorting their steps by what they close gives the order for all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heapreplace

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.installs import PAIR, current_install_states
from fleetlens.operators.rollout import replaced_by_any
from fleetlens.schemas import STATE_INSTALLED, STATE_NOT_APPLICABLE
from fleetlens.session import checkpointed


def superseding_updates(updates: DataFrame, update_supersedence: DataFrame) -> DataFrame:
    """``(update_id, newer)``: all usable updates that replace an update, directly or through others."""
    links = update_supersedence.select("update_id", "superseding_update_id").distinct()
    usable = updates.where(~F.col("is_declined") & ~F.col("is_expired")).select("update_id")
    newest = usable.join(links.select(F.col("superseding_update_id").alias("update_id")), "update_id", "left_semi")
    replaced = replaced_by_any(newest.select(F.col("update_id").alias("group_id"), "update_id"), links)
    return replaced.where("update_id <> group_id").select("update_id", F.col("group_id").alias("newer"))


def closing_sets(open_pairs: DataFrame, newer: DataFrame, install_states: DataFrame) -> DataFrame:
    """``(closers, pairs)``: how many open (computer, update) pairs each set of updates closes.

    A newer update closes nothing on a computer that has it or can't use it.
    """
    offers = open_pairs.join(newer, "update_id")
    current = current_install_states(install_states.join(newer.select(F.col("newer").alias("update_id")), "update_id", "left_semi"))
    useless = current.where(F.col("state").isin(STATE_NOT_APPLICABLE, STATE_INSTALLED)).select("computer_id", F.col("update_id").alias("newer"))
    ways = open_pairs.withColumn("newer", F.col("update_id")).unionByName(offers.join(useless, ["computer_id", "newer"], "left_anti"))
    # a set holds an update and its successors
    sets = ways.groupBy(*PAIR).agg(F.array_sort(F.collect_set("newer")).alias("closers"))
    return sets.groupBy("closers").agg(F.count(F.lit(1)).alias("pairs"))


def with_part(sets: DataFrame) -> DataFrame:
    """Add ``part``, equal for sets that are linked by common updates, directly or through others."""
    sets = checkpointed(sets.withColumn("part", F.array_min("closers")))
    while True:
        least = sets.select(F.explode("closers").alias("update_id"), "part").groupBy("update_id").agg(F.min("part").alias("_least"))
        joined = sets.select("closers", F.explode("closers").alias("update_id")).join(least, "update_id").groupBy("closers").agg(F.min("_least").alias("_least"))
        moved = checkpointed(sets.join(joined, "closers"))
        sets = moved.drop("part").withColumnRenamed("_least", "part")
        if moved.where("part <> _least").isEmpty():
            return sets


def greedy_cover(sets: Iterable[tuple[Iterable[str], int]]) -> Iterator[tuple[str, int]]:
    """``(update, pairs it closes)``, always the one that closes most, on a tie the smallest.

    What an update closes can only shrink, so an old count is an upper bound, and only the update on top is counted again.
    """
    open_: dict[int, int] = {}
    closes: dict[str, list[int]] = {}
    for k, (closers, pairs) in enumerate(sets):
        open_[k] = pairs
        for update in closers:
            closes.setdefault(update, []).append(k)
    heap = [(-sum(open_[k] for k in own), update) for update, own in closes.items()]
    heapify(heap)
    while open_:
        bound, update = heap[0]
        pairs = sum(open_.get(k, 0) for k in closes[update])
        if pairs == -bound:
            yield update, pairs
            for k in closes[update]:
                open_.pop(k, None)
            pairs = 0
        heapreplace(heap, (-pairs, update))


def patch_rollout_plan(open_pairs: DataFrame, updates: DataFrame, update_supersedence: DataFrame, install_states: DataFrame) -> DataFrame:
    """Steps that close all ``open_pairs`` (computer_id, update_id), each with the update that closes most.

    Columns: step, update_id, title, pairs_closed, pairs_left.
    """
    newer = checkpointed(superseding_updates(updates, update_supersedence))

    def plan(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(greedy_cover(zip(part["closers"], part["pairs"])), columns=["update_id", "pairs_closed"])

    sets = with_part(closing_sets(open_pairs.select(*PAIR).distinct(), newer, install_states))
    steps = sets.groupBy("part").applyInPandas(plan, "update_id string, pairs_closed bigint")
    # at most one step for each update of the catalogue
    order = Window.orderBy(F.desc("pairs_closed"), "update_id")
    rest = F.sum("pairs_closed").over(order.rowsBetween(1, Window.unboundedFollowing))
    return steps.join(updates.select("update_id", "title"), "update_id", "left").select(
        F.row_number().over(order).alias("step"), "update_id", "title", "pairs_closed", F.coalesce(rest, F.lit(0)).alias("pairs_left"))

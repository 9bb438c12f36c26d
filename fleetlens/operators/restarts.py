"""Waves of restarts in which no target group loses more than a tenth of its computers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import ranked_within
from fleetlens.functions.text import int_div
from fleetlens.session import checkpointed


def filled_waves(kinds: list[tuple[list[str], list[int], int]]) -> list[list[int]]:
    """How many computers of each kind restart up to each wave.

    A kind is (its groups, how many of each may restart at once, its computers).  Each wave
    takes from every kind as many as its groups have room for, so nobody could join an earlier wave.
    """
    room = {g: most for groups, limits, _ in kinds for g, most in zip(groups, limits)}
    left, done = [n for *_, n in kinds], [[] for _ in kinds]
    while any(left):
        free = dict(room)
        for k, (groups, _, n) in enumerate(kinds):
            if left[k]:
                now = min([left[k], *(free[g] for g in groups)])
                for g in groups:
                    free[g] -= now
                left[k] -= now
                done[k].append(n - left[k])
    return done


def restart_waves(waiting: DataFrame, computers: DataFrame, memberships: DataFrame, target_groups: DataFrame, share: int = 10) -> DataFrame:
    """A wave for each of the ``waiting`` (computer_id, computer_name).

    In one wave, a group loses at most its members div ``share`` computers, or one if that is 0.
    Computers in the same groups are interchangeable.  So one task plans with a count for each
    combination of groups, and the computers of a combination are then dealt to its waves by rank.
    Columns: computer_id, computer_name, wave.
    """
    listed = (
        memberships.select("computer_id", "group_id").distinct()
        .join(computers.select("computer_id").distinct(), "computer_id", "left_semi").join(target_groups.select("group_id"), "group_id", "left_semi")
    )
    limits = listed.groupBy("group_id").agg(F.greatest(int_div(F.count(F.lit(1)), F.lit(share)), F.lit(1)).alias("most"))
    named = waiting.groupBy("computer_id").agg(F.min("computer_name").alias("computer_name"))
    own = listed.join(named, "computer_id", "left_semi").join(limits, "group_id").groupBy("computer_id").agg(
        F.array_sort(F.collect_list(F.struct("group_id", "most"))).alias("own"))
    groups, most = (F.coalesce(f"own.{c}", F.array().cast(t)) for c, t in (("group_id", "array<string>"), ("most", "array<bigint>")))
    rows = checkpointed(named.join(own, "computer_id", "left").select("computer_id", "computer_name", groups.alias("groups"), most.alias("most")))

    def plan(kinds: pd.DataFrame) -> pd.DataFrame:
        kinds = kinds.assign(order=["\n".join(g) for g in kinds["groups"]]).sort_values("order")
        upto = filled_waves([(list(g), [int(x) for x in m], int(n)) for g, m, n in zip(kinds["groups"], kinds["most"], kinds["n"])])
        return pd.DataFrame({"groups": kinds["groups"].tolist(), "upto": upto})

    kinds = rows.groupBy("groups", "most").agg(F.count(F.lit(1)).alias("n"))
    waves = kinds.groupBy().applyInPandas(plan, "groups array<string>, upto array<bigint>")
    ranked = ranked_within(rows.drop("most"), ["groups"], [F.col("computer_id")])
    wave = F.size(F.filter("upto", lambda n: n < F.col("rank"))) + 1
    return ranked.join(waves, "groups").select("computer_id", "computer_name", wave.alias("wave"))

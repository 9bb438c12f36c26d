"""Where failed installs gather: combinations of system, group and product with unusual failure rates."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import running_within
from fleetlens.schemas import STATE_FAILED, STATE_INSTALLED, STATE_PENDING_REBOOT
from fleetlens.session import checkpointed

PARTS = ["operating_system", "group_id", "product"]


def install_attempts(current: DataFrame, computers: DataFrame, updates: DataFrame) -> DataFrame:
    """``(computer_id, operating_system, product, attempts, failed)``: finished installs, added up per computer and product."""
    tried = current.where(F.col("state").isin(STATE_INSTALLED, STATE_FAILED, STATE_PENDING_REBOOT))
    per_computer = tried.join(updates.select("update_id", "product"), "update_id").groupBy("computer_id", "product").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("state") == STATE_FAILED).alias("failed"))
    return per_computer.join(computers.select("computer_id", F.lower("os_description").alias("operating_system")), "computer_id")


def failure_hotspots(attempts: DataFrame, memberships: DataFrame, target_groups: DataFrame, min_failed: int = 20, min_lift: float = 1.25) -> DataFrame:
    """Combinations of one, two or three values with many failures, and more than their parts explain.

    The search goes level by level: a combination holds no more failures than any
    part of it, so only values and pairs with ``min_failed`` failures are extended.  Its rate must be
    ``min_lift`` times that of all attempts and of every part.  An attempt counts once in each of its computer's groups.
    Columns: operating_system, group_id, product (null where not fixed), attempts, failed, lift.
    """
    sums = [F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed")]
    listed = memberships.join(target_groups.select("group_id"), "group_id", "left_semi").select("computer_id", "group_id").distinct()
    # one row for each combination of values, however many computers share it
    plain = checkpointed(attempts.groupBy("operating_system", "product").agg(*sums))
    grouped = checkpointed(attempts.join(listed, "computer_id").groupBy(*PARTS).agg(*sums))
    total = plain.agg(F.sum("attempts").alias("_all"), F.sum("failed").alias("_all_failed"))

    found: dict[tuple[str, ...], DataFrame] = {}
    lift = F.lit(Decimal(str(min_lift)))

    def much_higher(part_attempts: str, part_failed: str):
        exact = [F.col(c).cast("decimal(18,0)") for c in ("failed", part_attempts, part_failed, "attempts")]
        return exact[0] * exact[1] >= lift * (exact[2] * exact[3]).cast("decimal(32,0)")

    results = []
    for size in range(1, len(PARTS) + 1):
        for fixed in combinations(PARTS, size):
            rows = (grouped if "group_id" in fixed else plain).dropna(subset=list(fixed))
            below = [found[part] for part in combinations(fixed, size - 1) if part]
            for part in below:
                rows = rows.join(part.select(*[c for c in PARTS if c in part.columns]), [c for c in fixed if c in part.columns], "left_semi")
            counts = rows.groupBy(*fixed).agg(*sums).where(F.col("failed") >= min_failed)
            found[fixed] = counts = checkpointed(counts) if size < len(PARTS) else counts
            for k in range(1, size):
                for part in combinations(fixed, k):
                    rates = found[part].select(*part, F.col("attempts").alias("_attempts"), F.col("failed").alias("_failed"))
                    counts = counts.join(rates, list(part)).where(much_higher("_attempts", "_failed")).drop("_attempts", "_failed")
            results.append(counts)
    spots = results[0]
    for more in results[1:]:
        spots = spots.unionByName(more, allowMissingColumns=True)
    rate = F.col("failed") / F.col("attempts")
    return spots.join(total).where(much_higher("_all", "_all_failed")).select(
        *PARTS, "attempts", "failed", (rate / (F.col("_all_failed") / F.col("_all"))).alias("lift"))


def update_side_effects(install_states: DataFrame, updates: DataFrame, days: int = 7) -> DataFrame:
    """Failed installs of other updates on the same computer in the ``days`` before and after each install.

    Only installs whose whole time around them lies within the history count.  Failures are
    not paired with installs: each marks when it begins and ends to be near an install, and an install reads
    its computer's running counts at its own time, so a busy computer costs no more than its rows.
    Columns: update_id, title, installs, failures_before, failures_after, change.
    """
    period = days * 86_400_000_000
    rows = install_states.select("computer_id", "update_id", "state", F.unix_micros("changed_at").alias("at"))
    span = rows.agg(F.min("at").alias("_from"), F.max("at").alias("_to"))
    installed = rows.where(F.col("state") == STATE_INSTALLED).groupBy("computer_id", "update_id").agg(F.min("at").alias("at"))
    installed = checkpointed(installed.join(span).where((F.col("at") - period >= F.col("_from")) & (F.col("at") + period <= F.col("_to"))).drop("_from", "_to"))
    failed = rows.where(F.col("state") == STATE_FAILED).select("computer_id", "update_id", "at").distinct()

    # an install at t reads at 2t; a mark at 2t - 1 counts for installs from t on, one at 2t + 1 only for later ones
    marks = F.array(*[F.struct((2 * (F.col("at") + shift) + late).alias("moment"), F.lit(before).alias("before"), F.lit(after).alias("after"))
                      for shift, late, before, after in ((-period, -1, 0, 1), (0, -1, 0, -1), (0, 1, 1, 0), (period, 1, -1, 0))])
    marks = failed.select("computer_id", F.lit(None).cast("string").alias("update_id"), F.inline(marks))
    reads = installed.select("computer_id", "update_id", (2 * F.col("at")).alias("moment"), F.lit(0).alias("before"), F.lit(0).alias("after"))
    counted = running_within(reads.unionByName(marks), ["computer_id"], ["moment", "update_id"], {"before": "near_before", "after": "near_after"}, "sum")
    near = counted.where(F.col("update_id").isNotNull()).groupBy("update_id").agg(F.sum("near_before").alias("before"), F.sum("near_after").alias("after"))

    gap = F.col("_failed_at") - F.col("at")
    side = F.when((gap < 0) & (gap >= -period), "before").when((gap > 0) & (gap <= period), "after")
    own = installed.join(failed.withColumnRenamed("at", "_failed_at"), ["computer_id", "update_id"]).withColumn("side", side)
    own = own.groupBy("update_id").agg(F.count_if(F.col("side") == "before").alias("_before"), F.count_if(F.col("side") == "after").alias("_after"))
    sums = installed.groupBy("update_id").agg(F.count(F.lit(1)).alias("installs")).join(near, "update_id").join(own, "update_id", "left")
    before, after = (F.col(c) - F.coalesce(f"_{c}", F.lit(0)) for c in ("before", "after"))
    return sums.join(updates.select("update_id", "title"), "update_id", "left").select(
        "update_id", "title", "installs", before.alias("failures_before"), after.alias("failures_after"),
        (after / F.nullif(before, F.lit(0))).alias("change"))

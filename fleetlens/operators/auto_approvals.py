"""What the patch servers' automatic approval rules would newly approve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.groups import effective_group_members
from fleetlens.operators.installs import current_install_states, is_outstanding
from fleetlens.schemas import INSTALL_ACTION
from fleetlens.session import checkpointed

APPROVED = ["update_id", "group_id"]


def _listed(values: str) -> Column:
    """One (every, value) per listed value, or a single one that covers every value if none is listed."""
    every = F.array(F.struct(F.lit(True).alias("every"), F.lit("").alias("value")))
    each = F.transform(F.array_distinct(values), lambda v: F.struct(F.lit(False).alias("every"), v.alias("value")))
    return F.explode(F.when(F.size(F.coalesce(values, F.array())) > 0, each).otherwise(every))


def _covered(value: str) -> Column:
    """What a rule may list to cover ``value``."""
    return F.explode(F.array(F.struct(F.lit(True).alias("every"), F.lit("").alias("value")), F.struct(F.lit(False).alias("every"), F.col(value).alias("value"))))


def rule_approvals(servers: DataFrame, updates: DataFrame, target_groups: DataFrame) -> DataFrame:
    """``(update_id, group_id, rules)``: the updates that enabled install rules approve, and how many rules do.

    A rule without categories or classifications covers all of them; one without target groups approves nothing.
    """
    rules = servers.select("server_id", F.explode("approval_rules").alias("r")).where(F.col("r.enabled") & (F.col("r.action") == INSTALL_ACTION))
    rules = rules.select("server_id", "r.rule_id", "r.categories", "r.classifications", F.explode("r.target_groups").alias("name"))
    rules = rules.join(target_groups.select("group_id", "name"), "name").distinct()
    rules = rules.withColumn("category", _listed("categories")).withColumn("kind", _listed("classifications"))
    usable = updates.where(~F.col("is_declined") & ~F.col("is_expired"))
    usable = usable.withColumn("category", _covered("product")).withColumn("kind", _covered("classification"))
    matches = usable.select("update_id", "category", "kind").join(rules, ["category", "kind"])
    return matches.groupBy(*APPROVED).agg(F.count_distinct("server_id", "rule_id").alias("rules"))


def new_rule_approvals(servers: DataFrame, updates: DataFrame, approvals: DataFrame, target_groups: DataFrame,
                       memberships: DataFrame, computers: DataFrame, install_states: DataFrame) -> DataFrame:
    """Approvals that the rules would add, with how many of the group's computers, also in subgroups, need the update.

    Columns: update_id, group_id, rules, computers_needing.
    """
    known = approvals.where(F.col("action") == INSTALL_ACTION).select(*APPROVED)
    new = checkpointed(rule_approvals(servers, updates, target_groups).join(known, APPROVED, "left_anti"))
    wanted = new.select("update_id").distinct()
    needing = current_install_states(install_states.join(wanted, "update_id", "left_semi")).where(is_outstanding()).select("computer_id", "update_id")
    members = effective_group_members(target_groups, memberships, computers).join(new.select("group_id").distinct(), "group_id", "left_semi")
    counts = needing.join(members.select("computer_id", "group_id"), "computer_id").groupBy(*APPROVED).agg(F.count(F.lit(1)).alias("needing"))
    return new.join(counts, APPROVED, "left").select(*APPROVED, "rules", F.coalesce("needing", F.lit(0)).alias("computers_needing"))

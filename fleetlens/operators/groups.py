"""Target group tree: ancestors, descendants, effective members, name lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import joined_sorted, name_key
from fleetlens.operators.tree import ancestor_paths
from fleetlens.schemas import ROOT_GROUP, UNASSIGNED_GROUP


class GroupNameError(ValueError):
    """A group name matches no group or more than one."""


def resolve_group(target_groups: DataFrame, group: str = ROOT_GROUP) -> str:
    """The id of the one group whose name equals ``group`` without regard to case.

    White space counts.  No match or several matches raise
    :class:`GroupNameError`.  This is the one eager step of the compliance
    plan; it reads at most two rows of the small group table.
    """
    hits = target_groups.where(name_key("name") == F.lit(group.lower())).select("group_id").limit(2).collect()
    if not hits:
        raise GroupNameError(f"no target group is named {group!r}")
    if len(hits) > 1:
        raise GroupNameError(f"{len(hits)} target groups are named {group!r}")
    return hits[0]["group_id"]


def group_ancestors(target_groups: DataFrame, group: str = ROOT_GROUP) -> DataFrame:
    """The named group (depth 0) and each parent up to the root.  Columns: group_id, depth."""
    gid = resolve_group(target_groups, group)
    starts = target_groups.sparkSession.createDataFrame([(gid,)], "group_id string")
    paths = ancestor_paths(target_groups, "group_id", "parent_group_id", starts=starts)
    return paths.select(F.col("node").alias("group_id"), F.col("depth").cast("int").alias("depth"))


def group_descendants(target_groups: DataFrame) -> DataFrame:
    """Every group below each group, with the distance.  Columns: group_id, descendant_id, depth."""
    paths = ancestor_paths(target_groups, "group_id", "parent_group_id")
    return paths.select(
        F.col("node").alias("group_id"), F.col("start").alias("descendant_id"), F.col("depth").cast("int").alias("depth")
    )


def effective_group_members(target_groups: DataFrame, memberships: DataFrame, computers: DataFrame,
                            descendants: DataFrame | None = None) -> DataFrame:
    """Computers in each group directly or through any subgroup.

    Columns: group_id, computer_id, direct, min_depth.  The descendant table is
    bounded by the group tree, so it is broadcast after a size check; the
    membership side is never shipped whole.
    """
    desc = descendants if descendants is not None else group_descendants(target_groups)
    desc = desc.select("group_id", F.col("descendant_id").alias("member_group"), "depth")
    held = memberships.select("computer_id", F.col("group_id").alias("member_group")).join(
        computers.select("computer_id"), "computer_id", "left_semi"
    )
    return (
        held.join(desc, "member_group")
        .groupBy("group_id", "computer_id")
        .agg(F.bool_or(F.col("depth") == 0).alias("direct"), F.min("depth").cast("int").alias("min_depth"))
    )


def computer_group_lists(memberships: DataFrame, target_groups: DataFrame) -> DataFrame:
    """Each computer's group names, sorted in binary order, joined by comma and space.

    Repeated names (different groups of one name) are kept; memberships to
    unknown groups are ignored.  Columns: computer_id, target_groups.
    """
    names = target_groups.select("group_id", "name")
    return (
        memberships.join(names, "group_id")
        .groupBy("computer_id")
        .agg(joined_sorted(F.collect_list("name")).alias("target_groups"))
    )


def unassigned_group_ids(target_groups: DataFrame) -> DataFrame:
    return target_groups.where(name_key("name") == F.lit(UNASSIGNED_GROUP.lower())).select("group_id")


def empty_groups(target_groups: DataFrame, memberships: DataFrame) -> DataFrame:
    """Groups without any membership row, other than Unassigned Computers.  Columns: name, group_id."""
    used = memberships.select("group_id").distinct()
    return (
        target_groups.where(name_key("name") != F.lit(UNASSIGNED_GROUP.lower()))
        .join(used, "group_id", "left_anti")
        .select("name", "group_id")
    )


def group_stats(target_groups: DataFrame, memberships: DataFrame) -> DataFrame:
    """One row: all groups and the empty ones (as in :func:`empty_groups`)."""
    used = memberships.select("group_id").distinct().withColumn("_used", F.lit(True))
    flagged = target_groups.join(used, "group_id", "left")
    is_empty = F.col("_used").isNull() & (name_key("name") != F.lit(UNASSIGNED_GROUP.lower()))
    return flagged.agg(F.count(F.lit(1)).alias("total_groups"), F.count_if(is_empty).alias("empty_groups"))

"""Installation state history: current states, validation, transitions, trends.

``install_states`` is the fact table: one row per reported state change of a
(computer, update) pair, so it grows as computers times updates times changes.
Every operator here reduces it with partial (map-side) aggregation keyed by
the pair, which spreads evenly even when one update holds a large share of
all rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import int_div
from fleetlens.functions.time import utc_date
from fleetlens.schemas import (
    OUTSTANDING_STATES,
    STATE_FAILED,
    STATE_INSTALLED,
    STATE_NOT_APPLICABLE,
    STATE_PENDING_REBOOT,
    STATE_UNKNOWN,
)

PAIR = ["computer_id", "update_id"]
# Valid states fit in three bits.
STATE_SLOTS = 8


def valid_install_rows(install_states: DataFrame) -> DataFrame:
    """Rows whose state is a known code (0 to 6)."""
    return install_states.where(F.col("state").between(0, 6))


def distinct_changes(install_states: DataFrame) -> DataFrame:
    """Valid rows as (computer_id, update_id, state, changed_at), each exact repeat once.

    The distinct is a hash aggregate with map-side combining, so a block of
    copies, however large, collapses in the tasks that read it.  Per-pair
    windows run after it and never sort copies.
    """
    return valid_install_rows(install_states).select(*PAIR, "state", "changed_at").distinct()


def packed_changes(install_states: DataFrame) -> DataFrame:
    """Valid rows as (computer_id, update_id, cur); the greatest ``cur`` of a pair is its latest change.

    Time and state share one long.  That keeps aggregation buffers fixed in
    width, so Spark combines them before the shuffle; of equal times the larger state wins.
    """
    packed = F.unix_micros("changed_at") * STATE_SLOTS + F.col("state").cast("long")
    return valid_install_rows(install_states).select(*PAIR, packed.alias("cur"))


def unpacked_states(packed: DataFrame) -> DataFrame:
    """``(computer_id, update_id, state, changed_at)`` from :func:`packed_changes` rows."""
    state = F.pmod("cur", F.lit(STATE_SLOTS))
    return packed.select(*PAIR, state.cast("int").alias("state"),
                         F.timestamp_micros(int_div(F.col("cur") - state, F.lit(STATE_SLOTS))).alias("changed_at"))


def current_install_states(install_states: DataFrame) -> DataFrame:
    """The latest valid state of each (computer, update) pair.

    Columns: computer_id, update_id, state, changed_at.  Exact repeats and
    arrival order do not matter: the latest row is chosen by ``changed_at``.
    """
    return unpacked_states(packed_changes(install_states).groupBy(*PAIR).agg(F.max("cur").alias("cur")))


def is_outstanding(state_col="state"):
    return F.col(state_col).isin(*OUTSTANDING_STATES)


def computer_flags(current: DataFrame) -> DataFrame:
    """Per computer: whether any pair is outstanding, failed or awaiting a reboot."""
    return current.groupBy("computer_id").agg(
        F.bool_or(is_outstanding()).alias("needs_updates"),
        F.bool_or(F.col("state") == STATE_FAILED).alias("has_failure"),
        F.bool_or(F.col("state") == STATE_PENDING_REBOOT).alias("awaits_reboot"),
    )


def install_state_validation(install_states: DataFrame, computers: DataFrame, updates: DataFrame) -> DataFrame:
    """Quarantine rows that are invalid, orphaned or repeated, with the first reason.

    One row per distinct problem row: reason is ``bad_state`` (not 0 to 6),
    ``unknown_computer`` or ``unknown_update``; ``copies`` counts its
    occurrences.  Valid rows do not appear.
    """
    known_c = computers.select("computer_id").distinct().withColumn("_kc", F.lit(True))
    known_u = updates.select("update_id").distinct().withColumn("_ku", F.lit(True))
    rows = install_states.join(known_c, "computer_id", "left").join(known_u, "update_id", "left")
    reason = (
        F.when(~F.col("state").between(0, 6), F.lit("bad_state"))
        .when(F.col("_kc").isNull(), F.lit("unknown_computer"))
        .when(F.col("_ku").isNull(), F.lit("unknown_update"))
    )
    # only problem rows, which are few, are shuffled to be counted
    return (
        rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("computer_id", "update_id", "state", "changed_at", "reason")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def state_transitions(install_states: DataFrame) -> DataFrame:
    """How often state moves from one value to another across each pair's history.

    Per pair, distinct valid rows in ``changed_at`` order; each consecutive
    pair of rows is a transition, the first row a transition from null.
    Columns: from_state, to_state, transitions, pairs.
    """
    w = Window.partitionBy(*PAIR).orderBy("changed_at", "state")
    moves = distinct_changes(install_states).select(
        *PAIR, F.lag("state").over(w).alias("from_state"), F.col("state").alias("to_state"),
    )
    per_pair = moves.groupBy("from_state", "to_state", *PAIR).agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("from_state", "to_state").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("pairs")
    )


def compliance_trend_daily(install_states: DataFrame, first_day=date(2023, 8, 1), last_day=date(2024, 1, 31)) -> DataFrame:
    """Fleet-wide pairs outstanding, failed and awaiting reboot at the end of each day.

    Each pair's end-of-day state only changes on days with a change, so the
    history is turned into +1/-1 events on the days a pair enters and leaves
    each category; a running sum over the (few) days gives the counts.  The
    work stays keyed by pair and by day, never by the whole history.
    """
    spark = install_states.sparkSession
    first = F.lit(first_day).cast("date")
    last = F.lit(last_day).cast("date")
    w = Window.partitionBy(*PAIR).orderBy("changed_at", "state")
    rows = distinct_changes(install_states).withColumn("day", utc_date("changed_at"))
    rows = rows.withColumn("next_day", F.lead("day").over(w))
    # the last row of each day decides that day's end state
    day_end = rows.where(F.col("next_day").isNull() | (F.col("next_day") != F.col("day")))
    seg = day_end.select(
        F.greatest(F.col("day"), first).alias("start"),
        F.least(F.coalesce(F.date_sub(F.col("next_day"), 1), last), last).alias("stop"),
        is_outstanding().cast("int").alias("o"),
        (F.col("state") == STATE_FAILED).cast("int").alias("f"),
        (F.col("state") == STATE_PENDING_REBOOT).cast("int").alias("p"),
    ).where((F.col("start") <= F.col("stop")) & ((F.col("o") + F.col("f") + F.col("p")) > 0))
    events = seg.select(
        F.explode(F.array(
            F.struct(F.col("start").alias("day"), F.col("o"), F.col("f"), F.col("p")),
            F.struct(F.date_add(F.col("stop"), 1).alias("day"), (-F.col("o")).alias("o"), (-F.col("f")).alias("f"), (-F.col("p")).alias("p")),
        )).alias("e")
    ).select("e.*").where(F.col("day") <= last)
    deltas = events.groupBy("day").agg(F.sum("o").alias("o"), F.sum("f").alias("f"), F.sum("p").alias("p"))
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(deltas, "day", "left")
        .select(
            "day",
            F.sum(F.coalesce("o", F.lit(0))).over(running).cast("long").alias("pairs_outstanding"),
            F.sum(F.coalesce("f", F.lit(0))).over(running).cast("long").alias("pairs_failed"),
            F.sum(F.coalesce("p", F.lit(0))).over(running).cast("long").alias("pairs_pending_reboot"),
        )
    )


def update_rollout_progress(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Per update, how its current states spread over the fleet, and the installed share."""
    st = F.col("state")
    counts = current.groupBy("update_id").agg(
        F.count_if(st == STATE_INSTALLED).alias("installed"),
        F.count_if(st == STATE_PENDING_REBOOT).alias("pending_reboot"),
        F.count_if(st == STATE_FAILED).alias("failed"),
        F.count_if(st.isin(2, 3)).alias("needed"),
        F.count_if(st == STATE_NOT_APPLICABLE).alias("not_applicable"),
        F.count_if(st == STATE_UNKNOWN).alias("unknown"),
        F.count(F.lit(1)).alias("_all"),
    )
    applicable = F.col("_all") - F.col("not_applicable")
    return counts.join(updates.select("update_id", "title"), "update_id").select(
        "update_id", "title", "installed", "pending_reboot", "failed", "needed", "not_applicable", "unknown",
        F.when(applicable > 0, (F.col("installed") + F.col("pending_reboot")) * 100.0 / applicable).alias("installed_pct"),
    )


def outstanding_by_update(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Computers with each update outstanding, fleet-wide (dashboard figure).

    The current-state aggregation already leaves one row per (computer,
    update), so counting rows per update counts distinct computers exactly;
    this is cheaper than a distinct-count sketch and has no error.
    """
    counts = current.where(is_outstanding()).groupBy("update_id").agg(F.count(F.lit(1)).alias("computers"))
    return counts.join(updates.select("update_id", "title"), "update_id", "left").select("update_id", "title", "computers")

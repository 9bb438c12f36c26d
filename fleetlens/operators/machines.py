"""Computer ids that are one machine before and after a reinstall."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import name_key


class Machines:
    """The machines of one name so far, by when each was last active."""

    def __init__(self) -> None:
        self.ends: list[int] = []
        self.idle: dict[int, list[tuple[str, int]]] = {}

    def place(self, computer_id: str, start: int, end: int) -> tuple[str, int]:
        """The machine that an id continues, or itself, and its place there."""
        at = bisect_left(self.ends, start) - 1
        if at < 0:
            machine, place = computer_id, 1
        else:
            last = self.ends[at]
            machine, place = heappop(self.idle[last])
            place += 1
            if not self.idle[last]:
                del self.idle[last], self.ends[at]
        if end not in self.idle:
            insort(self.ends, end)
        heappush(self.idle.setdefault(end, []), (machine, place))
        return machine, place


def reinstalled_computers(computers: DataFrame, install_states: DataFrame) -> DataFrame:
    """The machine behind every computer id, and the id's place in that machine's history.

    Ids of one name, whatever its case, are one machine if their active periods
    follow each other.  Each continues the machine that was last active before it.  The
    ids of a name pass by in order of their first activity; only the machines that could go on are kept.
    Columns: computer_id, machine_id, place, active_from, active_to.
    """
    active = install_states.groupBy("computer_id").agg(F.min("changed_at").alias("active_from"), F.max("changed_at").alias("active_to"))
    named = active.join(computers.select("computer_id", name_key("name").alias("_name")).distinct(), "computer_id")
    times = [F.unix_micros(c).alias(c) for c in ("active_from", "active_to")]
    queue = named.select("_name", "computer_id", *times).repartition("_name").sortWithinPartitions("_name", "active_from", "computer_id")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, known = None, Machines()
        for batch in batches:
            placed = []
            for owner, *period in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if owner != name:
                    name, known = owner, Machines()
                placed.append(known.place(*period))
            columns = [batch.column(1), pa.array([m for m, _ in placed], pa.string()), pa.array([p for _, p in placed], pa.int32()), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["computer_id", "machine_id", "place", "active_from", "active_to"])

    found = queue.mapInArrow(linked, "computer_id string, machine_id string, place int, active_from bigint, active_to bigint")
    return found.withColumns({c: F.timestamp_micros(c) for c in ("active_from", "active_to")})

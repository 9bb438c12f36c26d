"""A current-state table fed by batches of installation state changes.

Batches may hold any rows, arrive in any order and be delivered twice.  Each
one is reduced to its latest change per (computer, update); the current table is
the latest of those.  Invalid and orphaned rows go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.installs import install_state_validation, packed_changes, unpacked_states
from fleetlens.operators.merged_table import MergedTable

CURRENT = "computer_id string, update_id string, cur bigint"
QUARANTINE = "computer_id string, update_id string, state int, changed_at timestamp, reason string, copies bigint"


class CurrentStateTable:
    def __init__(self, path: str):
        path = path.rstrip("/")
        self.current = MergedTable(f"{path}/current", CURRENT, {"cur": F.max})
        # a row delivered again is the same row, not another copy
        self.quarantine = MergedTable(f"{path}/quarantine", QUARANTINE, {"copies": F.max})

    def merge(self, batch: DataFrame, computers: DataFrame | None = None, updates: DataFrame | None = None) -> None:
        """Merge a batch of raw ``install_states`` rows."""
        if computers is not None and updates is not None:
            self.quarantine.add(install_state_validation(batch, computers, updates))
        self.current.add(packed_changes(batch))

    def compact(self, spark: SparkSession) -> None:
        self.current.compact(spark)
        self.quarantine.compact(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current state per pair: computer_id, update_id, state, changed_at."""
        return unpacked_states(self.current.read(spark))

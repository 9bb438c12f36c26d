"""Plan shape: no Python UDFs, no Cartesian products, filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from fleetlens.plans import compliance


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_install_state_scan_is_pruned_and_filtered(spark, small_dir):
    text = plan_text(compliance.missing_updates_by_computer(spark, small_dir))
    assert "PushedFilters: [IsNotNull(state), GreaterThanOrEqual(state,0), LessThanOrEqual(state,6)" in text
    assert "ReadSchema: struct<update_id:string,severity:string>" in text

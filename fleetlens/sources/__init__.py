"""Readers: typed scans of the input tables and the inventory loader."""

from fleetlens.sources.tables import load_inventory, read_table, read_tables

__all__ = ["load_inventory", "read_table", "read_tables"]

"""Structured Streaming jobs.

The notification outbox appends to a Parquet sink whose checkpoint makes
restarts exactly-once.  Jobs with a running result write each micro-batch's
partial results to a :class:`~fleetlens.operators.merged_table.MergedTable`.
A checkpoint belongs to one input folder: to take in a file that was replaced
under its old name, start afresh with another output folder.
"""

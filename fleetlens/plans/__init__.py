"""Runnable jobs: each function takes a session and the folder holding the input tables.

Functions named after an operator read the tables the operator needs and
return its result.  Functions ending in ``_report`` or ``_run`` are whole
jobs that also write their dated output under the session's shared folder.
"""

"""Batch jobs that connect operators to caller-specified folders, tables and endpoints.

CSV outputs overwrite those of the previous run. Any other output is either a new snapshot, readable with
``read_snapshot``, or a new version of a keyed table.
"""

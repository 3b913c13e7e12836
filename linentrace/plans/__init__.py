"""Batch jobs. Each reads its tables from a ``Store``, applies operators and publishes the changes.

Every job is idempotent: it can be rerun, even after an interruption, without applying anything twice.
"""

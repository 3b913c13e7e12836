"""Spark jobs that build linen inventory from RFID scans and stock forms.

The packages are layered in this order: ``functions`` (column expressions), ``sources``
(tables and files), ``operators`` (DataFrame transformations), ``analytics`` (audits, reports and
models), ``plans`` and ``streaming`` (jobs that write data), and ``queries`` (named queries).
"""

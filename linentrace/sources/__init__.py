"""Data I/O: table schemas, worksheets, exports and the table store used by jobs."""

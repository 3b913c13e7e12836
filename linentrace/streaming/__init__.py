"""Structured Streaming jobs that process a table's files as they arrive.

Scans can arrive days late and must never be dropped, so no stream uses a watermark. Results are
independent of micro-batch boundaries, batch order and restarts.
"""

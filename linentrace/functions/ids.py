"""Deterministic ids derived from arrival sequence numbers.

The ids are stable across task retries and reruns, cannot collide, and sort in
arrival order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def submission_id(flow: str, seq: Column | str) -> Column:
    """Generate a ``log_id`` for a submission that is missing one."""
    return F.format_string(f"log_{flow}%016x", seq)


def read_id(request_id: Column | str, record_pos: Column | str) -> Column:
    """Generate the id of a tag record within a reader message."""
    return F.concat_ws(
        "-",
        F.lit("R"),
        F.lpad(F.hex(request_id), 16, "0"),
        F.lpad(F.hex(record_pos), 8, "0"),
    )

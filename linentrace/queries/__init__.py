"""Named queries: functions that take a Spark session and a data directory and return a DataFrame.

A query that wraps a job runs it on a fresh ``Store`` in the cluster's shared directory and returns the
job's main output table, so the input tables are never modified. The ``<NAME>_SQL`` constant next to a
query is a DuckDB SQL reference implementation that the tests compare its result against.
"""

from datetime import datetime

from linentrace.domain import SITE_ZONE

# Default run timestamp for queries: the end of June 2025 in the site's time zone.
RUN_TIME = datetime(2025, 7, 1, tzinfo=SITE_ZONE)

"""Tests that joins split a hot key (a third of the rows) across tasks, even without the library's Spark settings."""

import pytest
from pyspark.sql import functions as F

from linentrace.analytics.audits import find_drifted_items, ledger_lag_percentiles
from linentrace.analytics.holdings import get_largest_scans, reconcile_stocktakes
from linentrace.analytics.picking import check_step_skus
from linentrace.operators.backfill import (
    filter_applied_by_daily_cycles,
    get_dated_backlog,
)
from linentrace.operators.gate import filter_pending_by_reader, get_latest_read_per_epc
from linentrace.operators.keyed import select_distinct_keys
from linentrace.operators.ledger import (
    exclude_ledgered_tags,
    get_pending_logs,
    find_replayable_rows,
)
from linentrace.operators.submissions import (
    ack_picks,
    ack_submissions,
    validate_handheld_submissions,
)
from linentrace.sources.tables import (
    GATE_STAGING,
    HANDHELD_STAGING,
    LEDGER,
    PICK_STAGING,
    SKIP_LOG,
    TAG_ITEMS,
    TAG_LOG,
)
from tests.support import make_df, get_physical_plan, override_spark_conf

# Lower the thresholds so that a few thousand rows count as a large table and a skewed partition.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.shuffle.partitions": 24,
}

JOIN_CASES = {
    "ledger test": lambda make_skewed: get_pending_logs(
        make_skewed(TAG_LOG), make_skewed(LEDGER)
    ),
    "ledger test by tag": lambda make_skewed: exclude_ledgered_tags(
        make_skewed(TAG_LOG), make_skewed(LEDGER)
    ),
    "replay": lambda make_skewed: find_replayable_rows(
        make_skewed(SKIP_LOG), make_skewed(TAG_LOG), make_skewed(LEDGER)
    ),
    "backfill": lambda make_skewed: filter_applied_by_daily_cycles(
        get_dated_backlog(make_skewed(TAG_LOG)),
        make_skewed(LEDGER).filter("log_id <> 'hot'"),
    ),
    "drift": lambda make_skewed: find_drifted_items(
        make_skewed(TAG_ITEMS, hot_fraction=0),
        make_skewed(TAG_LOG),
        make_skewed(LEDGER),
    ),
    "lag": lambda make_skewed: ledger_lag_percentiles(
        make_skewed(TAG_LOG), make_skewed(LEDGER)
    ),
    "handheld ack": lambda make_skewed: ack_submissions(
        make_skewed(HANDHELD_STAGING),
        validate_handheld_submissions(make_skewed(HANDHELD_STAGING)),
    ),
    "picking ack": lambda make_skewed: ack_picks(
        make_skewed(PICK_STAGING),
        make_skewed(PICK_STAGING.plus("id_generated boolean")),
    ),
    "sku check": lambda make_skewed: check_step_skus(
        make_skewed(PICK_STAGING), make_skewed(TAG_ITEMS, hot_fraction=0)
    ),
    "stocktake": lambda make_skewed: reconcile_stocktakes(
        get_largest_scans(make_skewed(HANDHELD_STAGING)), make_skewed(TAG_LOG)
    ),
    "requested readers": lambda make_skewed: get_latest_read_per_epc(
        filter_pending_by_reader(
            make_skewed(GATE_STAGING),
            select_distinct_keys(make_skewed(GATE_STAGING), ["hardware_key"]),
        )
    ),
}


@pytest.mark.parametrize("join", JOIN_CASES)
def test_skewed_join_partition_is_split(spark, join):
    def make_skewed(table, hot_fraction=1 / 3):
        """Build a DataFrame for ``table`` whose string columns hold the hot key in ``hot_fraction`` of the rows."""
        expr_by_name = {
            "flow": F.lit("picking"),
            "log_type": F.lit("picking"),
            "processed": F.lit("false"),
        }
        expr_by_type = {
            "string": F.when(F.col("draw") < hot_fraction, "hot").otherwise(
                F.hex("id")
            ),
            "bigint": F.col("id"),
            "boolean": F.lit(False),
        }
        df = spark.range(30_000, numPartitions=8).withColumn("draw", F.rand(0))
        return df.select(
            *[
                expr_by_name.get(
                    name, expr_by_type.get(data_type, F.timestamp_seconds("id"))
                )
                .cast(data_type)
                .alias(name)
                for name, data_type in make_df(spark, table).dtypes
            ]
        )

    with override_spark_conf(spark, SMALL_CLUSTER_CONF):
        assert "skew=true" in get_physical_plan(JOIN_CASES[join](make_skewed))

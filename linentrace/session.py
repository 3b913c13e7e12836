"""Recommended Spark session configuration for the jobs."""

from pyspark.sql import SparkSession

# These settings affect performance and skew handling, not results.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows for a hot key compress so well that the default threshold would detect the skew too late.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "linentrace") -> SparkSession.Builder:
    """Return a session builder with ``SPARK_CONF`` applied. The deployment sets the master and resource sizing."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)

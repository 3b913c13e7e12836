"""Long-term archive of the tag log, partitioned by flow and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linentrace.sources import files
from linentrace.sources.tables import TAG_LOG

_ARCHIVE_TABLE = TAG_LOG.plus("log_day string")
_PARTITION_COLUMNS = ("flow", "log_day")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived rows, including ``log_day``. Filters on ``flow`` or ``log_day`` enable partition pruning."""
    if not files.exists(spark, path):
        return _ARCHIVE_TABLE.empty(spark)
    # The flow column is never null, but an empty partition value is read back as null.
    return _ARCHIVE_TABLE.read(spark, path).fillna({"flow": ""})


def append_log(log: DataFrame, path: str) -> None:
    """Append the rows of ``log`` that are not yet archived, making repeated deliveries idempotent.

    Rows are keyed by ``seq``. Only the incoming ``seq`` range is looked up, so Parquet statistics limit
    the scan to a few row groups regardless of how much history the archive holds.
    """
    min_seq, max_seq = log.agg(F.min("seq"), F.max("seq")).first()
    archived = read_archive(log.sparkSession, path).filter(
        F.col("seq").between(min_seq, max_seq)
    )
    log_day = F.coalesce(
        F.col("received_at").cast("date").cast("string"), F.lit("unknown")
    )
    new_rows = log.join(archived, "seq", "left_anti").withColumn("log_day", log_day)
    # Rebalance so that small partitions produce a single file and large ones are split across tasks.
    new_rows.hint("rebalance", *_PARTITION_COLUMNS).write.mode("append").partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(path)


def build_archive_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archive partition with its row count, submission count and ``seq`` range."""
    return (
        read_archive(spark, path)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("log_id").alias("n_submissions"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )

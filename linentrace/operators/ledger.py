"""Find pending log rows and record applied rows in the ledger.

Ledger lookups are per submission: once any tag of a ``log_id`` is recorded for a stage, the whole
submission counts as processed. The ledger grows without bound, so it is never given a broadcast hint.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linentrace.functions.flows import log_type, get_flow_log_type
from linentrace.functions.text import all_non_empty
from linentrace.functions.times import timestamp_lit
from linentrace.operators.keyed import anti_join, semi_join
from linentrace.operators.skips import MISSING_FIELDS
from linentrace.sources.files import materialize

# Fields that must be non-empty for a log row to be applied.
REQUIRED_FIELDS = ("log_id", "rfid_id", "listing_id", "warehouse_name")

LEDGER_KEY = ("log_type", "log_id", "rfid_id")


def filter_unprocessed(df: DataFrame) -> DataFrame:
    """Return the rows where ``processed`` is false. Rows with a null flag are excluded."""
    return df.filter(~F.col("processed"))


def filter_non_null(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``. Unlike ``is_valid``, this allows empty strings."""
    for name in required_cols:
        df = df.filter(F.col(name).isNotNull())
    return df


def is_valid() -> Column:
    """Return whether all ``REQUIRED_FIELDS`` of a log row are non-empty."""
    return all_non_empty(*REQUIRED_FIELDS)


def split_valid_logs(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into valid and invalid rows, adding a skip ``reason`` to the invalid ones."""
    return log.filter(is_valid()), log.filter(~is_valid()).withColumn(
        "reason", F.lit(MISSING_FIELDS)
    )


def with_log_type(log: DataFrame) -> DataFrame:
    """Add ``log_type``, the stage under which each row is recorded in the ledger."""
    return log.withColumn("log_type", log_type())


def exclude_ledgered(
    log: DataFrame, ledger: DataFrame, keys: Sequence[str] = ("log_id",)
) -> DataFrame:
    """Add ``log_type`` and return the log rows whose ``keys`` are not in the ledger for that stage."""
    return anti_join(with_log_type(log), ledger, ["log_type", *keys])


def exclude_ledgered_tags(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the log rows whose tag is not in the ledger for their stage, under any submission."""
    return exclude_ledgered(log, ledger, ["rfid_id"])


def exclude_ledgered_null_aware(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Like ``exclude_ledgered``, but add ``passes_strict``: whether SQL ``NOT IN`` would also keep the row.

    With ``NOT IN``, a null ID on either side excludes the row, unless the ledger is empty for that stage.
    Spark would broadcast the whole ledger to evaluate this; one flag per stage gives the same result.
    """
    stage_flags = ledger.groupBy("log_type").agg(
        F.bool_or(F.col("log_id").isNull()).alias("has_null_id")
    )
    passes_strict = F.col("has_null_id").isNull() | (
        F.col("log_id").isNotNull() & ~F.col("has_null_id")
    )
    flagged = exclude_ledgered(log, ledger).join(
        materialize(stage_flags, "stages"), "log_type", "left"
    )
    return flagged.withColumn("passes_strict", passes_strict).drop("has_null_id")


def get_pending_logs(
    log: DataFrame, ledger: DataFrame, flows: Sequence[str] | None = None
) -> DataFrame:
    """Return the unprocessed rows of ``flows`` (default: all) that are not in the ledger, including invalid rows."""
    if flows is not None:
        log = log.filter(F.col("flow").isin(*flows))
        ledger = ledger.filter(
            F.col("log_type").isin(*sorted({get_flow_log_type(flow) for flow in flows}))
        )
    return exclude_ledgered(filter_unprocessed(log), ledger)


def find_replayable_rows(
    skip_log: DataFrame, log: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the rows of previously skipped submissions that are now valid and not yet in the ledger.

    Rows are matched by tag as well as submission; otherwise a ledger entry for another tag in the same
    submission would exclude the corrected row.
    """
    corrected = semi_join(
        with_log_type(log.filter(is_valid())), skip_log, ["log_type", "log_id"]
    )
    return anti_join(corrected, ledger, LEDGER_KEY)


def to_ledger_rows(applied: DataFrame, now: datetime) -> DataFrame:
    """Convert each applied log row to a ledger row, preserving its ``seq``."""
    return applied.select(
        "seq",
        "log_id",
        "rfid_id",
        log_type().alias("log_type"),
        timestamp_lit(now).alias("processed_at"),
    )


def deduplicate_ledger(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger by stage, submission and tag, without changing the result of any lookup.

    Each row keeps the earliest ``processed_at``, the row count ``n_rows`` and ``last_processed_at``. The last
    two are null in rows that were never deduplicated, so the result can be deduplicated again with newer rows.
    """
    return ledger.groupBy(*LEDGER_KEY).agg(
        F.sum(F.coalesce("n_rows", F.lit(1))).alias("n_rows"),
        F.min("processed_at").alias("processed_at"),
        F.max(F.coalesce("last_processed_at", "processed_at")).alias(
            "last_processed_at"
        ),
        F.min("seq").alias("seq"),
        F.when(F.count("stream") == F.count("*"), F.min("stream")).alias("stream"),
    )

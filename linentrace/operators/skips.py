"""Reject invalid rows with a reason, and maintain the skip log that records them."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linentrace.functions.flows import log_type
from linentrace.functions.text import all_non_empty
from linentrace.functions.times import timestamp_lit
from linentrace.operators.keyed import get_first_per_key

MISSING_FIELDS = "missing field(s)"
UNSPECIFIED = "unspecified"
ALERT_THRESHOLD = 10
RETENTION = timedelta(days=30)

_SKIP_KEY = ("log_id", "rfid_id", "log_type")

# Maps each rejection reason to its failure condition, in order of precedence.
ValidationRules = Mapping[str, Column]


def first_failure_reason(rules: ValidationRules) -> Column:
    """Return the reason for the first rule that a row fails, or null if it fails none."""
    return F.coalesce(
        *[F.when(condition, reason) for reason, condition in rules.items()]
    )


def split_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into accepted (null ``reason``) and rejected rows."""
    return df.filter(F.col("reason").isNull()), df.filter(F.col("reason").isNotNull())


def classify_skips(df: DataFrame, rules: ValidationRules, skipped_by: str) -> DataFrame:
    """Return the rows that fail any of ``rules``, with all failure reasons and the step that rejected them."""
    reasons = F.concat_ws(
        "; ", *[F.when(condition, reason) for reason, condition in rules.items()]
    )
    classified = df.select(
        F.lit(skipped_by).alias("skipped_by"), "seq", "log_id", reasons.alias("reason")
    )
    return classified.filter(F.col("reason") != "")


def to_skip_log(rejected: DataFrame, now: datetime) -> DataFrame:
    """Convert rejected rows to the skip log schema, preserving ``seq`` and setting ``logged_at`` to ``now``."""
    return rejected.select(
        "seq",
        "log_id",
        "rfid_id",
        log_type().alias("log_type"),
        (F.col("reason") if "reason" in rejected.columns else F.lit(UNSPECIFIED)).alias(
            "reason"
        ),
        "received_at",
        timestamp_lit(now).alias("logged_at"),
    )


def find_new_skips(
    rejected: DataFrame, skip_log: DataFrame, now: datetime
) -> DataFrame:
    """Return the earliest skip row for each submission, tag and stage that is not yet in ``skip_log``.

    Rejected rows stay pending, so without this check every run would log them again. The join is
    null-safe, since a missing ID is often the reason for the rejection.
    """
    join_key = F.struct(*_SKIP_KEY)
    skips = get_first_per_key(
        to_skip_log(rejected, now), _SKIP_KEY, ["seq"]
    ).withColumn("_key", join_key)
    new_skips = skips.join(
        skip_log.select(join_key.alias("_key")).distinct(), "_key", "left_anti"
    )
    return new_skips.select("seq", *_SKIP_KEY, "reason", "received_at", "logged_at")


def expire_skips(
    skip_log: DataFrame, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Keep only the skip rows logged at most ``retention`` before ``now``."""
    return skip_log.filter(F.col("logged_at") >= timestamp_lit(now - retention))


def skip_alerts(
    skip_log: DataFrame, threshold: int = ALERT_THRESHOLD, window: str = "1 hour"
) -> DataFrame:
    """Return the tumbling windows in which a stage skipped more than ``threshold`` rows, with the most common reason."""
    group_cols = ["log_type", "window_start"]
    skips = skip_log.select(
        "log_type",
        F.window("logged_at", window).start.alias("window_start"),
        "log_id",
        F.coalesce("reason", F.lit(UNSPECIFIED)).alias("reason"),
    )
    reason_counts = skips.groupBy(*group_cols, "reason").agg(F.count("*").alias("n"))
    window_totals = reason_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_skips"),
        F.min_by("reason", F.struct(-F.col("n"), "reason")).alias("top_reason"),
    )
    submission_counts = skips.groupBy(*group_cols).agg(
        F.count_distinct("log_id").alias("n_submissions")
    )
    return (
        window_totals.filter(F.col("n_skips") > threshold)
        .join(submission_counts, group_cols)
        .select(*group_cols, "n_skips", "n_submissions", "top_reason")
    )


def compute_sliding_skip_alerts(
    skip_log: DataFrame,
    threshold: int = ALERT_THRESHOLD,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> DataFrame:
    """Return the sliding windows in which a stage skipped more than ``threshold`` rows. Supports streaming input."""
    return (
        skip_log.groupBy(
            "log_type", F.window("logged_at", window, slide).start.alias("window_start")
        )
        .agg(
            F.count("*").alias("n_skips"),
            F.count_if(~all_non_empty("rfid_id")).alias("n_without_tag"),
            F.max("logged_at").alias("last_logged_at"),
        )
        .filter(F.col("n_skips") > threshold)
    )

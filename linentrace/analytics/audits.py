"""Consistency and completeness checks across the staging, log, ledger and item tables."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.domain import END_OF_PICK, FLOWS, HANDHELD, SKU_IDS
from linentrace.functions.text import (
    ascii_upper,
    empty_to_null,
    has_tags,
    all_non_empty,
    split_tag_list,
)
from linentrace.functions.times import seconds_between, to_site_timestamp_ntz
from linentrace.operators.items import get_latest_updates
from linentrace.operators.keyed import (
    get_first_per_key,
    flag_matched,
    semi_join,
    aggregate_by_key,
)
from linentrace.operators.ledger import (
    LEDGER_KEY,
    REQUIRED_FIELDS,
    filter_unprocessed,
    is_valid,
    with_log_type,
)
from linentrace.operators.skips import classify_skips
from linentrace.operators.submissions import (
    EMPTY_TAG_LIST,
    UNKNOWN_CLEANING_JOB,
    filter_open_picks,
)
from linentrace.operators.timeline import Timeline
from linentrace.sources.files import materialize


def explain_rejections(
    handheld: DataFrame, picks: DataFrame, tours: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the pending submissions and unprocessed log rows that fail validation, with all rejection reasons."""
    open_picks = filter_open_picks(picks).select(
        "seq",
        "log_id",
        "cleaning_id",
        "selected_sku",
        has_tags("scanned_rfid_list_str").alias("has_tags"),
    )
    is_end_of_pick = F.col("selected_sku").eqNullSafe(END_OF_PICK)
    pick_rules = {
        EMPTY_TAG_LIST: is_end_of_pick & ~F.col("has_tags"),
        UNKNOWN_CLEANING_JOB: is_end_of_pick & ~F.col("has_tour"),
        "invalid sku": ~F.coalesce(
            F.col("selected_sku").isin(END_OF_PICK, *SKU_IDS.values()), F.lit(False)
        ),
    }
    log_rules = {f"missing {name}": ~all_non_empty(name) for name in REQUIRED_FIELDS}
    flagged_picks = flag_matched(open_picks, tours, ["cleaning_id"], "has_tour")
    return (
        classify_skips(
            filter_unprocessed(handheld),
            {EMPTY_TAG_LIST: ~has_tags("rfid_list")},
            "handheld_sync",
        )
        .unionByName(classify_skips(flagged_picks, pick_rules, "picking_sync"))
        .unionByName(
            classify_skips(filter_unprocessed(log), log_rules, "inventory_update")
        )
    )


def find_ledger_mismatches(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the submissions in the ledger whose tags differ from those of their valid log rows.

    A tag missing from the ledger will never be applied, because its submission already counts as processed.
    """
    log_keys = with_log_type(log.filter(is_valid())).select(
        *LEDGER_KEY, F.lit(False).alias("in_ledger")
    )
    ledger_keys = ledger.filter(all_non_empty("log_id")).select(
        *LEDGER_KEY, F.lit(True).alias("in_ledger")
    )
    tags = (
        log_keys.unionByName(ledger_keys)
        .groupBy(*LEDGER_KEY)
        .agg(
            F.bool_or(~F.col("in_ledger")).alias("in_log"),
            F.bool_or("in_ledger").alias("in_ledger"),
        )
    )
    in_log = F.col("in_log")
    in_ledger = F.col("in_ledger") & all_non_empty("rfid_id")
    submissions = tags.groupBy("log_type", "log_id").agg(
        F.count_if(in_log).alias("logged_tags"),
        F.count_if(in_ledger).alias("ledgered_tags"),
        F.count_if(in_log & ~in_ledger).alias("lost_tags"),
        F.count_if(in_ledger & ~in_log).alias("orphan_tags"),
        F.bool_or("in_ledger").alias("is_ledgered"),
    )
    has_mismatch = F.col("lost_tags") + F.col("orphan_tags") > 0
    return submissions.filter(F.col("is_ledgered") & has_mismatch).drop("is_ledgered")


def reconcile_staging(staging: DataFrame, log: DataFrame) -> DataFrame:
    """Compare the staged tag list of each processed handheld ``log_id`` with its log rows, counting duplicates."""
    processed = staging.filter(F.col("processed") & all_non_empty("log_id")).select(
        "log_id", "seq", "rfid_list"
    )
    staged_tags = get_first_per_key(processed, ["log_id"], ["seq"]).select(
        "log_id",
        F.explode_outer(split_tag_list("rfid_list")).alias("rfid_id"),
        F.lit(True).alias("staged"),
    )
    logged_tags = log.filter(
        (F.col("flow") == HANDHELD) & all_non_empty("log_id")
    ).select("log_id", "rfid_id", F.lit(False).alias("staged"))
    tag_counts = (
        staged_tags.unionByName(logged_tags)
        .groupBy("log_id", "rfid_id")
        .agg(
            F.count_if(F.col("staged") & F.col("rfid_id").isNotNull()).alias(
                "n_staged"
            ),
            F.count_if(~F.col("staged")).alias("n_logged"),
            F.bool_or("staged").alias("staged"),
        )
    )
    n_matched = F.least("n_staged", "n_logged")
    submissions = tag_counts.groupBy("log_id").agg(
        F.sum("n_staged").alias("staged_tags"),
        F.sum("n_logged").alias("logged_rows"),
        F.sum(F.col("n_staged") - n_matched).alias("missing_rows"),
        F.sum(F.col("n_logged") - n_matched).alias("extra_rows"),
        F.bool_or("staged").alias("staged"),
    )
    has_missing = F.col("missing_rows") > 0
    has_extra = F.col("extra_rows") > 0
    verdict = (
        F.when(has_missing & has_extra, "both")
        .when(has_missing, "missing")
        .when(has_extra, "extra")
        .otherwise("ok")
    )
    return submissions.filter("staged").drop("staged").withColumn("verdict", verdict)


def find_duplicate_submissions(
    staging: DataFrame, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return the handheld submissions with the same tag set as one submitted at most ``within`` earlier."""
    tags = F.col("tags")
    submissions = staging.filter(
        F.col("submitted_at").isNotNull() & has_tags("rfid_list")
    ).withColumn("tags", F.sort_array(F.array_distinct(split_tag_list("rfid_list"))))
    # Key on a hash of the tag list, so that thousands of tags are split once and never shuffled.
    digests = submissions.select(
        F.unhex(F.sha2(F.array_join(tags, ","), 256)).alias("digest"),
        F.size(tags).cast("bigint").alias("n_tags"),
        "seq",
        "submitted_at",
        "log_id",
        "listing_id",
    )
    timeline = Timeline.of(
        materialize(digests, "digests"), ["digest"], ["submitted_at", "seq"]
    )
    with_previous = timeline.previous(
        "before", F.struct("seq", "submitted_at", "log_id", "listing_id")
    ).to_frame()
    return with_previous.filter(
        F.col("submitted_at") <= F.col("before.submitted_at") + F.lit(within)
    ).select(
        "seq",
        F.col("before.seq").alias("previous_seq"),
        "n_tags",
        (
            all_non_empty("log_id") & F.col("log_id").eqNullSafe(F.col("before.log_id"))
        ).alias("same_log_id"),
        F.col("listing_id")
        .eqNullSafe(F.col("before.listing_id"))
        .alias("same_listing"),
    )


def find_drifted_items(
    items: DataFrame, log: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the items whose status or location differs from their latest applied log row."""
    valid_log = with_log_type(log.filter(F.col("flow").isin(*FLOWS) & is_valid()))
    expected = get_latest_updates(
        semi_join(valid_log, ledger, LEDGER_KEY), "status", "listing_id"
    ).select(
        "rfid_id",
        F.col("status").alias("expected_status"),
        F.col("listing_id").alias("expected_listing_id"),
        "seq",
    )
    is_consistent = F.equal_null("status", "expected_status") & F.equal_null(
        "listing_id", "expected_listing_id"
    )
    return (
        items.join(expected, "rfid_id")
        .filter(~is_consistent)
        .select(
            "rfid_id",
            "status",
            "expected_status",
            "listing_id",
            "expected_listing_id",
            "seq",
        )
    )


def find_unregistered_tags(log: DataFrame, items: DataFrame) -> DataFrame:
    """Return logged tags missing from the item table, with the likely ``kind`` of error. Merges ignore these tags."""
    tag_stats = (
        log.filter(all_non_empty("rfid_id"))
        .groupBy("rfid_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(empty_to_null("listing_id")).alias("n_listings"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    registered = items.select(F.col("rfid_id").alias("registered_id"))
    kind = (
        F.when(F.col("registered_id").isNotNull(), "wrong_case")
        .when(F.col("rfid_id").rlike(r"\A[0-9A-F]{24}\z"), "well_formed")
        .otherwise("malformed")
    )
    return (
        tag_stats.join(
            registered, F.col("rfid_id") == F.col("registered_id"), "left_anti"
        )
        .join(registered, ascii_upper("rfid_id") == F.col("registered_id"), "left")
        .select("rfid_id", kind.alias("kind"), *tag_stats.columns[1:])
    )


def ledger_lag_percentiles(
    log: DataFrame, ledger: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute per-flow percentiles of the lag in seconds from a log row's receipt to its first ledger entry.

    Percentiles are approximated with a mergeable quantile sketch, with a rank error of at most 0.01% of the rows.
    """
    timestamped_entries = ledger.filter(F.col("processed_at").isNotNull())
    first_entries = aggregate_by_key(
        timestamped_entries, LEDGER_KEY, F.min("processed_at").alias("processed_at")
    )
    applied_log = with_log_type(log.filter(F.col("received_at").isNotNull())).join(
        first_entries, list(LEDGER_KEY)
    )
    lag = seconds_between(
        F.col("received_at"), to_site_timestamp_ntz("processed_at")
    ).cast("double")
    flow_stats = applied_log.groupBy("flow").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx(
            lag, [percentile / 100 for percentile in percentiles], 10_000
        ).alias("lags"),
    )
    exploded_lags = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "lags")
    ).alias("pct", "lag_seconds")
    return flow_stats.select("flow", "n_rows", exploded_lags).select(
        "flow", "pct", "n_rows", "lag_seconds"
    )

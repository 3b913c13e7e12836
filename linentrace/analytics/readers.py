"""Gate reader analytics: sync backlog, cart passes, cross-reads and tag counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.functions.text import empty_to_null, flag_equals, all_non_empty
from linentrace.functions.times import time_bucket
from linentrace.operators.gate import flag_known_ids, get_logged_read_ids
from linentrace.operators.keyed import aggregate_by_key
from linentrace.operators.relay import (
    aggregate_reads_to_spans,
    read_span_aggregates,
    span_merge_aggregates,
    with_session_start,
)

# A sketch with 2^14 nominal entries is exact up to that many tags, and accurate to about 1% beyond that.
_SKETCH_LG_NOM_ENTRIES = 14


def sync_status(staging: DataFrame, log: DataFrame, readers: DataFrame) -> DataFrame:
    """Count staged reads per reader, listed or not, and split pending read ids into already logged and new."""
    is_pending = flag_equals("processed", False)
    counts_by_read_id = (
        staging.filter(all_non_empty("hardware_key"))
        .groupBy(
            "hardware_key",
            F.when(is_pending, empty_to_null("read_id")).alias("read_id"),
        )
        .agg(
            F.count("*").alias("n_reads"),
            F.count_if(is_pending).alias("n_pending"),
            F.max("read_timestamp").alias("last_read"),
        )
    )
    has_id = F.col("read_id").isNotNull()
    reader_totals = (
        flag_known_ids(counts_by_read_id, get_logged_read_ids(log))
        .groupBy("hardware_key")
        .agg(
            F.sum("n_reads").alias("n_reads"),
            F.sum("n_pending").alias("n_pending"),
            F.sum(F.when(~has_id, F.col("n_pending"))).alias("n_without_id"),
            F.count_if(F.col("logged")).alias("ids_logged"),
            F.count_if(has_id & ~F.col("logged")).alias("ids_new"),
            F.max("last_read").alias("last_read"),
        )
    )
    listed_readers = readers.filter(all_non_empty("hardware_key")).select(
        "hardware_key", F.lit(True).alias("listed")
    )
    return (
        listed_readers.join(reader_totals, "hardware_key", "full")
        .fillna(False)
        .fillna(0)
    )


def sessionize_cart_passes(
    reads: DataFrame, items: DataFrame, gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Sessionize each reader's reads into cart passes, and count the reads and tags of each pass.

    A new pass starts after a period of inactivity longer than ``gap``.
    """
    bucket = time_bucket("read_timestamp", gap).alias("cell")
    active_buckets = reads.groupBy("hardware_key", bucket).agg(*read_span_aggregates())
    pass_starts = with_session_start(active_buckets, ["hardware_key"], gap).select(
        "hardware_key", "cell", F.col("session_start").alias("pass_start")
    )
    pass_tags = (
        aggregate_reads_to_spans(reads, bucket)
        .join(pass_starts, ["hardware_key", "cell"])
        .groupBy("hardware_key", "pass_start", "epc")
        .agg(*span_merge_aggregates())
    )
    return (
        pass_tags.join(
            items.select("rfid_id"), F.col("epc") == F.col("rfid_id"), "left"
        )
        .groupBy("hardware_key", "pass_start")
        .agg(
            F.max("last_seen").alias("pass_end"),
            F.sum("n_reads").alias("n_reads"),
            F.count("*").alias("n_tags"),
            F.count("rfid_id").alias("n_registered"),
        )
    )


def count_cross_reads(
    reads: DataFrame, tolerance: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """For each ordered reader pair, count the first's reads of tags the second also read within ``tolerance``.

    To avoid a read-to-read self-join, time is bucketed by ``tolerance``. Each read joins to one row per
    reader that read the same tag in the same or an adjacent bucket.
    """
    bucket = time_bucket("read_timestamp", tolerance)
    read_ts = F.col("read_timestamp")
    tolerance_lit = F.lit(tolerance)
    shift = F.col("shift")
    shifted_spans = (
        aggregate_reads_to_spans(reads, bucket.alias("cell"))
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .withColumns(
            {"cell": F.col("cell") + shift, "other_key": F.col("hardware_key")}
        )
    )
    nearby_reads = aggregate_by_key(
        shifted_spans,
        ["epc", "cell", "other_key"],
        F.bool_or(shift == 0).alias("in_cell"),
        F.max(F.when(shift == 1, F.col("last_seen"))).alias("last_before"),
        F.min(F.when(shift == -1, F.col("first_seen"))).alias("first_after"),
    )
    read_counts = reads.groupBy("hardware_key", "epc", "read_timestamp").agg(
        F.count("*").alias("n_reads")
    )
    within_tolerance = (
        F.col("in_cell")
        | (F.col("last_before") + tolerance_lit >= read_ts)
        | (F.col("first_after") - tolerance_lit <= read_ts)
    )
    return (
        read_counts.withColumn("cell", bucket)
        .join(nearby_reads, ["epc", "cell"])
        .filter((F.col("other_key") != F.col("hardware_key")) & within_tolerance)
        .groupBy("hardware_key", "other_key")
        .agg(F.sum("n_reads").alias("n_reads"), F.count_distinct("epc").alias("n_tags"))
    )


def daily_tag_sketches(reads: DataFrame) -> DataFrame:
    """Return the read count and a mergeable sketch of distinct tags per reader and day.

    Theta sketches are used because their estimate depends on the set of tags alone, not on read order.
    """
    return reads.groupBy(
        "hardware_key", F.col("read_timestamp").cast("date").alias("day")
    ).agg(
        F.count("*").alias("n_reads"),
        F.theta_sketch_agg("epc", _SKETCH_LG_NOM_ENTRIES).alias("tags"),
    )


def estimate_distinct_tags(sketches: DataFrame) -> DataFrame:
    """Roll up ``daily_tag_sketches`` into read counts and distinct tag estimates per reader: daily, monthly and overall."""
    day = F.col("day").cast("string")
    periods = F.explode(F.array(day, F.substring_index(day, "-", 2), F.lit("all")))
    return (
        sketches.withColumn("time_span", periods)
        .groupBy("hardware_key", "time_span")
        .agg(
            F.sum("n_reads").alias("n_reads"),
            F.theta_sketch_estimate(
                F.theta_union_agg("tags", _SKETCH_LG_NOM_ENTRIES)
            ).alias("tags_estimate"),
        )
    )


def find_heavy_hitter_tags(staging: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the tags that account for at least ``min_share`` of all reads, such as linen left beside an antenna.

    A frequent-items pass yields at most ``2 / min_share`` candidates, with no false negatives. Only the
    candidates are then counted individually, so the counts are exact without shuffling the other tags.
    """
    reads = staging.filter(all_non_empty("epc")).select("epc")
    # Build one summary per core rather than per file to keep the merge task short.
    coalesced_reads = reads.coalesce(reads.sparkSession.sparkContext.defaultParallelism)
    candidates = coalesced_reads.stat.freqItems(["epc"], min_share / 2).first()[0]
    counts = reads.groupBy(
        F.when(F.col("epc").isin(candidates), F.col("epc")).alias("epc")
    ).agg(F.count("*").alias("reads_estimate"))
    # Safe to collect into one array: there is one row per candidate, plus one for all other tags combined.
    counts_with_total = counts.agg(
        F.collect_list(F.struct("*")).alias("tags"),
        F.sum("reads_estimate").alias("total_reads"),
    )
    return counts_with_total.select(F.inline("tags"), "total_reads").filter(
        F.col("epc").isNotNull()
        & (F.col("reads_estimate") / F.col("total_reads") >= min_share)
    )

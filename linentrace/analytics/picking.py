"""Reports for the picking form: cleaning job progress, pick lists and picking errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linentrace.domain import END_OF_PICK, SKU_IDS
from linentrace.functions.text import all_non_empty, split_tag_list
from linentrace.operators.keyed import get_last_per_key, aggregate_by_key
from linentrace.operators.submissions import get_job_rooms


def _distinct_tags() -> Column:
    return F.array_distinct(split_tag_list("scanned_rfid_list_str"))


def _picked_quantities(steps: DataFrame) -> DataFrame:
    tags = steps.select(
        "cleaning_id",
        F.col("selected_sku").alias("sku_id"),
        F.explode(_distinct_tags()).alias("tag"),
    )
    return tags.groupBy("cleaning_id", "sku_id").agg(
        F.count_distinct("tag").alias("picked_qty")
    )


def job_progress(tours: DataFrame, staging: DataFrame) -> DataFrame:
    """Return one row per cleaning job with its room, scan counts and picking status."""
    is_end_of_pick = F.col("selected_sku").eqNullSafe(END_OF_PICK)
    progress = (
        F.when(~F.bool_or(is_end_of_pick), "open")
        .when(
            F.bool_or(is_end_of_pick & ~F.col("is_formatted").eqNullSafe(True)),
            "waiting",
        )
        .otherwise("synced")
    )
    pick_stats = (
        staging.filter(all_non_empty("cleaning_id"))
        .select("*", F.posexplode_outer(_distinct_tags()).alias("position", "rfid_id"))
        .groupBy("cleaning_id")
        .agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_rows"),
            F.count_distinct("rfid_id").alias("n_tags"),
            progress.alias("progress"),
        )
    )
    rooms = get_job_rooms(tours.filter(all_non_empty("cleaning_id"))).withColumnRenamed(
        "warehouse_name", "room_name"
    )
    defaults = {"has_tour": False, "n_rows": 0, "n_tags": 0, "progress": "no_picks"}
    return rooms.join(pick_stats, "cleaning_id", "full").fillna(defaults)


def check_step_skus(staging: DataFrame, items: DataFrame) -> DataFrame:
    """Count the tags in each picking step that match the selected SKU, have a different SKU or have no known SKU."""
    step_key = ["seq", "cleaning_id", "selected_sku"]
    scanned_tags = staging.filter(
        all_non_empty("selected_sku") & (F.col("selected_sku") != END_OF_PICK)
    ).select(*step_key, F.explode_outer(_distinct_tags()).alias("rfid_id"))
    return (
        scanned_tags.join(items.select("rfid_id", "sku_id"), "rfid_id", "left")
        .groupBy(*step_key)
        .agg(
            F.count("rfid_id").alias("n_tags"),
            F.count_if(F.col("sku_id") == F.col("selected_sku")).alias("n_right"),
            F.count_if(F.col("sku_id") != F.col("selected_sku")).alias("n_wrong"),
            (F.count("rfid_id") - F.count("sku_id")).alias("n_unknown"),
        )
    )


def build_log_headers(staging: DataFrame) -> DataFrame:
    """Return one header row per closed pick list with its job, submission time, tag count and sync status."""
    return staging.filter(F.col("selected_sku") == END_OF_PICK).select(
        "seq",
        "log_id",
        "cleaning_id",
        "submitted_at",
        F.size(_distinct_tags()).cast("bigint").alias("n_tags"),
        F.col("is_formatted").eqNullSafe(True).alias("synced"),
    )


def build_picking_lists(jobs: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the usual, picked and remaining quantity of each SKU for each unfinished job from ``job_progress``.

    ``usual_qty`` is the mean quantity over the room's finished jobs, rounded to the nearest integer. Rooms
    with no finished jobs fall back to the mean across all rooms; ``basis`` indicates which was used.
    """
    picked = _picked_quantities(
        staging.filter(F.col("selected_sku").isin(*SKU_IDS.values()))
    )
    line_items = (
        jobs.filter("has_tour")
        .select("cleaning_id", "listing_id", "room_name", "progress")
        .withColumn("sku_id", F.explode(F.lit(list(SKU_IDS.values()))))
        .join(picked, ["cleaning_id", "sku_id"], "left")
        .fillna({"picked_qty": 0})
    )
    is_finished = F.col("progress").isin("waiting", "synced")
    finished = line_items.filter(is_finished)
    room_means = aggregate_by_key(
        finished.filter(all_non_empty("listing_id")),
        ["listing_id", "sku_id"],
        F.avg("picked_qty").alias("of_room"),
    )
    global_means = aggregate_by_key(
        finished, ["sku_id"], F.avg("picked_qty").alias("of_all")
    )
    usual_qty = F.floor(F.coalesce("of_room", "of_all", F.lit(0)) + 0.5)
    return (
        line_items.filter(~is_finished)
        .join(room_means, ["listing_id", "sku_id"], "left")
        # Safe to broadcast: one row per SKU.
        .join(F.broadcast(global_means), "sku_id", "left")
        .select(
            "cleaning_id",
            "sku_id",
            "listing_id",
            "room_name",
            "progress",
            F.when(F.col("of_room").isNotNull(), "room")
            .otherwise("all rooms")
            .alias("basis"),
            usual_qty.alias("usual_qty"),
            "picked_qty",
            F.greatest(usual_qty - F.col("picked_qty"), F.lit(0)).alias(
                "remaining_qty"
            ),
        )
    )


def get_current_kits(kits: DataFrame) -> DataFrame:
    """Return the latest non-negative quantity per room and SKU as ``kit_qty``. A quantity of 0 removes the SKU."""
    valid_rows = kits.filter(
        all_non_empty("listing_id", "sku_id") & (F.col("quantity") >= 0)
    )
    latest = get_last_per_key(valid_rows, ["listing_id", "sku_id"], ["row_no"]).filter(
        F.col("quantity") > 0
    )
    return latest.select("listing_id", "sku_id", F.col("quantity").alias("kit_qty"))


def find_kit_deviations(
    tours: DataFrame, staging: DataFrame, kits: DataFrame
) -> DataFrame:
    """Return the SKUs for which a closed pick list's distinct tag count differs from its room's kit quantity.

    ``surplus`` is negative for a shortfall. Jobs in rooms without a kit are excluded.
    """
    is_end_of_pick = F.col("selected_sku") == END_OF_PICK
    closed_jobs = get_job_rooms(tours.filter(all_non_empty("cleaning_id"))).join(
        staging.filter(is_end_of_pick), "cleaning_id", "left_semi"
    )
    expected = closed_jobs.join(get_current_kits(kits), "listing_id").select(
        "cleaning_id", "sku_id", "listing_id", "kit_qty"
    )
    picked = _picked_quantities(
        staging.filter(all_non_empty("selected_sku") & ~is_end_of_pick)
    )
    actual = picked.join(
        expected.select("cleaning_id", "listing_id").distinct(), "cleaning_id"
    )
    line_items = expected.join(
        actual, ["cleaning_id", "sku_id", "listing_id"], "full"
    ).fillna(0)
    return line_items.withColumn(
        "surplus", F.col("picked_qty") - F.col("kit_qty")
    ).filter(F.col("surplus") != 0)

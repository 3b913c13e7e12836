"""Register tags that are in circulation but missing from the item table, so that updates can match them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.domain import FLOWS
from linentrace.functions.text import all_non_empty, split_tag_list
from linentrace.functions.times import format_read_time
from linentrace.operators.items import get_latest_updates
from linentrace.operators.keyed import (
    anti_join,
    get_first_per_key,
    semi_join,
    aggregate_by_key,
)

_FULL_TAG_PATTERN = r"\A[0-9A-F]{24}\z"
_SKU_ID_PATTERN = r"\A[0-9]{6}\z"
# Length of the tag prefix that identifies the issuer.
_ISSUER_LENGTH = 8


def build_new_items(log: DataFrame, items: DataFrame, picks: DataFrame) -> DataFrame:
    """Build an item for each well-formed tag that has a location in ``log`` but is missing from ``items``.

    Each item takes its latest logged state. Tags whose issuer has no registered tags belong to another
    business and are excluded.
    """
    has_location = all_non_empty("listing_id", "warehouse_name") & F.col("flow").isin(
        *FLOWS
    )
    latest_updates = get_latest_updates(
        log.filter(has_location & F.col("rfid_id").rlike(_FULL_TAG_PATTERN))
    )
    issuer = F.substring("rfid_id", 1, _ISSUER_LENGTH).alias("issuer")
    new_tags = semi_join(
        anti_join(latest_updates, items, ["rfid_id"]).select("*", issuer),
        items.select(issuer),
        ["issuer"],
    )
    return new_tags.join(get_most_frequent_skus(picks), "rfid_id", "left").select(
        "rfid_id",
        "status",
        F.col("rfid_id").alias("epc"),
        "hardware_key",
        format_read_time(F.col("received_at")).alias("read_timestamp"),
        "listing_id",
        "wh_name",
        "sku_id",
    )


def get_most_frequent_skus(picks: DataFrame) -> DataFrame:
    """Return each tag's most frequent ``sku_id`` across picking steps, breaking ties by the smallest ID."""
    rfid_id = F.explode(
        F.array_distinct(split_tag_list("scanned_rfid_list_str"))
    ).alias("rfid_id")
    tag_skus = picks.filter(F.col("selected_sku").rlike(_SKU_ID_PATTERN)).select(
        rfid_id, F.col("selected_sku").alias("sku_id")
    )
    counts = aggregate_by_key(
        tag_skus, ["rfid_id", "sku_id"], F.count("*").alias("n_steps")
    )
    return get_first_per_key(counts, ["rfid_id"], [-F.col("n_steps"), "sku_id"]).drop(
        "n_steps"
    )

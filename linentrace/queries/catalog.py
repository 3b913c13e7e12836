"""Registry of queries, keyed by function name."""

from collections.abc import Callable
from inspect import getmembers, getmodule, isfunction

from pyspark.sql import DataFrame, SparkSession

from linentrace.queries import (
    gate,
    handheld,
    inventory,
    ledger,
    picking,
    readers,
    skips,
    stock,
    streams,
    tag_log,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        handheld,
        picking,
        gate,
        inventory,
        stock,
        ledger,
        skips,
        readers,
        tag_log,
        streams,
    )
    for name, query in getmembers(module, isfunction)
    if getmodule(query) is module and not name.startswith("_")
}

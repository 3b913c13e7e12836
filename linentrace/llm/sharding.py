"""Reshard a corpus with minimal data movement.

A shard is a list of Parquet files. A minimum-cost flow over the old shard sizes and new shard capacities determines
how many bytes move between each pair of shards. Whole blocks of documents are then assigned to these transfers, and
only shards that gain or lose a block are rewritten. Existing files are never modified.

The planner works on shards and blocks rather than documents, and the number of blocks is bounded. It keeps no state
per pair of shards unless the caller provides a cost matrix.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from heapq import heapreplace
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linentrace.llm.documents import stash, temp_column_name
from linentrace.llm.transfers import Transfer, min_cost_flow

# Bytes counted per document in addition to its text.
ROW_OVERHEAD = 16

# Blocks are small enough to fill a shard to within this fraction of its capacity, but their number is capped at
# about ``_MAX_BLOCKS`` to bound the size of the plan that is collected and broadcast.
_BLOCK_SIZE_FRACTION = 1 / 128
_MAX_BLOCKS = 1 << 20


class ShardLayout(NamedTuple):
    """File URIs indexed by shard number, in Spark's ``_metadata.file_path`` format, and the schema of the files."""

    files: list[list[str]]
    schema: StructType


def document_size(text: Column) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus ``ROW_OVERHEAD``."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def infer_shard_layout(df: DataFrame) -> ShardLayout:
    """Build a layout with one shard per file of a Parquet table, sorted by path."""
    return ShardLayout([[path] for path in _list_file_uris(df)], df.schema)


def read_shards(spark: SparkSession, layout: ShardLayout) -> DataFrame:
    """Read all documents, adding ``shard`` and ``slot``, the zero-based position within the shard."""
    rows_df = _scan_shards(spark, layout)
    row_counts = dict(rows_df.groupBy("file").count().collect())
    file_offsets = []
    for paths in layout.files:
        file_offsets += zip(
            paths,
            np.cumsum([0] + [row_counts.get(path, 0) for path in paths]).tolist(),
            strict=False,
        )
    joined_df = rows_df.join(
        _create_lookup_df(spark, file_offsets, "file string, first_slot long"), "file"
    )
    doc = (
        F.col("doc")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("first_slot") + F.col("row_index"))
    )
    return joined_df.select(doc.alias("doc")).select("doc.*")


def reshard(
    spark: SparkSession,
    layout: ShardLayout,
    capacities: int | Sequence[int],
    output_dir: str,
    costs: np.ndarray | None = None,
    file_bytes: int = 1 << 28,
) -> tuple[ShardLayout, list[Transfer]]:
    """Redistribute the documents of ``layout`` to fit ``capacities`` and return the new layout and the transfers.

    ``capacities`` is either the byte capacity of each new shard, measured by ``document_size``, or a number of equal
    shards just large enough for the data. A shard may exceed its capacity by less than one block. New shard ``i``
    corresponds to old shard ``i``. ``costs[i, j]`` is the integer cost per byte moved from ``i`` to ``j`` (default 1).
    Changed shards are written to ``output_dir``, which must not exist yet, in files of about ``file_bytes``.

    All rows and columns are preserved, including nulls and duplicates. Identical texts from the same old shard stay
    co-located unless they would fill most of a new shard. If the input is empty, all shards are empty.
    """
    sizes_df = _scan_shards(spark, layout).select(
        "shard", "text_hash", "row_hash", document_size(F.col("doc.text")).alias("size")
    )
    sizes_df = stash(sizes_df, "sizes")
    shard_sizes = np.zeros(len(layout.files), np.int64)
    for shard, size in sizes_df.groupBy("shard").sum("size").collect():
        shard_sizes[shard] = size
    if isinstance(capacities, int):
        capacities = [ceil(shard_sizes.sum() / capacities)] * capacities
    capacities = np.array(capacities, np.int64)
    if costs is not None:
        costs = np.where(
            np.eye(len(shard_sizes), len(capacities), dtype=bool), 0, costs
        )
    flow = min_cost_flow(shard_sizes, capacities, costs)

    min_capacity = min(capacities[capacities > 0], default=1)
    block_bytes = max(
        1,
        shard_sizes.sum() / _MAX_BLOCKS,
        min(min_capacity * _BLOCK_SIZE_FRACTION, file_bytes),
    )
    blocking = _Blocking.of(
        sizes_df,
        np.ceil(shard_sizes / block_bytes),
        block_bytes,
        max(block_bytes, 0.75 * min_capacity),
    )
    blocks = (
        blocking.assign(sizes_df)
        .groupBy(*_BLOCK_KEY)
        .agg(F.sum("size").alias("size"))
        .toArrow()
    )
    blocks = blocks.sort_by(
        [("size", "descending"), *[(name, "ascending") for name in _BLOCK_KEY]]
    )
    sources = blocks["shard"].to_pylist()
    block_sizes = blocks["size"].to_pylist()
    targets, offsets = _assign_blocks(flow, capacities.tolist(), sources, block_sizes)

    bytes_by_route = Counter()
    for source, target, size in zip(
        sources, targets.tolist(), block_sizes, strict=True
    ):
        bytes_by_route[source, target] += size
    transfers = sorted(
        Transfer(source, target, size)
        for (source, target), size in bytes_by_route.items()
        if source != target
    )
    changed_shards = {shard for transfer in transfers for shard in transfer[:2]}
    files = [
        [] if shard in changed_shards else paths
        for shard, paths in enumerate(layout.files[: len(capacities)])
    ]
    files += [[] for _ in capacities[len(files) :]]
    if changed_shards:
        plan = (
            blocks.select(_BLOCK_KEY)
            .append_column("target", [targets])
            .append_column("part", [offsets // file_bytes])
        )
        changed_layout = layout._replace(
            files=[
                paths if shard in changed_shards else []
                for shard, paths in enumerate(layout.files)
            ]
        )
        assigned_df = blocking.assign(_scan_shards(spark, changed_layout)).join(
            F.broadcast(spark.createDataFrame(plan)), _BLOCK_KEY
        )
        for shard, path in _rewrite_shards(assigned_df, output_dir):
            files[shard].append(path)
    return layout._replace(files=files), transfers


_BLOCK_KEY = ["shard", "bucket", "piece"]


class _Blocking(NamedTuple):
    """Partitions old shards into blocks: buckets by text hash, with oversized buckets split into pieces by row hash."""

    buckets: DataFrame
    pieces: DataFrame

    @classmethod
    def of(
        cls,
        sizes_df: DataFrame,
        n_buckets: np.ndarray,
        block_bytes: float,
        max_bucket_bytes: float,
    ) -> "_Blocking":
        spark = sizes_df.sparkSession
        schema = "shard int, bucket long, n_pieces long"
        buckets_df = _create_lookup_df(
            spark, list(enumerate(map(int, n_buckets))), "shard int, n_buckets long"
        )
        bucket_sizes_df = (
            cls(buckets_df, _create_lookup_df(spark, [], schema))
            .assign(sizes_df)
            .groupBy("shard", "bucket")
            .sum("size")
        )
        oversized_buckets = bucket_sizes_df.where(
            F.col("sum(size)") > float(max_bucket_bytes)
        ).collect()
        piece_counts = [
            (shard, bucket, ceil(size / block_bytes))
            for shard, bucket, size in oversized_buckets
        ]
        return cls(buckets_df, _create_lookup_df(spark, piece_counts, schema))

    def assign(self, df: DataFrame) -> DataFrame:
        bucketed_df = df.join(self.buckets, "shard").withColumn(
            "bucket", F.pmod("text_hash", "n_buckets")
        )
        piece = F.coalesce(F.pmod("row_hash", "n_pieces"), F.lit(0))
        return bucketed_df.join(self.pieces, ["shard", "bucket"], "left").withColumn(
            "piece", piece
        )


class _ShardPriorityQueue:
    """Max-heap of shards with lazily updated priorities. A shard's ``value`` must never increase."""

    def __init__(self, shards: Iterable[int], value: Callable[[int], int]) -> None:
        self.value = value
        self.heap = sorted((-value(shard), shard) for shard in shards)

    def best(self) -> int:
        """Return the shard with the highest current value, breaking ties by lowest shard number."""
        while True:
            cached_priority, shard = self.heap[0]
            if cached_priority == -self.value(shard):
                return shard
            heapreplace(self.heap, (-self.value(shard), shard))


def _assign_blocks(
    flow: list[Transfer], capacities: list[int], sources: list[int], sizes: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target shard of each block and its byte offset in that shard. Expects the largest blocks first.

    Each block takes the route from its source shard with the most remaining flow. If that would exceed the target's
    capacity by more than half the block size, the block goes to the shard with the most free capacity instead.
    """
    remaining_flow = defaultdict(Counter)
    free_capacity = capacities.copy()
    for source, target, size in flow:
        remaining_flow[source][target] = size

    def get_route_capacity(source: int, target: int) -> int:
        return min(remaining_flow[source][target], free_capacity[target])

    route_queues = {
        source: _ShardPriorityQueue(amounts, partial(get_route_capacity, source))
        for source, amounts in remaining_flow.items()
    }
    fallback_queue = _ShardPriorityQueue(
        range(len(free_capacity)), free_capacity.__getitem__
    )
    targets, offsets = np.zeros((2, len(sizes)), np.int64)
    for block, (source, size) in enumerate(zip(sources, sizes, strict=True)):
        target = route_queues[source].best()
        if free_capacity[target] < size / 2:
            target = fallback_queue.best()
        targets[block], offsets[block] = (
            target,
            capacities[target] - free_capacity[target],
        )
        remaining_flow[source][target] -= size
        free_capacity[target] -= size
    return targets, offsets


def _rewrite_shards(assigned_df: DataFrame, output_dir: str) -> list[tuple[int, str]]:
    """Write one file per ``target`` shard and ``part``, and return the (shard, path) pairs."""
    prefix = "shard" + temp_column_name(assigned_df.select("doc.*"))
    shard_col = f"{prefix}no"
    part_col = f"{prefix}part"
    output_df = assigned_df.select(
        "doc.*", F.col("target").alias(shard_col), F.col("part").alias(part_col)
    )
    output_df.repartition(shard_col, part_col).sortWithinPartitions(
        shard_col, part_col, "doc_id"
    ).write.parquet(output_dir, partitionBy=[shard_col, part_col], compression="zstd")
    paths = _list_file_uris(
        assigned_df.sparkSession.read.schema(output_df.schema).parquet(output_dir)
    )
    return sorted(
        (int(path.rpartition(f"/{shard_col}=")[2].partition("/")[0]), path)
        for path in paths
    )


def _list_file_uris(df: DataFrame) -> list[str]:
    """Return the sorted input file URIs, normalised to match ``_metadata.file_path`` (no ``//`` for an empty host)."""
    return sorted(path.replace(":///", ":/", 1) for path in df.inputFiles())


def _scan_shards(spark: SparkSession, layout: ShardLayout) -> DataFrame:
    """Read each row as a ``doc`` struct with its ``shard``, ``file``, ``row_index`` and partitioning hashes."""
    file_shards = [
        (path, shard) for shard, paths in enumerate(layout.files) for path in paths
    ]
    if file_shards:
        docs = spark.read.schema(layout.schema).parquet(
            *[unquote(path) for path, _ in file_shards]
        )
        metadata = docs.metadataColumn("_metadata")
    else:
        docs = spark.createDataFrame([], layout.schema)
        metadata = F.lit(None).cast("struct<file_path string, row_index long>")
    rows_df = docs.select(
        F.struct("*").alias("doc"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row_index"),
        F.xxhash64("text").alias("text_hash"),
        F.xxhash64("doc_id", metadata["row_index"]).alias("row_hash"),
    )
    return rows_df.join(
        _create_lookup_df(spark, file_shards, "file string, shard int"), "file"
    )


def _create_lookup_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a lookup table for a broadcast join, with one row per file, shard or oversized bucket."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return F.broadcast(
        spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )
    )

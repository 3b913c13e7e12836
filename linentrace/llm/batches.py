"""Helpers for running NumPy kernels on size-bounded Arrow batches inside Spark tasks.

Row sizes vary by five orders of magnitude, so batches are split by bytes rather than by row count. A task's memory
usage then depends on the target batch size and its largest single row, never on the size of its partition.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20

ColumnBatch = Mapping[str, pa.Array | np.ndarray | list]
Kernel = Callable[[pa.RecordBatch], ColumnBatch]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_column(
    df: DataFrame,
    column: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``kernel`` to ``column`` of ``df`` as an Arrow UDF, in batches of about ``batch_bytes``."""

    def apply_kernel(batch: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                kernel(batch[chunk])
                for chunk in _slice_by_budget(_estimate_row_bytes([batch]), batch_bytes)
            ]
        )
        _release_memory()
        return result

    _limit_arrow_batch_size(df.sparkSession)
    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each reference.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()(column)


def map_rows(
    df: DataFrame, kernel: Kernel, schema: str, batch_bytes: int = MEGABYTE
) -> DataFrame:
    """Apply ``kernel`` to ``df`` in batches of about ``batch_bytes`` and return the combined output."""

    def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[chunk]
                for chunk in _slice_by_budget(
                    _estimate_row_bytes(batch.columns), batch_bytes
                )
            )

    return _map_in_arrow(df, rebatch, kernel, schema)


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Kernel,
    schema: str,
    batch_bytes: int = MEGABYTE,
    partitions: int | None = None,
) -> DataFrame:
    """Like ``map_rows``, but rows with the same integer ``key`` are contiguous and passed to ``kernel`` in one call.

    Each call receives many small groups. The caller must ensure that no group is large. Unless ``partitions``
    is given, Spark chooses the number of partitions based on the size of ``df``.
    """

    def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for incoming in batches:
            batch = pa.concat_batches([*pending, incoming])
            group_offsets = np.array(
                [group.start for group in groups(batch[key])] + [len(batch)]
            )
            group_bytes = np.add.reduceat(
                _estimate_row_bytes(batch.columns), group_offsets[:-1]
            )
            *complete, last = (
                batch[group_offsets[chunk.start] : group_offsets[chunk.stop]]
                for chunk in _slice_by_budget(group_bytes, batch_bytes)
            )
            yield from complete
            pending = [last]
        yield from pending

    partitioned_df = (
        df.repartition(partitions, key) if partitions else df.repartition(key)
    )
    return _map_in_arrow(
        partitioned_df.sortWithinPartitions(key), rebatch, kernel, schema
    )


def groups(keys: pa.Array) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal ``keys``."""
    run_ends = pc.run_end_encode(keys).run_ends.to_pylist()
    return map(slice, [0, *run_ends], run_ends)


def _map_in_arrow(
    df: DataFrame,
    rebatch: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(filter(len, batches)):
            yield pa.RecordBatch.from_pydict(kernel(batch), arrow_schema)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def _estimate_row_bytes(columns: list[pa.Array]) -> np.ndarray:
    """Estimate the size of each row in bytes."""
    sizes = np.full(len(columns[0]), 8 * len(columns))
    for column in columns:
        if pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
                np.int64
            )
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _slice_by_budget(sizes: np.ndarray, batch_bytes: int) -> Iterator[slice]:
    """Split items into contiguous slices, each smaller than ``batch_bytes`` when its last item is excluded."""
    return groups(pa.array((np.cumsum(sizes) - sizes) // batch_bytes))

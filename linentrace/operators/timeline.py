"""Skew-resistant window operations over each key's ordered rows, for when one key may hold most of the table.

A plain window would sort a hot key in a single task. A timeline splits large keys into slices of consecutive
rows and runs the window per slice. Values needed from other slices (the nearest value or the running total)
come from a summary with one row per slice. The input is scanned twice: once to sample the slice boundaries and
once for the single shuffle shared by the windows and summaries. The result is exact for any choice of boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linentrace.functions.evaluation import optimizer_barrier
from linentrace.operators.keyed import key_hash

_SLICES_PER_PARTITION = 4
_MAX_CUTS = 10_000


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``. Build with ``of``, add columns, then call ``to_frame``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Create a timeline over ``df``. The key and order columns must be non-null and together identify a row."""
        if not keys:
            # A plain literal would be constant-folded, turning the joins on it into nested loop joins.
            df = df.withColumn("_whole", optimizer_barrier(F.lit(True)))
            keys = ["_whole"]
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sliced = _slice(
            df, keys, order, min(n_partitions * _SLICES_PER_PARTITION - 1, _MAX_CUTS)
        )
        shuffled = sliced.select("*", key_hash([*keys, "_slice"])).repartition("_hash")
        # Block predicate pushdown and column pruning past the shuffle, or each summary would rescan the input.
        with_barrier = shuffled.select(
            F.inline(F.array(F.struct(*sliced.columns))), "_hash"
        )
        return cls(with_barrier, keys, order)

    def previous(self, name: str, value: Column) -> "Timeline":
        """Add the nearest non-null ``value`` among the key's earlier rows."""
        return self._nearest(name, value, ahead=False)

    def following(self, name: str, value: Column) -> "Timeline":
        """Add the nearest non-null ``value`` among the key's later rows."""
        return self._nearest(name, value, ahead=True)

    def total_before(self, name: str, value: Column) -> "Timeline":
        """Add the running sum of ``value`` over the key's earlier rows, which is 0 for its first row."""
        df = self._with_carried(F.sum(value), F.sum, ahead=False)
        sum_in_slice = F.sum(value).over(
            _preceding_rows_window(self._slice_key, self.order, ahead=False)
        )
        total = F.coalesce(sum_in_slice, F.lit(0)) + F.coalesce("_carried", F.lit(0))
        return replace(self, rows=df.withColumn(name, total).drop("_carried"))

    def to_frame(self) -> DataFrame:
        """Return the rows with the columns added so far, dropping the internal helper columns."""
        return self.rows.drop("_whole", "_hash", "_is_cut", "_slice")

    @property
    def _slice_key(self) -> list[str]:
        # The hash speeds up the sort, and ``_is_cut`` lets a later summary's filter be pushed below a window.
        return ["_hash", *self.keys, "_is_cut", "_slice"]

    def _nearest(self, name: str, value: Column, ahead: bool) -> "Timeline":
        def last_non_null(col: Column | str) -> Column:
            return F.last(col, ignorenulls=True)

        in_slice = last_non_null(value).over(
            _preceding_rows_window(self._slice_key, self.order, ahead)
        )
        agg_by = F.min_by if ahead else F.max_by
        df = self._with_carried(
            agg_by(value, F.when(value.isNotNull(), F.struct(*self.order))),
            last_non_null,
            ahead,
        )
        return replace(
            self,
            rows=df.withColumn(name, F.coalesce(in_slice, "_carried")).drop("_carried"),
        )

    def _with_carried(
        self, slice_agg: Column, combine: Callable[[str], Column], ahead: bool
    ) -> DataFrame:
        """Add ``_carried``: ``combine`` applied to the ``slice_agg`` of earlier slices (later ones if ``ahead``)."""
        summaries = (
            self.rows.filter("_is_cut")
            .groupBy(self._slice_key)
            .agg(slice_agg.alias("_carried"))
        )
        cumulative = combine("_carried").over(
            _preceding_rows_window(self.keys, ["_slice"], ahead)
        )
        carry_over = summaries.select(
            *self.keys, "_slice", cumulative.alias("_carried")
        )
        # Small enough to broadcast: there are at most two slices per boundary.
        return self.rows.join(F.broadcast(carry_over), [*self.keys, "_slice"], "left")


def _preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[str], ahead: bool
) -> WindowSpec:
    """Return a window over the preceding rows. ``ahead`` reverses the sort, which keeps frame evaluation linear."""
    direction = F.desc if ahead else F.asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n_boundaries: int
) -> DataFrame:
    """Add ``_slice``, the number of the key's boundaries at or before the row, and ``_is_cut``, whether it has any.

    The boundaries are the rows with the lowest hashes. Each key therefore gets boundaries in proportion to its
    row count, even if its rows share a timestamp, and the sample is deterministic across task retries.
    """
    with_sort_key = df.withColumn("_place", F.struct(*order))
    boundaries = (
        with_sort_key.select(*keys, "_place", key_hash([*keys, "_place"]))
        # Compute one top-N list per core rather than per file, so the task that merges them stays small.
        .coalesce(df.sparkSession.sparkContext.defaultParallelism)
        .orderBy("_hash")
        .limit(n_boundaries)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
    )
    sliced = with_sort_key.join(
        F.broadcast(boundaries), list(keys), "left"
    ).withColumns({"_is_cut": F.col("_cuts").isNotNull(), "_slice": F.lit(0)})
    # Binary search over the key's boundaries, unrolled so that it stays within whole-stage codegen.
    for bit in reversed(range(n_boundaries.bit_length())):
        candidate = F.col("_slice") + (1 << bit)
        reached_boundary = F.get("_cuts", candidate - 1) <= F.col("_place")
        sliced = sliced.withColumn(
            "_slice", F.when(reached_boundary, candidate).otherwise(F.col("_slice"))
        )
    # If inlined into a single expression, the search would triple in size with each step.
    return sliced.withColumn("_slice", optimizer_barrier(F.col("_slice"))).drop(
        "_cuts", "_place"
    )


def assign_row_numbers(df: DataFrame, name: str, offset: int, *order: str) -> DataFrame:
    """Set column ``name`` to consecutive numbers from ``offset + 1``, sorted by ``order``, which must be unique."""
    indexed = Timeline.of(df, [], order).total_before("_before", F.lit(1)).to_frame()
    return indexed.withColumn(name, F.col("_before") + (offset + 1)).drop("_before")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    ahead: bool,
) -> DataFrame:
    """Join each ``left`` row to the nearest ``right`` row with the same key, as the struct ``mark`` (null if none).

    With ``ahead``, the match is the first row at or after the left row's time; otherwise it is the last row
    strictly before it. Each order is a time column and a tiebreaker id, both of which must be non-null.
    """

    def prepare_side(df: DataFrame, order: tuple[str, str], name: str) -> DataFrame:
        time_col, tiebreak_col = order
        return df.select(
            *keys,
            F.col(time_col).alias("_time"),
            F.lit(name == "_mark").alias("_is_mark"),
            F.col(tiebreak_col).alias("_id"),
            F.struct(*df.columns).alias(name),
        )

    unioned = prepare_side(left, left_order, "_row").unionByName(
        prepare_side(right, right_order, "_mark"), True
    )
    timeline = Timeline.of(unioned, keys, ["_time", "_is_mark", "_id"])
    add_nearest = timeline.following if ahead else timeline.previous
    return (
        add_nearest("mark", F.col("_mark"))
        .to_frame()
        .filter(~F.col("_is_mark"))
        .select("_row.*", "mark")
    )

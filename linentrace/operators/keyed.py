"""Reduce a table to one row per key, and join the result to tables whose keys may be skewed.

Reductions use aggregations, so hot keys are partially aggregated before the shuffle. Joins rely on adaptive
query execution (AQE), which splits a skewed partition only if the join shares no shuffle with an upstream or
downstream aggregation. The reductions therefore group by a struct of the keys, which is never a join key.
A hash of the keys comes first in the grouping: tags share a long prefix that makes them slow to sort, and
the hash resolves nearly every comparison.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linentrace.functions.text import quoted_col

# Maximum number of key hashes (8 bytes each) that ``prefilter_by_batch_keys`` broadcasts.
MAX_BROADCAST_KEYS = 2_000_000


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``keys``, aliased as ``_hash``."""
    return F.xxhash64(*keys).alias("_hash")


def select_distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys``."""
    return rows.select(F.struct(*keys).alias("_key")).distinct().select("_key.*")


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``."""
    grouped = rows.groupBy(key_hash(keys), F.struct(*keys).alias("_key")).agg(
        *aggregates
    )
    return grouped.select("_key.*", *grouped.columns[2:])


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``."""
    value_struct = F.struct(*[name for name in rows.columns if name not in keys])
    return aggregate_by_key(
        rows, keys, F.min_by(value_struct, F.struct(*order)).alias("_row")
    ).select(*keys, "_row.*")


def get_last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row for each key, sorted by ``order`` with nulls first.

    ``aggregates`` are computed over all rows for the key and replace columns of the same name.
    """
    value_struct = F.struct(
        *[name for name in rows.columns if name not in keys and name not in aggregates]
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    last_rows = aggregate_by_key(
        rows, keys, F.max_by(value_struct, F.struct(*order)).alias("_row"), *agg_exprs
    )
    return last_rows.select(*keys, "_row.*", *aggregates)


def prefilter_by_batch_keys(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop most ``history`` rows that cannot match ``batch`` on ``keys``, before any shuffle.

    A range filter on the first key is pushed down to the Parquet scan, which skips files and pages outside
    the batch's range. A broadcast semi join on key hashes filters the remainder, unless the batch has more
    than ``max_keys`` rows and is too large to broadcast.
    """
    first_key = F.col(keys[0])
    n_rows, n_non_null, min_key, max_key = batch.agg(
        F.count("*"), F.count(first_key), F.min(first_key), F.max(first_key)
    ).first()
    in_range = first_key.between(min_key, max_key) if n_non_null else F.lit(False)
    candidates = history.filter(
        in_range | first_key.isNull() if n_non_null < n_rows else in_range
    )
    if n_rows > max_keys:
        return candidates
    batch_hashes = F.broadcast(batch.select(key_hash(keys)).distinct())
    return (
        candidates.select("*", key_hash(keys))
        .join(batch_hashes, "_hash", "left_semi")
        .drop("_hash")
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` exist in ``other``. Null keys never match."""
    return rows.join(select_distinct_keys(other, keys), list(keys), "left_semi").select(
        rows.columns
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` do not exist in ``other``. Null keys never match."""
    return rows.join(select_distinct_keys(other, keys), list(keys), "left_anti").select(
        rows.columns
    )


def flag_matched(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's ``keys`` exist in ``other``."""
    other_keys = select_distinct_keys(other, keys).withColumn(flag_col, F.lit(True))
    return rows.join(other_keys, list(keys), "left").select(
        *rows.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    condition: Column | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Return all rows of ``target``, applying ``assignments`` to those that match ``source`` on ``keys``.

    This is an update-only merge: ``source`` must have at most one row per key, and nothing is inserted.
    ``assignments`` and ``condition`` reference source columns as ``new.<name>``. Assigned nulls overwrite
    existing values. Once the result is written, ``observation`` reports the ``updated`` row count.
    """
    changes = source.select(*keys, F.struct("*").alias("new"))
    should_update = (
        F.col("new").isNotNull()
        if condition is None
        else F.col("new").isNotNull() & condition
    )
    update_exprs = {
        name: F.when(should_update, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    joined = target.join(changes, list(keys), "left")
    observed = (
        joined.observe(observation, F.count_if(should_update).alias("updated"))
        if observation
        else joined
    )
    return observed.withColumns(update_exprs).select(*map(quoted_col, target.columns))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matched rows with all ``source`` columns and insert unmatched source rows. The schemas may differ."""
    widened_target = target.unionByName(source.limit(0), allowMissingColumns=True)
    updated = update_matched(
        widened_target,
        source,
        keys,
        {name: F.col("new")[name] for name in source.columns},
    )
    return updated.unionByName(
        anti_join(source, target, keys), allowMissingColumns=True
    )

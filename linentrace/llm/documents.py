"""Helpers for keying documents, materializing intermediate tables, and joining results back to the input rows."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linentrace.sources.files import new_shared_path, temporary_dir

# Composite key of a document. The version is a hash of the text, so results for different texts that
# share an id stay separate.
DOCUMENT = ["doc_id", "version"]

# Intermediate tables are mostly hashes, which gain nothing from dictionary encoding or high compression levels.
_STASH_FORMAT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def select_versioned_docs(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` (a hash of the text) and ``text`` for every row."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )


def select_comparable_docs(docs: DataFrame) -> DataFrame:
    """Select the versioned documents that are eligible for comparison: those with a non-null id and text."""
    return select_versioned_docs(docs).filter(
        F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    )


def temp_column_name(*tables: DataFrame) -> str:
    """Return a temporary column name that is longer than any column name in ``tables``, so it cannot collide."""
    return "_" * (1 + max(len(name) for table in tables for name in table.columns))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``rows`` as a top-level column."""
    temp_col = temp_column_name(rows)
    return _flatten_struct(rows.withColumn(temp_col, struct), temp_col)


def hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for joining ``rows``, a few small values per document, to the texts.

    This avoids sorting the texts. It also stops Spark from broadcasting ``rows``, which grows with the corpus but
    can look small because it compresses well.
    """
    return rows.hint("shuffle_hash")


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which has at most one row per document, to ``docs``. Unmatched rows get nulls."""
    temp_prefix = temp_column_name(docs, results)
    id_col, version_col, result_col = (
        f"{temp_prefix}{suffix}" for suffix in ("id", "version", "found")
    )
    # Compute the version before the join so that the texts are shuffled only if the caller uses them downstream.
    # Hashing the id keeps distinct ids distinct and makes the join key null-safe.
    keyed_docs = docs.withColumns(
        {
            id_col: F.xxhash64(F.col("doc_id").cast("long")),
            version_col: F.xxhash64("text"),
        }
    )
    keyed_results = results.select(
        F.xxhash64("doc_id"), "version", F.struct(*results.drop(*DOCUMENT).columns)
    )
    joined = keyed_docs.join(
        hint_shuffle_hash(keyed_results.toDF(id_col, version_col, result_col)),
        [id_col, version_col],
        "left",
    )
    return _flatten_struct(joined.drop(id_col, version_col), result_col)


def _flatten_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    return rows.withColumns(
        {
            name: F.col(struct_col)[name]
            for name in rows.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def stash(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the cluster's shared directory and read it back, so it is computed once."""
    return _written(rows, new_shared_path(rows.sparkSession, label))


@contextmanager
def temporary_stash(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stash``, but delete the table on exit. Use for large tables that are not read after the block."""
    with temporary_dir(rows.sparkSession) as temp_dir:
        yield _written(rows, f"{temp_dir}/table")


def _written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` and read it back. The table survives executor loss, so shuffle files are cleaned up eagerly."""
    spark = rows.sparkSession
    with temporary_conf(spark, _SHUFFLE_CLEANUP):
        rows.write.options(**_STASH_FORMAT).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Apply ``overrides`` to the session configuration and restore the previous values on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)

"""Test helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from inspect import getmodule
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from linentrace.domain import SKU_IDS
from linentrace.queries.catalog import QUERIES
from linentrace.sources.store import Store
from linentrace.sources.tables import STOCK_ENTRIES, Table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The stock entries table with its standard SKU columns. The last one has no SKU ID.
SKU_COLUMNS = (*SKU_IDS, "bathrobe")
STOCK_FORM = Table(
    STOCK_ENTRIES.name,
    STOCK_ENTRIES.schema.replace(
        "done", "".join(f"{sku} string, " for sku in SKU_COLUMNS) + "done"
    ),
)


def at(time_of_day: str, day: str = "2025-06-01") -> datetime:
    """Return a naive datetime for ``time_of_day`` on ``day``."""
    return datetime.fromisoformat(f"{day} {time_of_day}")


def to_arrow(schema: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted columns are null."""
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in Table("", schema).types.items()]
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=False))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, table: Table | str, *rows: Mapping | tuple
) -> DataFrame:
    """Create a DataFrame from ``rows``, taking the schema from a ``Table`` or a DDL string."""
    schema = table if isinstance(table, str) else table.schema
    return spark.createDataFrame(to_arrow(schema, rows), schema)


def write_parquet_file(
    base_dir: Path, table: Table, rows: Sequence[Mapping | tuple]
) -> None:
    """Write ``rows`` as a new Parquet file of ``table`` under ``base_dir``."""
    table_dir = Path(table.path_in(str(base_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(to_arrow(table.schema, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def append_rows(store: Store, table: Table, *rows: Mapping | tuple) -> None:
    """Append ``rows`` to ``table`` in a separate store step."""
    with store.step("arrivals") as step:
        step.append(table, make_df(store.spark, table, *rows).coalesce(1))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples, selecting only ``columns`` if given."""
    return sorted(
        _to_tuples(df.select(*columns or "*").toArrow()), key=_nulls_first_key
    )


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL defined in the query's module, or None if there is none."""
    return getattr(getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None)


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_equals_sql(df: DataFrame, data_dir: str | Path, statement: str) -> None:
    """Assert that ``df`` and ``statement`` give the same columns and rows, counting duplicates and ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    if pa.float64() in actual.schema.types:
        expected_rows = [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in sorted(_to_tuples(expected), key=_nulls_first_key)
        ]
        assert sorted(_to_tuples(actual), key=_nulls_first_key) == expected_rows
    else:
        assert Counter(_to_tuples(actual)) == Counter(_to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def override_spark_conf(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def capture_row_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows ``read``, ``shuffled`` and ``written`` by the block's Spark jobs, populated on exit."""
    sc = spark.sparkContext
    metrics = Counter()
    job_group = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session Spark evicts skipped stages immediately. They ran no tasks, but all others must be retained.
    retained_stages = [info for info in map(tracker.getStageInfo, stage_ids) if info]
    jobs = map(sc._jsc.sc().statusStore().job, tracker.getJobIdsForGroup(job_group))
    assert sum(info.numCompletedTasks for info in retained_stages) >= sum(
        job.numCompletedTasks() for job in jobs
    )
    for stage_id in (info.stageId for info in retained_stages):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )

"""Schema definitions for all Parquet tables. Identifiers are strings to preserve leading zeros."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linentrace.domain import SKU_IDS
from linentrace.functions.text import quoted_col


@dataclass(frozen=True)
class Table:
    """A table name and its DDL schema.

    A table with ``starts_empty`` is populated by the jobs, so it need not exist before their first run. Files
    are sorted by ``sorted_by`` to enable data skipping when filtering on one stage or a few IDs.
    """

    name: str
    schema: str
    starts_empty: bool = False
    sorted_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column, in schema order."""
        return dict(field.split() for field in self.schema.split(", ") if field)

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so that the optimizer recognizes it as empty."""
        return (
            spark.range(0)
            .select(F.inline(F.lit(None).cast(f"array<struct<{self.schema}>>")))
            .limit(0)
        )

    def plus(self, columns_ddl: str) -> "Table":
        """Return this table with ``columns_ddl`` added to its schema. Rows written without them read as null."""
        return replace(self, schema=f"{self.schema}, {columns_ddl}")

    def path_in(self, data_dir: str) -> str:
        """Return the path of this table's file or directory under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read ``paths`` with the declared schema."""
        return spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, path: str) -> None:
        """Write the declared columns of ``df`` to the new directory ``path``."""
        output_df = df.select(*self.columns)
        (
            output_df.sortWithinPartitions(*self.sorted_by)
            if self.sorted_by
            else output_df
        ).write.parquet(path)


@dataclass(frozen=True)
class ExtensibleTable(Table):
    """A table that allows extra site-specific columns, which the jobs pass through."""

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read all columns with schema merging, and validate that the declared ones exist with the declared types."""
        df = spark.read.parquet(*paths, mergeSchema=True)
        missing = [
            f"{name} {dtype}"
            for name, dtype in self.types.items()
            if (name, dtype) not in df.dtypes
        ]
        if missing:
            raise ValueError(f"{self.name} lacks the column(s) {', '.join(missing)}")
        return df

    def write(self, df: DataFrame, path: str) -> None:
        """Write all columns of ``df`` to the new directory ``path``."""
        df.write.parquet(path)


@dataclass(frozen=True)
class FormTable(ExtensibleTable):
    """An extensible table whose last declared column stays last, even when later files add columns."""

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read all columns, moving the last declared column to the end."""
        df = super().read(spark, *paths)
        last_column = self.columns[-1]
        return df.select(*map(quoted_col, df.drop(last_column).columns), last_column)


def scan_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` from ``data_dir``."""
    return table.read(spark, table.path_in(data_dir))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``table`` from ``data_dir`` as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(scan_table(spark, data_dir, table).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches a file or a directory.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


HANDHELD_STAGING = Table(
    "handheld_staging",
    "seq bigint, log_id string, rfid_list string, warehouse_name string, listing_id string, "
    "processed boolean, submitted_at timestamp_ntz",
)
PICK_STAGING = Table(
    "pick_staging",
    "seq bigint, log_id string, cleaning_id string, selected_sku string, scanned_rfid_list_str string, "
    "is_formatted boolean, is_processing boolean, submitted_at timestamp_ntz",
)
CLEANING_TOURS = Table(
    "cleaning_tours",
    "seq bigint, cleaning_id string, listing_id string, room_name_common_area_name string",
)
ROOM_KITS = Table(
    "room_kits", "row_no bigint, listing_id string, sku_id string, quantity bigint"
)
SUBMISSION_OUTCOMES = Table(
    "submission_outcomes",
    "flow string, seq bigint, log_id string, cleaning_id string, listing_id string, warehouse_name string, "
    "outcome string, inserted bigint",
    starts_empty=True,
)
TAG_LOG = Table(
    "tag_log",
    "seq bigint, flow string, log_id string, rfid_id string, warehouse_name string, listing_id string, "
    "source string, hardware_key string, received_at timestamp_ntz, processed boolean",
    starts_empty=True,
    sorted_by=("flow", "log_id"),
)
TAG_ITEMS = ExtensibleTable(
    "tag_items",
    "rfid_id string, status string, epc string, hardware_key string, read_timestamp string, "
    "listing_id string, wh_name string, sku_id string",
)
# ``seq`` references the applied tag log row. It is null for ledger files written without that column.
LEDGER = Table(
    "processed_ledger",
    "log_id string, rfid_id string, log_type string, processed_at timestamp, seq bigint",
    starts_empty=True,
    sorted_by=("log_type", "log_id"),
)
# The ledger plus the name of the stream that applied each row, if any.
STREAMED_LEDGER = LEDGER.plus("stream string")
SKIP_LOG = Table(
    "skip_log",
    "log_id string, rfid_id string, log_type string, reason string, received_at timestamp_ntz, "
    "logged_at timestamp",
    starts_empty=True,
    sorted_by=("log_type", "log_id"),
)

API_REQUESTS = Table(
    "api_requests",
    "request_id bigint, route string, requested_at timestamp, body string",
)
REJECTED_REQUESTS = Table(
    "rejected_requests",
    "request_id bigint, route string, requested_at timestamp, reason string, body string",
    starts_empty=True,
)
SYNC_ANSWERS = Table(
    "sync_answers",
    "request_id bigint, log_id string, status string, reason string, inserted bigint",
    starts_empty=True,
)
MESSAGE_ANSWERS = Table(
    "message_answers",
    "request_id bigint, status string, hardware_key string, read_timestamp timestamp_ntz, inserted bigint",
    starts_empty=True,
)

GATE_READERS = Table(
    "gate_readers", "hardware_key string, listing_id string, warehouse_name string"
)
GATE_STAGING = Table(
    "gate_staging",
    "row_no bigint, read_id string, read_timestamp timestamp_ntz, hardware_key string, epc string, "
    "command_code string, tag_rec_nums string, ant_no string, epc_len string, is_sync string, "
    "processed string",
    starts_empty=True,
)
GATE_LOG = Table(
    "gate_log",
    "row_no bigint, read_id string, read_timestamp timestamp_ntz, hardware_key string, "
    "command_code string, tag_rec_nums string, epc string, ant_no string, epc_len string, "
    "processed boolean, due_at timestamp_ntz",
    starts_empty=True,
)
READS_WITHOUT_ID = Table(
    "reads_without_id",
    "row_no bigint, read_timestamp timestamp_ntz, hardware_key string, epc string",
    starts_empty=True,
)
READER_TOTALS = Table(
    "reader_totals",
    "step string, run_at timestamp, hardware_key string, inserted bigint, without_epc bigint, "
    "distinct_epcs bigint, first_read timestamp_ntz, last_read timestamp_ntz",
    starts_empty=True,
)

# The form also has one string column per SKU, between ``category`` and ``done``.
STOCK_ENTRIES = FormTable(
    "stock_entries",
    "row_no bigint, transaction_id string, entry_date string, user_name string, warehouse_id string, "
    "warehouse_name string, category string, done string",
)
# Only the form columns that affect balances, all declared because streaming requires an explicit schema.
MAPPED_ENTRIES = Table(
    STOCK_ENTRIES.name,
    "warehouse_id string, category string, "
    + "".join(f"{sku} string, " for sku in SKU_IDS)
    + "done string",
)
STOCK_BALANCES = Table(
    "stock_balances",
    "row_no bigint, warehouse_id string, warehouse_name string, sku_id string, sku_name string, "
    "quantity string, updated_on string",
)
# Typed copy of the balance sheet. Its ``listing_id`` column holds the warehouse ID.
STOCK_TABLE = Table(
    "stock_table",
    "row_no bigint, listing_id string, sku_id string, current_quantity bigint, recorded_at date",
)

# Tables that ingest rows from external sources.
INCOMING_TABLES = (
    HANDHELD_STAGING,
    PICK_STAGING,
    CLEANING_TOURS,
    ROOM_KITS,
    API_REQUESTS,
    GATE_STAGING,
    GATE_READERS,
    STOCK_ENTRIES,
    TAG_ITEMS,
    TAG_LOG,
)

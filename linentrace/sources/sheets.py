"""Read and write worksheets as directories of UTF-8 CSV files, each with its own header row.

Cells round-trip losslessly as strings: padding, quotes, backslashes and line breaks are preserved.
"""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linentrace.functions.text import quoted_col, parse_text_flag
from linentrace.functions.times import format_read_time
from linentrace.sources.files import read_first_line
from linentrace.sources.tables import STOCK_BALANCES, STOCK_ENTRIES, Table

_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_READ_OPTIONS = {**_DIALECT, "multiLine": True}
_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Mappings from column name to worksheet header. Unmapped columns use their own name as the header.
STOCK_HEADERS = {
    "entry_date": "日付",
    "user_name": "ユーザー",
    "warehouse_id": "倉庫ID",
    "warehouse_name": "倉庫名",
    "category": "区分",
    "sku_name": "SKU名",
    "qty": "数量",
    "done": "処理済",
}
GATE_HEADERS = {
    "read_id": "id",
    "hardware_key": "hardwareKey",
    "command_code": "commandCode",
    "tag_rec_nums": "tagRecNums",
    "ant_no": "antNo",
    "epc_len": "len",
}


def write_sheet(df: DataFrame, path: str, headers: Mapping[str, str]) -> None:
    """Write ``df`` as a worksheet to the new directory ``path``. The header is written even if ``df`` is empty.

    Nulls are written as empty cells, and ``timestamp_ntz`` values as ISO 8601 strings with microseconds.
    """
    ntz_exprs = {
        name: format_read_time(quoted_col(name), "T")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    renamed_df = df.withColumns(ntz_exprs).toDF(
        *[headers.get(name, name) for name in df.columns]
    )
    renamed_df.write.options(**_WRITE_OPTIONS).csv(path)


def read_typed_sheet(
    spark: SparkSession, paths: Sequence[str], column_types: Mapping[str, str]
) -> DataFrame:
    """Read a worksheet by column position, ignoring its header, and cast it to ``column_types``.

    Cells that are empty or cannot be cast become null.
    """

    def cast_column(name: str) -> Column:
        return (
            parse_text_flag(name)
            if column_types[name] == "boolean"
            else F.col(name).try_cast(column_types[name])
        )

    return _read_cells(spark, paths, list(column_types)).withColumns(
        {name: cast_column(name) for name in column_types}
    )


def read_sheet(
    spark: SparkSession,
    path: str | Sequence[str],
    required_columns: Sequence[str],
    headers: Mapping[str, str],
) -> DataFrame:
    """Read a worksheet by header name, with all columns as strings and empty cells as ``''``.

    Column order may differ between files, and header matching is case-insensitive. ``required_columns`` holds
    column names, not headers; ``ValueError`` is raised if a file is missing the header for any of them.
    """
    required_headers = {name: headers.get(name, name) for name in required_columns}
    column_by_header = {
        header.lower(): name for name, header in {**headers, **required_headers}.items()
    }
    input_paths = [path] if isinstance(path, str) else path
    files_by_header = _group_files_by_header(spark, input_paths) or {(): input_paths}
    dfs = []
    for header_row, paths in files_by_header.items():
        column_names = [
            column_by_header.get(header.lower(), header) for header in header_row
        ]
        missing = [
            header
            for name, header in required_headers.items()
            if name not in column_names
        ]
        if missing:
            raise ValueError(f"{paths[0]} lacks the header(s) {', '.join(missing)}")
        dfs.append(_read_cells(spark, paths, column_names))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    ).fillna("")


def read_stock_form(
    spark: SparkSession, path: str, sku_names: Sequence[str]
) -> DataFrame:
    """Read the stock form's CSV export into the ``STOCK_ENTRIES`` column layout.

    The ``sku_names`` columns are required; any extra columns are also treated as SKUs.
    """
    *leading_columns, done_column = STOCK_ENTRIES.columns
    known_columns = [*leading_columns, *sku_names]
    form_df = read_sheet(spark, path, [*known_columns, done_column], STOCK_HEADERS)
    extra_columns = sorted(set(form_df.columns) - {*known_columns, done_column})
    reordered_df = form_df.select(
        *map(quoted_col, [*known_columns, *extra_columns, done_column])
    )
    return reordered_df.withColumn("row_no", F.col("row_no").try_cast("bigint"))


def read_gate_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the gate worksheet's CSV export by position: ``row_no``, eight string columns and two boolean flags."""
    return read_typed_sheet(spark, [path], {"row_no": "bigint", **GATE_SHEET.types})


def _read_cells(
    spark: SparkSession, paths: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    string_schema = ", ".join(
        f"cell_{position} string" for position in range(len(column_names))
    )
    return (
        spark.read.schema(string_schema)
        .options(**_READ_OPTIONS)
        .csv(list(paths))
        .toDF(*column_names)
    )


def _group_files_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[tuple, list[str]]:
    """Group a worksheet's non-empty files by header row, reading only that line of each file."""
    files_by_header: dict[tuple, list[str]] = {}
    for file in sorted(map(unquote, spark.read.text(list(paths)).inputFiles())):
        if header_line := read_first_line(spark, file):
            files_by_header.setdefault(
                tuple(next(csv.reader([header_line]))), []
            ).append(file)
    return files_by_header


@dataclass(frozen=True, eq=False)
class Worksheet(Table):
    """A table stored as a CSV worksheet so that users can open it."""

    headers: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read the worksheet and cast it to the declared schema."""
        return read_typed_sheet(spark, paths, self.types)

    def write(self, df: DataFrame, path: str) -> None:
        """Write the declared columns of ``df`` to the new directory ``path``."""
        write_sheet(df.select(*self.columns), path, self.headers)


@dataclass(frozen=True, eq=False)
class WorksheetLines(Worksheet):
    """A stored worksheet that is read by header name, because users may have reordered its columns."""

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read the declared columns as strings, matching them by header."""
        return read_sheet(spark, paths, self.columns, self.headers).select(
            *self.columns
        )


GATE_SHEET = Worksheet(
    "gate_sheet",
    "read_id string, read_timestamp string, hardware_key string, epc string, command_code string, "
    "tag_rec_nums string, ant_no string, epc_len string, is_sync boolean, processed boolean",
    starts_empty=True,
    headers=GATE_HEADERS,
)
GATE_SHEET_LINES = WorksheetLines(
    GATE_SHEET.name,
    GATE_SHEET.schema.replace("boolean", "string"),
    starts_empty=True,
    headers=GATE_HEADERS,
)
BALANCE_SHEET = Worksheet(
    "balance_sheet", STOCK_BALANCES.schema, starts_empty=True, headers=STOCK_HEADERS
)
STOCK_LONG_FORM = Worksheet(
    "stock_long_form",
    "transaction_id string, entry_date string, user_name string, warehouse_id string, "
    "warehouse_name string, category string, sku_name string, qty bigint",
    starts_empty=True,
    headers=STOCK_HEADERS,
)

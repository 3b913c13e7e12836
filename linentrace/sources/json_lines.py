"""JSON Lines export for systems that cannot read Parquet."""

from pyspark.sql import DataFrame

from linentrace.functions.times import format_read_time

# Spark's defaults would omit null fields and truncate timestamps to milliseconds.
_OPTIONS = {
    "ignoreNullFields": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines to the new directory ``path`` and return the data read back from it.

    Every object includes every column. Timestamps are ISO 8601 with microsecond precision;
    ``timestamp_ntz`` columns have no time zone offset and are read back as strings.
    """
    ntz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    formatted_df = df.withColumns(
        {name: format_read_time(df[name], "T") for name in ntz_columns}
    )
    formatted_df.write.options(**_OPTIONS).json(path)
    return (
        df.sparkSession.read.schema(formatted_df.schema)
        .options(**_OPTIONS, mode="FAILFAST")
        .json(path)
    )

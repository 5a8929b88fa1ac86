"""Readers for input tables, which always use an explicit schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridpanel.schemas import TABLES, get_schema_ddl
from gridpanel.sources.headed_csv import read_named_columns
from gridpanel.storage.files import Location

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
}


def resolve_table_location(spark: SparkSession, data_dir: str, table: str) -> Location:
    """Locate ``<table>.parquet``, or ``<table>.csv`` (with a header row) if only that exists."""
    root = Location(spark, data_dir)
    parquet = root / f"{table}.parquet"
    csv = root / f"{table}.csv"
    return csv if not parquet.exists() and csv.exists() else parquet


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``, resolving columns by name for both Parquet and CSV."""
    location = resolve_table_location(spark, data_dir, table)
    if location.path.endswith(".csv"):
        return read_typed_columns(location, TABLES[table])
    return location.read_parquet(get_schema_ddl(table))


def read_typed_columns(
    location: Location, column_types: Mapping[str, str], optional: Collection[str] = ()
) -> DataFrame:
    """Read columns with ``read_named_columns`` and cast them, failing on any invalid value.

    Integers may end in ``.0``, as written by tools that have no nullable integer type.
    """

    def build_cast_sql(name: str, dtype: str) -> str:
        error_sql = f"raise_error(concat('{name} is not of type {dtype}: ', `{name}`))"
        input_sql = (
            rf"regexp_replace(`{name}`, r'\.0+\z', '')"
            if dtype.endswith("int")
            else f"`{name}`"
        )
        cast_sql = f"coalesce(try_cast({input_sql} AS {dtype}), {error_sql})"
        return f"IF(`{name}` IS NULL, NULL, {cast_sql}) AS `{name}`"

    raw_df = read_named_columns(location, list(column_types), optional, strict=True)
    return raw_df.selectExpr(
        *(build_cast_sql(name, dtype) for name, dtype in column_types.items())
    )


def read_csv(location: Location, schema: StructType | str) -> DataFrame:
    """Read CSV exported by this library, failing if a header or value does not match the schema.

    Each exported file is small enough to be read by a single task.
    """
    reader = location.spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.csv(
        location.pattern, enforceSchema=False, mode="FAILFAST", multiLine=True
    )

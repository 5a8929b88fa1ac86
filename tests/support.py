"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridpanel.crosscheck import resolve_statements
from gridpanel.schemas import TABLES, get_schema_ddl

parse_ts = datetime.fromisoformat


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def write_tables(directory: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        rows = tables.get(name, [])
        pq.write_table(
            _make_arrow_table(get_schema_ddl(name), rows), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files under a directory from a mapping of relative path to content."""
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def make_landed_lines(files: Mapping[str, str]) -> list[tuple[str, int, str]]:
    """Build ``landed_lines`` rows from a mapping of file path to text."""
    return [
        (path, line_number, line)
        for path, text in files.items()
        for line_number, line in enumerate(text.split("\n"), start=1)
    ]


def report(header: str, *records: str, line_end: str = "\n") -> str:
    """Build report text, adding the opening comment line, record prefixes and footer."""
    lines = [
        "C,TEST",
        f"I,GROUP,TABLE,1,{header}",
        *(f"D,GROUP,TABLE,1,{r}" for r in records),
    ]
    return line_end.join([*lines, f'C,"END OF REPORT",{len(lines) + 1}'])


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    """Build a ZIP archive, uncompressed so that tests can locate and corrupt a member's bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def query_expected(data_dir: Path | str, query_name: str) -> duckdb.DuckDBPyRelation:
    """Run a cross-check query in DuckDB. Steps shared between queries are materialized once."""
    connection = _get_connection(str(data_dir))
    for step, sql in resolve_statements(query_name).items():
        connection.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
    return connection.table(query_name)


def assert_matches_sql(
    result_df: DataFrame, data_dir: Path | str, query_name: str
) -> None:
    expected = query_expected(data_dir, query_name)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


def assert_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring row order and floating-point rounding error."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    actual = sorted(map(tuple, rows), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=2e-9)
    return one == other


def _row_sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


@cache
def _get_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection

"""Writers for the tables in a job's output directory."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from gridpanel.sources.tables import CSV_DIALECT, read_csv
from gridpanel.storage.files import Location
from gridpanel.storage.scratch import shared_folder

logger = logging.getLogger(__name__)

# Multiline CSV files are not splittable, so keep each file small.
CSV_RECORDS_PER_FILE = 1_000_000

_MAX_FOLDER_NAME_LENGTH = 100
_SPARK_OUTPUT_PATTERN = re.compile(r"[._].*|part-.*|\w+=.*")


def resolve_output_location(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the location of ``output_dir``, defaulting to a new path in shared storage."""
    if output_dir is not None:
        return Location(spark, output_dir)
    location = shared_folder(spark) / f"output-{uuid.uuid4().hex}"
    logger.info("no output folder was given, writing to %s", location)
    return location


class OutputFolder:
    """A directory of named tables. Writing to an existing name overwrites only that table.

    Writes return the table read back from storage, so downstream steps avoid recomputing it.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.location = resolve_output_location(spark, output_dir)

    def write(
        self, name: str, df: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write Parquet, optionally sorted with nulls last."""
        target = self._table_folder(name)
        _sort_by(df, order_by).write.mode("overwrite").parquet(target.path)
        return target.read_parquet(df.schema)

    def write_per_value(
        self, name: str, df: DataFrame, partition_col: str, value: Column
    ) -> None:
        """Write Parquet partitioned by a string expression, as ``<partition_col>=<value>``.

        There is no shuffle, so a large partition is still written by multiple tasks.
        """
        _create_partitioned_writer(df, partition_col, value).parquet(
            self._table_folder(name).path
        )

    def write_csv(
        self, name: str, df: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write UTF-8 CSV with a header. Empty strings become null; all other values round-trip."""
        target = self._table_folder(name)
        writer = _sort_by(df, order_by).write.mode("overwrite")
        writer.options(maxRecordsPerFile=CSV_RECORDS_PER_FILE, **CSV_DIALECT).csv(
            target.path
        )
        return read_csv(target, df.schema)

    def write_csv_per_value(
        self, name: str, df: DataFrame, partition_col: str, value: Column
    ) -> DataFrame:
        """Like ``write_per_value``, but write CSV with a header."""
        target = self._table_folder(name)
        writer = _create_partitioned_writer(df, partition_col, value)
        writer.options(maxRecordsPerFile=CSV_RECORDS_PER_FILE, **CSV_DIALECT).csv(
            target.path
        )
        return read_csv(target, df.schema).drop(partition_col)

    def report(self, name: str, skipped_df: DataFrame) -> DataFrame:
        """Write the inputs that a job skipped, and log a warning if there are any."""
        written_df = self.write(name, skipped_df)
        sample_row = written_df.first()
        if sample_row is not None:
            location = self.location / name
            logger.warning(
                "%s such as %r; all are in %s",
                name.replace("_", " "),
                sample_row[0],
                location,
            )
        return written_df

    def _table_folder(self, name: str) -> Location:
        target = self.location / name
        for entry in target.names():
            if not _SPARK_OUTPUT_PATTERN.fullmatch(entry):
                raise FileExistsError(
                    f"{target} holds {entry!r}, so it is not a table to replace"
                )
        return target


def _sort_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.orderBy(*map(F.asc_nulls_last, columns)) if columns else df


def _create_partitioned_writer(
    df: DataFrame, partition_col: str, value: Column
) -> DataFrameWriter:
    writer = df.withColumn(partition_col, _safe_folder_name(value)).write.partitionBy(
        partition_col
    )
    return writer.mode("overwrite").option("partitionOverwriteMode", "static")


def _safe_folder_name(text: Column) -> Column:
    """Keep short printable ASCII as is; otherwise sanitize it and append a hash for portability."""
    sanitized = F.regexp_replace(
        F.substring(text, 1, _MAX_FOLDER_NAME_LENGTH), "[^ -~]", "_"
    )
    return F.when(sanitized == text, text).otherwise(
        F.concat_ws("-", sanitized, F.hex(F.xxhash64(text)))
    )

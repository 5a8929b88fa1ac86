"""Clean the outage history for downstream outage jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.times import parse_timestamp
from gridpanel.operators.reshape import with_pushdown_barrier
from gridpanel.period import STUDY_PERIOD, Period
from gridpanel.sources.tables import read_table
from gridpanel.storage.outputs import OutputFolder

CLEANED_COLUMNS = (
    "outageid",
    "substationid",
    "equipmenttype",
    "equipmentid",
    "starttime",
    "endtime",
    "outagestatuscode",
    "submitreason",
    "reason",
    "issecondary",
    "elementid",
)

# Later values are sentinels for open-ended outages and overflow other tools' nanosecond timestamps.
MAX_TIMESTAMP_TEXT = "2262/04/11 23:47:16"


def clean_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Parse timestamps, drop invalid rows and write the outage history sorted by start time."""
    cleaned = read_cleaned_outages(spark, data_dir, period)
    return OutputFolder(spark, output_dir).write(
        "cleaned_outages", cleaned, order_by=["starttime"]
    )


def outage_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Export the cleaned outages as CSV with a header and return the rows read back from it."""
    cleaned = read_cleaned_outages(spark, data_dir, period)
    return OutputFolder(spark, output_dir).write_csv("cleaned_outages_csv", cleaned)


def read_cleaned_outages(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    """Read the ``outage_detail`` table from ``data_dir`` and apply ``cleaned_outages``."""
    return cleaned_outages(read_table(spark, data_dir, "outage_detail"), period)


def cleaned_outages(
    records: DataFrame,
    period: Period = STUDY_PERIOD,
    extra_time_columns: Sequence[str] = (),
) -> DataFrame:
    """Filter to records that start in the period and have a substation code, and parse timestamps.

    The period ends at 00:00:00 on its last day. Substation codes keep their whitespace and case.
    Duplicates, all versions and all statuses are retained, as are records whose end time is null
    or before the start. ``extra_time_columns`` lists additional timestamps to parse and keep.
    """
    # Valid timestamp strings sort chronologically, so filter on them to allow predicate pushdown.
    in_period = F.col("starttime").between(
        f"{period.first:%Y/%m/%d} 00:00:00", f"{period.last:%Y/%m/%d} 00:00:00"
    )
    filtered = records.filter(
        in_period & F.col("substationid").rlike(r"\P{IsWhite_Space}")
    )
    timestamp_exprs = {
        name: _parse_outage_time(F.col(name))
        for name in ("endtime", *extra_time_columns)
    }
    partially_parsed = filtered.withColumns(timestamp_exprs)
    parsed = with_pushdown_barrier(
        partially_parsed, "starttime", _parse_outage_time(F.col("starttime"))
    )
    return parsed.filter("starttime IS NOT NULL").selectExpr(
        *CLEANED_COLUMNS, *extra_time_columns
    )


def _parse_outage_time(text: Column) -> Column:
    return F.when(text <= MAX_TIMESTAMP_TEXT, parse_timestamp(text))

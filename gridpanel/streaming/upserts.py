"""Idempotent upserts into stored tables that handle late rows and redelivered batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.times import day_of, month_index, parse_timestamp
from gridpanel.plans.market.daily import select_valid_records
from gridpanel.schemas import DAY_KEYS, get_schema_ddl
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import resolve_output_location
from gridpanel.storage.stored_table import BatchId, StoredTable
from gridpanel.streaming.inbox import (
    land_new_rows,
    list_landed_batches,
    assign_replay_batch,
)

VERSION_KEY = ("outageid", "substationid", "equipmenttype", "equipmentid", "starttime")

# The latest version is the one that sorts highest on these columns, with nulls lowest.
VERSION_ORDER = ("lastchanged", "outagestatuscode", "endtime")

# Number of hash buckets per month of outage records. A late record rewrites only one bucket.
BUCKETS_PER_MONTH = 4

_VOLUME_COLUMNS = ("totaldemand", "availablegeneration")
_DEMAND_TOTAL_TYPES = {
    "row_count": "bigint",
    "totaldemand_count": "bigint",
    "availablegeneration_count": "bigint",
    "totaldemand_sum": "double",
    "availablegeneration_sum": "double",
}


def upsert_outage_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new outage records in several batches and return the latest version of each record."""
    folder = resolve_output_location(spark, output_dir)
    columns = (*VERSION_KEY, *VERSION_ORDER)
    batch_key = assign_replay_batch(F.year(parse_timestamp(F.col("lastchanged"))))
    land_new_rows(data_dir, "outage_detail", columns, folder / "inbox", batch_key)
    table = get_outage_versions_table(folder)
    _apply_pending_batches(
        table,
        folder / "inbox",
        get_schema_ddl("outage_detail", *columns),
        merge_outage_records,
    )
    return table.read()


def get_outage_versions_table(folder: Location) -> StoredTable:
    """Return the latest-version table, partitioned by planned start month and outage ID hash."""
    raw_ddl = get_schema_ddl(
        "outage_detail", *VERSION_KEY, "endtime", "outagestatuscode"
    )
    schema = f"{raw_ddl}, lastchanged timestamp_ntz"
    start_month = F.zeroifnull(month_index(parse_timestamp(F.col("starttime"))))
    partition_expr = start_month * BUCKETS_PER_MONTH + F.pmod(
        F.xxhash64("outageid"), F.lit(BUCKETS_PER_MONTH)
    )
    return StoredTable(folder / "outage_versions", schema, partition_expr)


def merge_outage_records(
    table: StoredTable, delivery: BatchId, records: DataFrame
) -> None:
    """Upsert raw outage records. A late-arriving older version never overwrites a newer one."""
    versions = records.withColumn("lastchanged", parse_timestamp(F.col("lastchanged")))
    table.merge(delivery, _get_latest_versions(versions), _get_latest_versions)


def upsert_daily_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new demand records in one batch per publication year and return the daily means."""
    folder = resolve_output_location(spark, output_dir)
    columns = ("settlementdate", "regionid", "lastchanged", *_VOLUME_COLUMNS)
    year = F.zeroifnull(F.year("lastchanged"))
    land_new_rows(data_dir, "region_summary", columns, folder / "inbox", year)
    table = get_demand_totals_table(folder)
    schema = get_schema_ddl("region_summary", *columns)
    _apply_pending_batches(table, folder / "inbox", schema, merge_demand_records)
    return read_daily_demand(table)


def get_demand_totals_table(folder: Location) -> StoredTable:
    """Return the table of counts and sums per day and region.

    Unlike means, these are additive, so late rows can be merged in directly.
    """
    total_fields = (
        f"{name} {data_type}" for name, data_type in _DEMAND_TOTAL_TYPES.items()
    )
    schema = ", ".join(["obs_date date", "regionid string", *total_fields])
    return StoredTable(folder / "daily_demand", schema, F.year("obs_date"))


def merge_demand_records(
    table: StoredTable, delivery: BatchId, records: DataFrame
) -> None:
    """Merge raw demand records into the daily totals, rewriting only affected year partitions."""
    daily_totals = (
        select_valid_records(records, _VOLUME_COLUMNS)
        .groupBy(day_of("settlementdate").alias("obs_date"), "regionid")
        .agg(
            F.expr("count(*) AS row_count"),
            *(F.count(name).alias(f"{name}_count") for name in _VOLUME_COLUMNS),
            *(F.sum(name).alias(f"{name}_sum") for name in _VOLUME_COLUMNS),
        )
    )
    table.merge(delivery, daily_totals, _merge_daily_totals)


def read_daily_demand(table: StoredTable) -> DataFrame:
    """Return the record count, mean demand and mean available generation per day and region."""
    mean_exprs = (
        f"try_divide({name}_sum, {name}_count) AS {name}" for name in _VOLUME_COLUMNS
    )
    return table.read().selectExpr(*DAY_KEYS, "row_count", *mean_exprs)


def _apply_pending_batches(
    table: StoredTable,
    inbox: Location,
    schema: str,
    merge_batch: Callable[[StoredTable, BatchId, DataFrame], None],
) -> None:
    for batch_id, batch_dir in enumerate(list_landed_batches(inbox)):
        if not table.has(batch_id):
            merge_batch(table, batch_id, batch_dir.read_parquet(schema))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*VERSION_ORDER)).alias("latest")
    return versions.groupBy(*VERSION_KEY).agg(latest).select(*VERSION_KEY, "latest.*")


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy(*DAY_KEYS).agg(
        *(F.sum(name).alias(name) for name in _DEMAND_TOTAL_TYPES)
    )

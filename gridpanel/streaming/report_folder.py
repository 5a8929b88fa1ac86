"""Incremental sync of daily market tables as report files are added, modified and deleted.

A file's contribution cannot be removed from a mean, so each dataset stores daily sums per file,
along with the file's size and modification time. A sync compares these with the current listing,
reads only the changed files, and rewrites only the affected year partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators.reshape import union_by_name
from gridpanel.schemas import DAY_KEYS, MARKET_DATASETS, MarketDataset
from gridpanel.sources.hidden_files import read_splits, plan_text_splits
from gridpanel.sources.landing import is_in_folders
from gridpanel.sources.listing import list_subfolder_files
from gridpanel.sources.reports import (
    HEADER_LINE,
    is_csv_file,
    is_header,
    compute_daily_means,
    read_daily_sums_by_file,
)
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import OutputFolder, resolve_output_location
from gridpanel.storage.scratch import materialize, scratch_scope
from gridpanel.storage.stored_table import StoredTable

# Partition of the sums table that holds the manifest: one row with a null date per processed file.
_MANIFEST_PARTITION = 0

_FILE_VERSION_COLUMNS = ("file_path", "size_bytes", "modified_ns")
_DAILY_SCHEMA = "obs_date date, regionid string, record_count bigint"


def sync_market_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the stored daily market tables with the report files currently in a folder.

    The resulting tables match the output of the three daily jobs on the same files. A file counts
    as modified if its size or modification time has changed; syncing an unchanged folder is a
    no-op. An interrupted sync is completed by the next one. Each dataset's ``skipped_files`` lists
    the invalid files. Returns each dataset's main measure; ``get_daily_table`` has all measures.
    """
    output_root = resolve_output_location(spark, output_dir)
    with scratch_scope():
        files = list_subfolder_files(
            Location(spark, data_dir), [ds.name for ds in MARKET_DATASETS]
        )
        for dataset in MARKET_DATASETS:
            _sync_dataset(files, data_dir, output_root, dataset)
    daily_by_dataset = {
        dataset: get_daily_table(output_root, dataset).read()
        for dataset in MARKET_DATASETS
    }
    return union_by_name(
        daily_df.selectExpr(
            f"'{dataset.name}' AS dataset",
            *DAY_KEYS,
            "record_count",
            f"{dataset.main_measure} AS mean_value",
        )
        for dataset, daily_df in daily_by_dataset.items()
    )


def get_daily_table(output_root: Location, dataset: MarketDataset) -> StoredTable:
    """Return a dataset's table of record counts and means per day and region, partitioned by year."""
    means_ddl = ", ".join(f"{measure} double" for measure in dataset.daily_measures)
    return StoredTable(
        output_root / dataset.table / "daily",
        f"{_DAILY_SCHEMA}, {means_ddl}",
        F.year("obs_date"),
    )


def _get_sums_table(output_root: Location, dataset: MarketDataset) -> StoredTable:
    file_ddl = "file_path string, size_bytes bigint, modified_ns bigint, verdict string"
    totals_ddl = ", ".join(
        f"sum_{m} double, count_{m} bigint" for m in dataset.daily_measures
    )
    location = output_root / dataset.table / "file_sums"
    return StoredTable(
        location, f"{file_ddl}, {_DAILY_SCHEMA}, {totals_ddl}", F.year("obs_date")
    )


def _sync_dataset(
    files: DataFrame, data_dir: str, output_root: Location, dataset: MarketDataset
) -> None:
    sums_table = _get_sums_table(output_root, dataset)
    _refresh_daily_table(sums_table, output_root, dataset)
    current_files = files.filter(is_in_folders(dataset.name) & is_csv_file()).select(
        *_FILE_VERSION_COLUMNS
    )
    known_files = sums_table.read([_MANIFEST_PARTITION]).select(*_FILE_VERSION_COLUMNS)
    added = materialize(current_files.subtract(known_files))
    removed = materialize(known_files.subtract(current_files))
    if added.isEmpty() and removed.isEmpty():
        return
    new_rows = _load_files(added, Location(output_root.spark, data_dir), dataset)
    stale_rows = sums_table.read().join(removed, "file_path", "left_semi")
    partitions = sums_table.parts_of(
        new_rows.select("obs_date").union(stale_rows.select("obs_date"))
    )
    unchanged_rows = sums_table.read(partitions).join(removed, "file_path", "left_anti")
    sums_table.replace(
        sums_table.next_number,
        partitions,
        unchanged_rows.unionByName(new_rows).hint("rebalance"),
    )
    _refresh_daily_table(sums_table, output_root, dataset)


def _load_files(
    files: DataFrame, folder: Location, dataset: MarketDataset
) -> DataFrame:
    """Return daily sums for valid files, plus a manifest row (version and verdict) for every file."""
    splits = plan_text_splits(files)
    header_splits = splits.filter("start = 0").withColumn("end", F.col("size_bytes"))
    first_lines = read_splits(folder, header_splits, HEADER_LINE).withColumnRenamed(
        "place", "line_no"
    )
    lines = union_by_name(
        [first_lines.filter(is_header()), read_splits(folder, splits)]
    )
    sums, skipped = read_daily_sums_by_file(
        lines.select("file_path", "line_no", "line_text"), dataset
    )
    verdict = F.expr("IF(size_bytes = 0, 'no_header', coalesce(verdict, 'accepted'))")
    manifest = files.join(skipped, "file_path", "left").withColumn("verdict", verdict)
    return union_by_name([manifest, sums])


def _refresh_daily_table(
    sums_table: StoredTable, output_root: Location, dataset: MarketDataset
) -> None:
    """Apply the sums table's latest batch to the daily table, unless it is already applied."""
    daily_table = get_daily_table(output_root, dataset)
    batch_id = sums_table.next_number - 1
    if daily_table.has(batch_id):
        return
    skipped = (
        sums_table.read([_MANIFEST_PARTITION])
        .filter("verdict != 'accepted'")
        .select("file_path", "verdict")
    )
    OutputFolder(output_root.spark, (output_root / dataset.table).path).report(
        "skipped_files", skipped
    )
    years = [
        partition
        for partition in sums_table.last_parts
        if partition != _MANIFEST_PARTITION
    ]
    daily_table.replace(
        batch_id, years, compute_daily_means(sums_table.read(years), dataset)
    )

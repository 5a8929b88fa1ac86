"""Extract downloaded reports into the per-dataset directories that the market jobs read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.csv_fields import parse_text_fields
from gridpanel.functions.text import base_name
from gridpanel.operators.reshape import union_by_name
from gridpanel.plans.ingest.archives import FORECAST_DATASETS
from gridpanel.schemas import MARKET_DATASETS
from gridpanel.sources.archives import (
    corrupt_archives,
    list_members,
    select_archive_files,
    filter_valid_members,
    unpack_members,
)
from gridpanel.sources.listing import list_files, list_subfolder_files
from gridpanel.sources.reports import is_record
from gridpanel.storage.files import Location, OwnedFolder
from gridpanel.storage.outputs import OutputFolder
from gridpanel.storage.scratch import materialize, scratch_scope

DATASETS = (*(dataset.name for dataset in MARKET_DATASETS), *FORECAST_DATASETS)

_MAX_STEM_LENGTH = 120


def sort_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract reports from all ZIP files under ``data_dir`` by dataset and return their statuses.

    The dataset is read from each report's header, so archive and member names do not matter. Each
    ``filed`` member is copied byte for byte to its own file in the dataset's output subdirectory,
    where the daily market jobs can read it. Members with an unrecognised dataset are ``unknown``,
    and any corruption marks the whole archive ``corrupt``. For duplicate paths within an archive,
    the last member is kept. ``filed_reports`` records each member's destination.

    Reruns leave up-to-date files unchanged and never delete reports. Orphaned files, which no
    longer appear in any input archive, are listed in ``unaccounted_reports``.
    """
    out = OutputFolder(spark, output_dir)
    downloads = Location(spark, data_dir)
    with scratch_scope():
        archives = select_archive_files(list_files(downloads), downloads)
        inventory = materialize(list_members(archives))
        members = materialize(_classify_members(filter_valid_members(inventory)))
        extracted = _extract_members_by_dataset(
            archives, members.filter("verdict = 'filed'"), out
        )
        unknown = out.report("unknown_members", members.filter("verdict = 'unknown'"))
        corrupt = out.report("corrupt_archives", corrupt_archives(inventory))
        existing = list_subfolder_files(out.location, DATASETS).selectExpr(
            "file_path AS file_name"
        )
        out.report(
            "unaccounted_reports", existing.join(extracted, "file_name", "left_anti")
        )
    corrupt_status = corrupt.selectExpr(
        "archive_name", "'' AS member_path", "'corrupt' AS verdict"
    )
    return union_by_name([extracted, unknown, corrupt_status]).selectExpr(
        "archive_name AS zip_name",
        "member_path",
        "verdict",
        "dataset",
        "record_count",
        "sha256",
    )


def _classify_members(members: DataFrame) -> DataFrame:
    header_dataset = F.expr(
        f"concat_ws('', slice({parse_text_fields('header')}, 2, 2))"
    )
    dataset = F.when(is_record("I", "header"), header_dataset).alias("dataset")
    metadata = F.struct("member_no", dataset, "record_count", "size_bytes", "sha256")
    deduplicated = members.groupBy("archive_name", "member_path").agg(
        F.max(metadata).alias("last")
    )
    status = F.when(F.col("last.dataset").isin(*DATASETS), "filed").otherwise("unknown")
    return deduplicated.select(
        "member_path", "archive_name", "last.*", status.alias("verdict")
    )


def _extract_members_by_dataset(
    archives: DataFrame, members: DataFrame, out: OutputFolder
) -> DataFrame:
    for dataset in DATASETS:
        (out.location / dataset).make_folder()
    targets = members.withColumn("file_name", _build_file_name())
    requests = targets.groupBy("archive_name").agg(
        F.expr("collect_list(struct(*)) AS wanted")
    )
    to_extract = materialize(archives.join(requests, "archive_name"))
    staging_dir = OwnedFolder(out.location, "_drafts")
    try:
        return out.write(
            "filed_reports", unpack_members(to_extract, out.location, staging_dir)
        )
    finally:
        staging_dir.remove()


def _build_file_name() -> Column:
    """Build a portable, non-hidden file name, made unique by a hash of the member's source path."""
    sanitized = F.regexp_replace(
        base_name("member_path"), r"\A[^A-Za-z0-9]+|\.\w+\z|[^\w.-]", ""
    )
    key = F.concat_ws("/", F.length("archive_name"), "archive_name", "member_path")
    stem = F.substring(sanitized, 1, _MAX_STEM_LENGTH)
    digest = F.substring(F.sha2(key, 256), 1, 24)
    return F.format_string("%s/%s-%s.csv", "dataset", stem, digest)

"""Jobs that find missing ZIP archives and read, extract and audit the downloaded ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.functions.text import base_name
from gridpanel.functions.times import day_of, month_label
from gridpanel.operators.reshape import create_literal_df
from gridpanel.period import Period
from gridpanel.schemas import MARKET_DATASETS
from gridpanel.sources.archives import (
    MEMBER_SCHEMA,
    explode_chunk_lines,
    corrupt_archives,
    batch_by_source_file,
    list_members,
    exclude_known_archives,
    original_archive_name,
    read_archives,
    read_member_chunks,
    filter_valid_members,
    unpack_members,
)
from gridpanel.sources.landing import scan_raw_files
from gridpanel.sources.reports import (
    column_names,
    declared_line_count,
    is_header,
    is_record,
    market_layout,
    parse_market_records,
)
from gridpanel.storage.files import Location, OwnedFolder
from gridpanel.storage.outputs import OutputFolder, resolve_output_location
from gridpanel.storage.scratch import Lookup, materialize, scratch_scope
from gridpanel.storage.stored_table import StoredTable

ARCHIVE_PREFIX = "PUBLIC_DVD_"
ARCHIVE_PERIOD = Period(date(2018, 1, 1), date(2024, 7, 31))

# Forecast datasets are archived but not loaded. In archive names they have a "_D" suffix.
FORECAST_DATASETS = (
    "PREDISPATCHPRICE",
    "PREDISPATCHPRICESENSITIVITIE",
    "PREDISPATCHREGIONSUM",
)

# Number of source files per extraction batch. Progress is committed after each batch.
FILES_PER_COMMIT = 4_000

_MEMBER_KEYS = ["archive_name", "member_no"]
_FILE_SCHEMA = (
    "file_name string, archive_name string, member_path string, member_no int, "
    "size_bytes bigint, sha256 string"
)


def missing_archive_months(
    spark: SparkSession, data_dir: str, period: Period = ARCHIVE_PERIOD
) -> DataFrame:
    """Return the months with no archive for each dataset. Checks names only, not contents."""
    labels = {dataset.name: dataset.name for dataset in MARKET_DATASETS}
    labels |= {name: f"{name}_D" for name in FORECAST_DATASETS}
    datasets = create_literal_df(spark, labels.items(), "dataset string, label string")
    expected = datasets.select("*", F.explode(period.months()).alias("month")).select(
        "dataset",
        month_label("month").alias("month_label"),
        F.expr("concat(label, date_format(month, '_yyyyMM')) AS stem"),
    )
    stem_pattern = rf"\A{ARCHIVE_PREFIX}([A-Z_]+_\d{{6}})010000"
    archives = read_archives(spark, data_dir)
    existing = archives.select(
        F.regexp_extract(original_archive_name(archives), stem_pattern, 1)
    )
    return expected.join(existing.toDF("stem").distinct(), "stem", "left_anti").drop(
        "stem"
    )


def read_zipped_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily mean prices and demand per region in a single scan of the archives.

    Records are pre-aggregated per member so that a malformed member can be excluded entirely.
    Malformed members and corrupt archives are reported in ``skipped_inputs``.
    """
    names = "|".join(dataset.name for dataset in MARKET_DATASETS)
    archives = read_archives(spark, data_dir)
    dataset = F.regexp_extract(
        original_archive_name(archives), rf"\A{ARCHIVE_PREFIX}({names})_", 1
    )
    chunks = read_member_chunks(archives.filter(dataset != ""))
    # Parsing costs far more than decompression, so spread a large archive's chunks across tasks.
    repartitioned = chunks.repartition(*_MEMBER_KEYS, "first_line_no")
    sums = materialize(
        _aggregate_daily_by_member(repartitioned.withColumn("dataset", dataset))
    )
    errors = (
        sums.filter("fault IS NOT NULL")
        .select(*_MEMBER_KEYS, "member_path", "fault")
        .distinct()
    )
    corrupt = errors.filter("member_no IS NULL")
    malformed = errors.join(corrupt.select("archive_name"), "archive_name", "left_anti")
    skipped = OutputFolder(spark, output_dir).report(
        "skipped_inputs", corrupt.union(malformed)
    )
    return (
        sums.filter(
            "obs_date IS NOT NULL AND regionid IS NOT NULL AND record_count > 0"
        )
        .join(skipped.filter("member_no IS NULL"), "archive_name", "left_anti")
        .join(skipped, _MEMBER_KEYS, "left_anti")
        .groupBy("dataset", "obs_date", "regionid")
        .agg(
            F.expr("sum(record_count) AS record_count"),
            F.expr("try_divide(sum(value_sum), sum(value_count)) AS mean_value"),
        )
    )


def extract_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract CSV members into the flat ``reports`` directory and return the file manifest.

    Members are deduplicated by base name, keeping the greatest archive name, then the greatest
    path. Two checkpoint tables, updated per batch, track scanned archives and extracted files.
    A rerun scans only new archives and resumes any interrupted extraction without rewriting
    completed files. Corrupt archives are reported in ``corrupt_archives``.
    """
    out = OutputFolder(spark, output_dir)
    scanned = StoredTable(out.location / "examined_archives", MEMBER_SCHEMA)
    manifest = StoredTable(out.location / "written_files", _FILE_SCHEMA)
    batches = batch_by_source_file(read_archives(spark, data_dir), FILES_PER_COMMIT)
    for batch in batches:
        with scratch_scope():
            unscanned = (
                exclude_known_archives(batch, scanned.read())
                if scanned.folders
                else batch
            )
            scanned.append(scanned.next_number, list_members(unscanned).drop("header"))
    out.report("corrupt_archives", corrupt_archives(scanned.read()))

    members = filter_valid_members(scanned.read())
    deduplicated = _deduplicate_members(
        members.withColumn("file_name", base_name("member_path"))
    )
    pending = deduplicated.join(manifest.read(), _MEMBER_KEYS, "left_anti")
    requests = pending.groupBy("archive_name").agg(
        F.expr("collect_list(struct(*)) AS wanted")
    )
    for batch in batches:
        _extract_archive_group(batch, requests, out.location, manifest)
    return _deduplicate_members(manifest.read()).drop("member_no")


def audit_extracted_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the archives, then read back and validate every extracted report.

    A checksum only verifies that a member matches what was archived; ``footer_ok`` verifies that
    the report was complete at that point. Empty files have no lines, so they fail both the header
    and footer checks.
    """
    location = resolve_output_location(spark, output_dir)
    manifest = extract_archives(spark, data_dir, location.path)
    lines = scan_raw_files(location / "reports", ["*"])
    file_stats = lines.groupBy(F.col("file_path").alias("file_name")).agg(
        F.count("*").alias("line_count"),
        F.count_if(is_record("D")).alias("record_count"),
        F.bool_or(is_header()).alias("has_header"),
        (F.max_by(declared_line_count(), "line_no") == F.count("*")).alias("footer_ok"),
    )
    file_error = F.raise_error(
        F.concat("file_name", F.lit(" was unpacked, but is gone or empty"))
    )
    line_count = F.coalesce("line_count", F.when(F.col("size_bytes") > 0, file_error))
    audit = manifest.join(file_stats, "file_name", "left").withColumn(
        "line_count", line_count
    )
    return (
        audit.select("file_name", "archive_name", *file_stats.columns[1:])
        .fillna(0)
        .fillna(False)
    )


def _extract_archive_group(
    archives: DataFrame,
    requests: DataFrame,
    output_location: Location,
    manifest: StoredTable,
) -> None:
    """Extract the requested members from one batch of archives and append them to the manifest.

    A batch's requests are small enough to broadcast, which avoids shuffling the archive bytes.
    """
    staging_dir = OwnedFolder(output_location, "_drafts")
    try:
        with scratch_scope():
            batch_requests = Lookup(
                requests.join(archives, "archive_name", "left_semi")
            )
            if not batch_requests.rows.isEmpty():
                to_extract = archives.join(batch_requests.join_side, "archive_name")
                files = unpack_members(
                    to_extract, output_location / "reports", staging_dir
                )
                manifest.append(manifest.next_number, files)
    finally:
        staging_dir.remove()


def _deduplicate_members(members: DataFrame) -> DataFrame:
    max_sql = "max(struct(archive_name, member_path, member_no, size_bytes, sha256)) AS winner"
    return (
        members.groupBy("file_name")
        .agg(F.expr(max_sql))
        .select("file_name", "winner.*")
    )


def _aggregate_daily_by_member(chunks: DataFrame) -> DataFrame:
    """Count and sum each dataset's main measure by member, day and region, flagging any errors."""
    measures = sorted({dataset.main_measure for dataset in MARKET_DATASETS})
    when_clauses = " ".join(
        f"WHEN '{ds.name}' THEN {ds.main_measure}" for ds in MARKET_DATASETS
    )
    value_sql = f"IF(is_data, CASE dataset {when_clauses} END, NULL)"
    error_sql = """CASE
        WHEN member_no IS NULL THEN fault
        WHEN layout.time_at IS NULL OR layout.region_at IS NULL THEN 'missing_key'
        WHEN is_data AND too_long THEN 'long_record'
    END"""
    id_cols = ["dataset", *_MEMBER_KEYS, "member_path"]
    names = F.when(is_record("I", "header"), column_names("header"))
    with_layout = chunks.withColumn("names", names).withColumn(
        "layout", market_layout(measures)
    )
    lines = explode_chunk_lines(with_layout, *id_cols, "fault", "layout")
    return (
        parse_market_records(lines.withColumn("is_data", is_record("D")), measures)
        .withColumns({"fault": F.expr(error_sql), "obs_date": day_of("settlementdate")})
        .groupBy(*id_cols, "fault", "obs_date", "regionid")
        .agg(
            F.expr("count_if(is_data) AS record_count"),
            F.expr(f"count({value_sql}) AS value_count"),
            F.expr(f"sum({value_sql}) AS value_sum"),
        )
    )

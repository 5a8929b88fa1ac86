"""Exactly-once streaming ingestion of newly landed archives.

The stream carries only archive names. Each micro-batch reads the archive bytes in place, from the
download folder or the table's files, to avoid intermediate copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpanel.schemas import get_schema_ddl
from gridpanel.sources.archives import (
    explode_chunk_lines,
    filter_archives_by_name,
    exclude_known_archives,
    read_archives,
    read_member_chunks,
    filter_zip_rows,
)
from gridpanel.storage.files import Location
from gridpanel.storage.outputs import resolve_output_location
from gridpanel.storage.scratch import Lookup, materialize
from gridpanel.storage.stored_table import StoredTable
from gridpanel.streaming.inbox import (
    AVAILABLE_NOW_TRIGGER,
    land_rows,
    read_inbox,
    start_stream,
)

# The stored table has two partitions: an inventory of archives and their members, and the records.
_INVENTORY, _RECORDS = 0, 1

_NOTIFICATION_COLUMNS = ("archive_name", "landed_at")


def stream_ingest_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new archives in two runs, older ones first, and return all archive statuses."""
    folder = resolve_output_location(spark, output_dir)
    source = read_archives(spark, data_dir)
    inbox = folder / "inbox"
    ingested = _get_contents_table(folder).read([_INVENTORY])
    pending = materialize(
        source.select(*_NOTIFICATION_COLUMNS).join(
            ingested, "archive_name", "left_anti"
        )
    )
    midpoint = pending.selectExpr(
        "min(landed_at) + (max(landed_at) - min(landed_at)) / 2"
    )
    is_earlier = F.coalesce(F.col("landed_at") <= midpoint.scalar(), F.lit(True))
    for notifications in (pending.filter(is_earlier), pending.filter(~is_earlier)):
        if not notifications.isEmpty():
            land_rows(notifications, inbox)
            stream = read_inbox(
                inbox, get_schema_ddl("report_archives", *_NOTIFICATION_COLUMNS)
            )
            start_archive_stream(stream, folder, data_dir=data_dir).awaitTermination()
    return read_archive_statuses(folder)


def start_archive_stream(
    archives: DataFrame,
    folder: Location,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
    data_dir: str | None = None,
) -> StreamingQuery:
    """Start a query that stores data records, skipping archive names seen in earlier batches.

    If ``data_dir`` is set, the stream only needs to carry the names of archives in that folder.
    Names that are not found there are skipped and can be resent later.

    Records and inventory are built in one pass over a batch and committed atomically. If an archive
    turns out to be corrupt after some of its records were stored, the inventory excludes them.
    """
    contents_table = _get_contents_table(folder)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_archives = exclude_known_archives(
            filter_zip_rows(batch_df), contents_table.read([_INVENTORY])
        )
        if new_archives.isEmpty():
            return
        if data_dir is not None:
            new_archives = filter_archives_by_name(
                read_archives(folder.spark, data_dir), new_archives
            )
        contents_table.append(batch_id, _unpack_archives(new_archives))

    return start_stream(archives, folder, process_batch, trigger)


def read_archive_records(folder: Location) -> DataFrame:
    """Return the stored data records with their source archive, member and line number."""
    records = _drop_corrupt_archive_data(_get_contents_table(folder), [_RECORDS])
    return records.select("archive_name", "member_path", "line_no", "line_text")


def read_archive_statuses(folder: Location) -> DataFrame:
    """Return each archive's status (``loaded`` or ``corrupt``), member count and record count."""
    return (
        _drop_corrupt_archive_data(_get_contents_table(folder), [_INVENTORY, _RECORDS])
        .groupBy("archive_name")
        .agg(
            F.expr("IF(count(fault) > 0, 'corrupt', 'loaded') AS status"),
            F.expr("count(member_no) FILTER (WHERE line_no IS NULL) AS member_count"),
            F.expr("count(line_no) AS record_count"),
        )
    )


def _get_contents_table(folder: Location) -> StoredTable:
    schema = (
        "archive_name string, fault string, member_no int, member_path string, "
        "line_no bigint, line_text string"
    )
    partition_expr = F.expr(f"IF(line_no IS NULL, {_INVENTORY}, {_RECORDS})")
    return StoredTable(folder / "archive_contents", schema, partition_expr)


def _drop_corrupt_archive_data(
    contents_table: StoredTable, partitions: list[int]
) -> DataFrame:
    """Read the given partitions, dropping all rows of corrupt archives except their fault rows."""
    corrupt = contents_table.read([_INVENTORY]).filter("fault IS NOT NULL")
    corrupt_names = Lookup(corrupt.selectExpr("archive_name AS corrupt_name")).join_side
    is_corrupt_data = F.expr("archive_name = corrupt_name AND fault IS NULL")
    return contents_table.read(partitions).join(
        corrupt_names, is_corrupt_data, "left_anti"
    )


def _unpack_archives(archives: DataFrame) -> DataFrame:
    """Return one row per data record, plus an inventory row (null line) per archive and member."""
    metadata_columns = ("archive_name", "fault", "member_no", "member_path")
    roles_sql = f"""array_compact(array(
        IF(line_no IS NULL OR line_no = 1, {_INVENTORY}, NULL),
        IF(startswith(line_text, 'D,'), {_RECORDS}, NULL)
    ))"""
    lines = explode_chunk_lines(read_member_chunks(archives), *metadata_columns)
    return lines.selectExpr("*", f"explode({roles_sql}) AS role").selectExpr(
        *metadata_columns,
        *(
            f"IF(role = {_RECORDS}, {name}, NULL) AS {name}"
            for name in ("line_no", "line_text")
        ),
    )

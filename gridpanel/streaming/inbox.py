"""Landing folders (inboxes) used as streaming file sources.

Each ``start_*_stream`` function in this package takes any streaming DataFrame and returns the
running query. The ``stream_*`` and ``upsert_*`` jobs load incrementally from a source table: each
run lands the rows added since the previous run in an inbox and then processes them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from gridpanel.schemas import get_schema_ddl
from gridpanel.sources.archives import select_archive_files
from gridpanel.sources.listing import watch_files
from gridpanel.sources.tables import read_table, resolve_table_location
from gridpanel.storage.files import Location
from gridpanel.storage.scratch import materialize, scratch_scope

REPLAY_BATCHES = 3

# Process all available data and then stop. Pass {"processingTime": ...} to keep the query running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

_DELIVERY_PREFIX = "delivery-"
_SOURCES_FILE = "_sources.json"


def read_inbox(
    inbox: Location, schema: StructType | str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under a folder recursively, using an explicit schema."""
    return _create_stream_reader(inbox, schema, files_per_batch).parquet(inbox.pattern)


def read_zip_inbox(inbox: Location) -> DataFrame:
    """Stream the names of all ZIP files under a folder, relisting it on every trigger.

    Files ending in ``.zip`` must be complete, so download them with a temporary extension.
    """
    return select_archive_files(watch_files(inbox), inbox)


def deliveries(inbox: Location) -> list[Location]:
    """List the delivery folders that ``land_rows`` has written to an inbox, oldest first."""
    return [inbox / name for name in inbox.names() if name.startswith(_DELIVERY_PREFIX)]


def read_landed_rows(inbox: Location, schema: StructType | str) -> DataFrame:
    """Read all rows that have landed in an inbox so far."""
    inbox.make_folder()
    return inbox.spark.read.schema(schema).parquet(
        inbox.pattern, recursiveFileLookup=True
    )


def land_rows(
    rows: DataFrame,
    inbox: Location,
    partition_by: str | None = None,
    sources: Mapping | None = None,
) -> None:
    """Atomically write rows and a manifest of their sources to an inbox as its next delivery."""

    def write(staging_dir: Location) -> None:
        rows.write.parquet(staging_dir.path, partitionBy=partition_by)
        (staging_dir / _SOURCES_FILE).write_json(dict(sources or {}))

    inbox.publish(f"{_DELIVERY_PREFIX}{len(deliveries(inbox)):010d}", write)


def land_new_rows(
    data_dir: str,
    table: str,
    columns: Sequence[str],
    inbox: Location,
    batch_key: Column,
) -> None:
    """Land the table rows that are not yet in the inbox, partitioned by ``batch_key``.

    If files were only added to the table, just the new files are read. If files were rewritten, the
    table is diffed against the landed rows. The inbox is append-only, so ``ValueError`` is raised
    if a landed row has been deleted from the table.
    """
    source = resolve_table_location(inbox.spark, data_dir, table)
    files = _get_file_versions(source)
    past_deliveries = deliveries(inbox)
    known_files = (
        (past_deliveries[-1] / _SOURCES_FILE).read_json() if past_deliveries else {}
    )
    if past_deliveries and files == known_files:
        return
    with scratch_scope():
        rows = read_table(inbox.spark, data_dir, table)
        if (
            known_files
            and known_files.items() <= files.items()
            and source.path.endswith(".parquet")
        ):
            rows = rows.filter(
                F.col("_metadata.file_path").isin(
                    list(files.keys() - known_files.keys())
                )
            )
        elif known_files:
            rows = _surplus(rows.select(*columns), inbox)
        land_rows(
            rows.select(*columns, batch_key.alias("batch")), inbox, "batch", files
        )


def list_landed_batches(inbox: Location) -> list[Location]:
    """List the batch folders written by ``land_new_rows``, in processing order."""
    return [
        delivery / name
        for delivery in deliveries(inbox)
        for name in delivery.partitions("batch").values()
    ]


def assign_replay_batch(arrival_key: Column) -> Column:
    """Assign integer arrival keys, such as years, to replay batches by modulo."""
    return F.coalesce(F.pmod(arrival_key, F.lit(REPLAY_BATCHES)), F.lit(0))


def replay_table(
    data_dir: str,
    table: str,
    columns: Sequence[str],
    inbox: Location,
    arrival_key: Column,
) -> DataFrame:
    """Land a table's new rows and stream them from the inbox in several micro-batches.

    Rows with the same ``arrival_key`` land together, but the order of keys is not guaranteed.
    """
    land_new_rows(data_dir, table, columns, inbox, assign_replay_batch(arrival_key))
    schema = get_schema_ddl(table, *columns)
    file_count = len(deliveries(inbox)[-1].read_parquet(schema).inputFiles())
    return read_inbox(inbox, schema, math.ceil(file_count / REPLAY_BATCHES))


def start_stream(
    stream: DataFrame,
    folder: Location,
    process_batch: Callable[[int, DataFrame], None],
    trigger: Mapping[str, object],
) -> StreamingQuery:
    """Call ``process_batch(batch_id, batch_df)`` for each micro-batch, checkpointing in ``folder``.

    An interrupted batch is replayed with the same ID, which lets a ``StoredTable`` commit it
    exactly once. Scratch tables are cleaned up after each batch.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_id, batch_df)

    writer = stream.writeStream.option("checkpointLocation", (folder / "_stream").path)
    return writer.foreachBatch(run_batch).trigger(**trigger).start()


def _get_file_versions(table: Location) -> dict[str, str]:
    files = table.spark.read.load(table.pattern, "binaryFile", recursiveFileLookup=True)
    version_sql = "concat(length, '@', unix_micros(modificationTime))"
    return dict(files.selectExpr("_metadata.file_path", version_sql).collect())


def _surplus(rows: DataFrame, inbox: Location) -> DataFrame:
    """Return ``rows`` minus the rows already landed, preserving duplicates as in EXCEPT ALL."""
    landed = read_landed_rows(inbox, rows.schema)
    signed_rows = rows.withColumn("copies", F.lit(1)).union(
        landed.withColumn("copies", F.lit(-1))
    )
    net_counts = signed_rows.groupBy(*rows.columns).agg(F.expr("sum(copies) AS copies"))
    changes = materialize(net_counts.filter("copies != 0"))
    if not changes.filter("copies < 0").isEmpty():
        raise ValueError(
            f"rows landed in {inbox} have left their table; use a new output folder"
        )
    return changes.withColumn("copy", F.expr("explode(sequence(1L, copies))"))


def _create_stream_reader(
    inbox: Location, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    reader = inbox.spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files over a week older than the newest one, even if unprocessed.
    return reader.option("maxFileAge", "36500d")

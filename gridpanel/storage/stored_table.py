"""A partitioned Parquet table with exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.operators.reshape import create_literal_df
from gridpanel.storage.files import Journal, Location, OwnedFolder

# Integer batch IDs must be increasing, so only the latest is tracked. String batch IDs may
# arrive in any order.
BatchId = int | str

_PARTITION_COLUMN = "part"

# Each time a partition gains this many directories, compact them into one if they are still small.
COMPACT_EVERY = 16
COMPACT_BELOW_BYTES = 128 * 1024 * 1024


class StoredTable:
    """A partitioned table (e.g. by month) where each batch rewrites only the affected partitions.

    A batch writes new directories, then atomically commits the active directories and applied
    batch IDs. A crash therefore leaves the last committed version readable, and a replayed batch
    is ignored. Only one writer is supported at a time. A superseded directory is retained for one
    more batch for in-flight readers, and is then deleted if this instance wrote it.

    ``part`` is a low-cardinality integer partition expression that must be constant for each key.
    """

    def __init__(self, location: Location, schema: str, part: Column | None = None):
        self._location = location
        self._schema = schema
        self._journal = Journal(location / "_versions")
        if "part_width" in self._journal.state:
            raise ValueError(
                f"{location} has the layout of version 0.1; use a new output folder"
            )
        self._part = F.lit(0) if part is None else F.zeroifnull(part)
        self._own_writes: dict[OwnedFolder, set[str]] = {}

    @property
    def deliveries(self) -> list[str]:
        """The committed string batch IDs, in commit order."""
        return self._journal.state.get("deliveries", [])

    @property
    def next_number(self) -> int:
        """The lowest integer batch ID that the table will accept."""
        return self._journal.state.get("last_number", -1) + 1

    def has(self, batch_id: BatchId) -> bool:
        if isinstance(batch_id, int):
            return batch_id < self.next_number
        return batch_id in self.deliveries

    @property
    def folders(self) -> dict[str, list[str]]:
        """The active directories of each partition, relative to the table root."""
        return self._journal.state.get("folders", {})

    @property
    def last_parts(self) -> list[int]:
        """The partitions modified by the last batch."""
        return self._journal.state.get("last_parts", [])

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``."""
        return [part for (part,) in rows.select(self._part).distinct().collect()]

    def read_last_delivery(self) -> DataFrame:
        """Read the rows written by the last batch."""
        latest_folders = (self.folders[str(part)][-1:] for part in self.last_parts)
        return self._scan([folder for folders in latest_folders for folder in folders])

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current table version, optionally restricted to the given partitions."""
        selected = self.folders if partitions is None else map(str, partitions)
        return self._scan(
            [folder for part in selected for folder in self.folders.get(part, [])]
        )

    def superseded(self) -> list[Location]:
        """List unreferenced directories left by earlier runs, for the table's owner to delete."""
        active = self._in_use()
        write_dirs = (
            name for name in self._location.names() if name.startswith("rows-")
        )
        all_folders = (
            folder
            for name in write_dirs
            for (folder,) in self._folders_of(name).values()
        )
        return [
            self._location / folder for folder in all_folders if folder not in active
        ]

    def append(self, batch_id: BatchId, rows: DataFrame) -> None:
        """Append ``rows``, unless this batch is already committed."""
        if self.has(batch_id):
            return
        added = self._store(rows)
        self._commit(
            batch_id, {part: self._compacted(part) + added[part] for part in added}
        )

    def merge(
        self,
        batch_id: BatchId,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``rows``, unless this batch is already committed.

        ``rows`` must be unique by key. ``merge_fn`` reduces existing and new rows to one per key.
        """
        if self.has(batch_id):
            return
        changed = self._store(rows)
        folders_to_merge = [
            folder
            for part in changed.keys() & self.folders.keys()
            for folder in self.folders[part] + changed[part]
        ]
        if folders_to_merge:
            changed |= self._store(merge_fn(self._scan(folders_to_merge)))
        self._commit(batch_id, changed)

    def replace(
        self, batch_id: BatchId, partitions: Iterable[int], rows: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, unless this batch is already committed."""
        if not self.has(batch_id):
            self._commit(
                batch_id, {str(part): [] for part in partitions} | self._store(rows)
            )

    def _compacted(self, part: str) -> list[str]:
        folders = self.folders.get(part, [])
        if not folders or len(folders) % COMPACT_EVERY:
            return folders
        earlier = folders[:-COMPACT_EVERY]
        recent = folders[-COMPACT_EVERY:]
        if (
            sum((self._location / folder).size_bytes() for folder in recent)
            >= COMPACT_BELOW_BYTES
        ):
            return folders
        return earlier + self._store(self._scan(recent).hint("rebalance"))[part]

    def _scan(self, folders: list[str]) -> DataFrame:
        spark = self._location.spark
        if not folders:
            return create_literal_df(spark, [], self._schema)
        paths = [(self._location / folder).pattern for folder in folders]
        return spark.read.schema(self._schema).parquet(*paths)

    def _store(self, rows: DataFrame) -> dict[str, list[str]]:
        write_dir = OwnedFolder(self._location, "rows")
        writer = rows.withColumn(_PARTITION_COLUMN, self._part).write.mode("append")
        writer.parquet(write_dir.path, partitionBy=_PARTITION_COLUMN)
        partition_folders = self._folders_of(write_dir.name)
        self._own_writes[write_dir] = {
            folder for (folder,) in partition_folders.values()
        }
        return partition_folders

    def _in_use(self) -> set[str]:
        return {folder for folders in self.folders.values() for folder in folders}

    def _folders_of(self, name: str) -> dict[str, list[str]]:
        partitions = (self._location / name).partitions(_PARTITION_COLUMN)
        return {str(part): [f"{name}/{folder}"] for part, folder in partitions.items()}

    def _commit(self, batch_id: BatchId, changed: dict[str, list[str]]) -> None:
        state = {
            "folders": self.folders | changed,
            "last_parts": sorted(map(int, changed)),
        }
        if isinstance(batch_id, int):
            state["last_number"] = batch_id
        else:
            state["deliveries"] = [*self.deliveries, batch_id]
        previously_active = self._in_use()
        self._journal.save(self._journal.state | state)
        self._reclaim(previously_active | self._in_use())

    def _reclaim(self, retained: set[str]) -> None:
        for write_dir, folders in list(self._own_writes.items()):
            if folders.isdisjoint(retained):
                write_dir.remove()
                del self._own_writes[write_dir]
                continue
            for folder in folders - retained:
                write_dir.remove(folder.removeprefix(f"{write_dir.name}/"))
            folders &= retained

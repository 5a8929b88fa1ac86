"""Intermediate tables materialized in shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.storage.files import Location, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.gridpanel.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Broadcast hash table overhead on top of the on-disk size: slots, pointers and headers.
_ROW_OVERHEAD_BYTES = 48
_VALUE_OVERHEAD_BYTES = 24

_scoped_folders: ContextVar[list[OwnedFolder]] = ContextVar("scoped_folders")


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridpanel-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create an empty directory in shared storage that is deleted on scope or application exit."""
    scratch_dir = OwnedFolder(shared_folder(spark), "scratch")
    scratch_dir.remove_at_exit()
    _scoped_folders.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created within this context on exit."""
    scratch_dirs: list[OwnedFolder] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint, but also gives the optimizer the table's actual
    size and allows column pruning downstream.
    """
    scratch_dir = create_scratch_folder(df.sparkSession)
    df.write.mode("append").parquet(scratch_dir.path)
    return scratch_dir.read_parquet(df.schema)


def materialize_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and then delete its intermediate scratch tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(materialize, step(*args, **kwargs))

    return wrapper


class Lookup:
    """The smaller side of a join, materialized once and broadcast only if within the size limit.

    Spark cannot tell in advance that a table derived from a large one is small, and would start
    shuffling the large side. Writing it uncompressed gives its actual size first. Above the limit,
    ``join_side`` hints a sort-merge join, where adaptive query execution splits skewed partitions.

    The limit applies to the hash table, which for narrow rows is many times their on-disk size.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        scratch_dir = create_scratch_folder(spark)
        writer = df.write.mode("append").option("parquet.enable.dictionary", "false")
        writer.parquet(scratch_dir.path, compression="none")
        limit_bytes = int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT_BYTES))
        )
        self.rows = scratch_dir.read_parquet(df.schema)
        self.fits_in_memory = _hash_table_fits(
            self.rows, scratch_dir.size_bytes(), limit_bytes
        )

    @property
    def join_side(self) -> DataFrame:
        return (
            F.broadcast(self.rows) if self.fits_in_memory else self.rows.hint("merge")
        )


def _hash_table_fits(rows: DataFrame, disk_bytes: int, limit_bytes: int) -> bool:
    """Check if the hash table fits. Tiny tables skip the count, as a key takes at least a byte."""
    row_overhead = _ROW_OVERHEAD_BYTES + _VALUE_OVERHEAD_BYTES * len(rows.columns)
    max_rows = (limit_bytes - disk_bytes) // row_overhead
    return max_rows >= 0 and (disk_bytes <= max_rows or rows.count() <= max_rows)

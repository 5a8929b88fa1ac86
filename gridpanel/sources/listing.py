"""List a folder's files on the executors and return them as a DataFrame.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, and hold every
path on the driver. These listings include all files and can be joined with those already loaded.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridpanel.storage.files import Location
from gridpanel.storage.scratch import materialize

# Ship this module's functions with each task, so that executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In intermediate results, a null size marks a folder that has not been listed yet.
_LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "modified_ns": pa.int64()}
)


def list_files(folder: Location) -> DataFrame:
    """Recursively snapshot a folder's files as ``(file_path, size_bytes, modified_ns)``."""
    return materialize(
        _list_files_recursively(folder.spark.range(1, numPartitions=1), folder)
    )


def list_subfolder_files(folder: Location, names: Sequence[str]) -> DataFrame:
    """Like ``list_files``, for the files directly in the named subfolders, which need not exist."""
    entries = _list_prefixes(
        folder.spark.range(1, numPartitions=1), folder, [f"{n}/" for n in names]
    )
    return materialize(entries.where("size_bytes IS NOT NULL"))


def watch_files(folder: Location) -> DataFrame:
    """Return a stream that emits a fresh, complete ``list_files`` listing on every trigger."""
    rate_reader = folder.spark.readStream.format("rate-micro-batch")
    return _list_files_recursively(
        rate_reader.options(rowsPerBatch=1, numPartitions=1).load(), folder
    )


def _list_files_recursively(seed_df: DataFrame, folder: Location) -> DataFrame:
    """List the top level in one task, then distribute its subfolders across all cores."""
    parallelism = folder.spark.sparkContext.defaultParallelism
    top_level = _list_prefixes(seed_df, folder, [""]).repartition(
        parallelism, "file_path"
    )
    return top_level.mapInArrow(
        partial(_expand_folders, uri=folder.arrow_uri(), deep=True), top_level.schema
    )


def _list_prefixes(
    seed_df: DataFrame, folder: Location, prefixes: list[str]
) -> DataFrame:
    if not folder.exists():
        raise FileNotFoundError(f"{folder} does not exist")
    null_columns = (
        F.lit(None).cast("long").alias(name) for name in _LISTING_SCHEMA.names[1:]
    )
    prefix_df = seed_df.select(
        F.explode(F.lit(prefixes)).alias("file_path"), *null_columns
    )
    list_children = partial(_expand_folders, uri=folder.arrow_uri(), deep=False)
    return prefix_df.mapInArrow(list_children, from_arrow_schema(_LISTING_SCHEMA))


def _expand_folders(
    batches: Iterator[pa.RecordBatch], uri: str, deep: bool
) -> Iterator[pa.RecordBatch]:
    file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(_LISTING_SCHEMA)
        prefixes = batch["file_path"].filter(batch["size_bytes"].is_null()).to_pylist()
        while prefixes:
            prefix, entries = prefixes.pop(), []
            selector = pyarrow.fs.FileSelector(f"{root}/{prefix}", allow_not_found=True)
            for info in file_system.get_file_info(selector):
                path = prefix + info.base_name
                if info.is_file:
                    entries.append(
                        dict(
                            zip(_LISTING_SCHEMA.names, (path, info.size, info.mtime_ns))
                        )
                    )
                elif info.type == pyarrow.fs.FileType.Directory and deep:
                    prefixes.append(f"{path}/")
                elif info.type == pyarrow.fs.FileType.Directory:
                    entries.append({"file_path": f"{path}/"})
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)

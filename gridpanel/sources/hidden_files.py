"""Read text files by path, including names starting with ``_`` or ``.``, which Spark skips."""

from __future__ import annotations

import codecs
import io
import sys
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gridpanel.operators.parallel import plan_file_splits
from gridpanel.operators.reshape import create_literal_df
from gridpanel.storage.files import Location

# Ship this module's functions with each task, so that executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 16 << 20
_BUFFER_BYTES = 1 << 20


def read_hidden_files(folder: Location, sizes: Mapping[str, int]) -> DataFrame:
    """Read ``(file_path, split_start, line_text)`` from files with the given paths and sizes."""
    files = create_literal_df(
        folder.spark, sizes.items(), "file_path string, size_bytes long"
    )
    return read_splits(folder, plan_text_splits(files)).drop("place")


def plan_text_splits(files: DataFrame) -> DataFrame:
    """Plan input splits for ``read_splits`` from a ``(file_path, size_bytes)`` listing."""
    return plan_file_splits(files.select("file_path", "size_bytes"), SPLIT_BYTES)


def read_splits(
    folder: Location, splits: DataFrame, max_lines: int | None = None
) -> DataFrame:
    """Read splits as ``(file_path, split_start, place, line_text)``.

    As in Spark's readers, a split yields the lines that start in it, in order. ``place`` is the
    line's 1-based position within its split.
    """
    folder_uri = folder.arrow_uri()
    return splits.mapInArrow(
        lambda batches: _read_splits(batches, folder_uri, max_lines),
        "file_path string, split_start long, place long, line_text string",
    )


def _read_splits(
    batches: Iterator[pa.RecordBatch], folder_uri: str, max_lines: int | None
) -> Iterator[pa.RecordBatch]:
    file_system, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    for split in (split for batch in batches for split in batch.to_pylist()):
        path = f"{folder}/{split['file_path']}"
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            lines = list(
                islice(
                    _lines_starting_in(file, split["start"], split["end"]), max_lines
                )
            )
        if lines:
            yield pa.record_batch(
                {
                    "file_path": [split["file_path"]] * len(lines),
                    "split_start": [split["start"]] * len(lines),
                    "place": range(1, len(lines) + 1),
                    "line_text": lines,
                }
            )


def _lines_starting_in(file: io.BufferedReader, start: int, end: int) -> Iterator[str]:
    position = file.seek(start - 1) + len(file.readline()) if start else 0
    while position < end and (line := file.readline()):
        content = line if position else line.removeprefix(codecs.BOM_UTF8)
        yield content.removesuffix(b"\n").decode(errors="replace")
        position += len(line)

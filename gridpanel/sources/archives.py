"""Read ZIP archives of reports on the executors.

An archive is a row with an ``archive_name``, and either its ``zip_bytes`` or the ``zip_uri`` and
``size_bytes`` of its file. Files are read directly from storage, so they can be any size, and the
members of a large file are split across tasks. Python only decompresses, one chunk at a time, so
memory does not grow with the uncompressed size; line splitting and parsing stay in Spark.

An archive with any damaged member is treated as corrupt. Each task that processes an archive emits
one status row with null member columns, whose ``fault`` holds the error it found, if any.
"""

from __future__ import annotations

import hashlib
import io
import math
import shutil
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridpanel.functions.text import base_name
from gridpanel.operators.parallel import plan_file_splits
from gridpanel.schemas import get_schema_ddl
from gridpanel.sources.listing import list_files
from gridpanel.storage.files import Location
from gridpanel.storage.scratch import Lookup

# Ship this module's functions with each task, so that executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20
# Each task decompresses the members that start within a byte range of this size.
SPLIT_BYTES = 32 << 20
_BATCH_BYTES = 16 << 20

MEMBER_SCHEMA = (
    "archive_name string, fault string, member_no int, member_path string, "
    "size_bytes bigint, sha256 string"
)
_INVENTORY_SCHEMA = f"{MEMBER_SCHEMA}, header string, record_count bigint"
_CHUNK_SCHEMA = (
    "archive_name string, fault string, member_no int, member_path string, "
    "header string, first_line_no bigint, text string"
)


class StorageReadError(RuntimeError):
    """A storage read failed. This does not imply a corrupt archive, so the task is retried."""


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``.zip`` rows of ``report_archives.parquet`` or, without it, the folder's ZIP files."""
    folder = Location(spark, data_dir)
    table = folder / "report_archives.parquet"
    if table.exists():
        return filter_zip_rows(table.read_parquet(get_schema_ddl("report_archives")))
    return select_archive_files(list_files(folder), folder)


def select_archive_files(files: DataFrame, folder: Location) -> DataFrame:
    """Select the ZIP files in a folder listing, using each relative path as the archive name."""
    encoded_path = "replace(replace(url_encode(file_path), '+', '%20'), '%2F', '/')"
    mtime_utc = (
        "timestampadd(MICROSECOND, modified_ns DIV 1000, TIMESTAMP_NTZ '1970-01-01')"
    )
    archives = files.select(
        F.col("file_path").alias("archive_name"),
        F.expr(f"{mtime_utc} AS landed_at"),
        F.concat(F.lit(f"{folder.arrow_uri()}/"), F.expr(encoded_path)).alias(
            "zip_uri"
        ),
        "size_bytes",
    )
    return filter_zip_rows(archives)


def original_archive_name(archives: DataFrame) -> Column:
    """Return the published name. For files, strip the folder and a leading ``_`` or ``.``."""
    if _has_zip_bytes(archives):
        return F.col("archive_name")
    return F.regexp_replace(base_name("archive_name"), r"\A[_.]", "")


def with_zip_bytes(archives: DataFrame) -> DataFrame:
    """Load archives as ``report_archives`` rows, which are limited to 2 GB each."""
    if _has_zip_bytes(archives):
        return archives
    first_splits = _plan_archive_splits(archives, "archive_name", "landed_at").where(
        "share.start = 0"
    )
    return _flat_map(
        first_splits,
        _load_archive_bytes,
        StructType.fromDDL(get_schema_ddl("report_archives")),
    )


def batch_by_source_file(archives: DataFrame, files_per_batch: int) -> list[DataFrame]:
    """Batch ``read_archives`` output by source file, so each batch reads only its own files."""
    if _has_zip_bytes(archives):
        source_col = "_metadata.file_path"
        num_files = len(archives.inputFiles())
    else:
        source_col = "zip_uri"
        num_files = archives.count()
    num_batches = max(math.ceil(num_files / files_per_batch), 1)
    batch_id = F.pmod(F.xxhash64(source_col), F.lit(num_batches))
    return [archives.where(batch_id == index) for index in range(num_batches)]


def filter_archives_by_name(archives: DataFrame, names: DataFrame) -> DataFrame:
    """Filter ``read_archives`` output by name. For a table, prune files without a match."""
    name_lookup = Lookup(names.select("archive_name").distinct()).join_side
    if _has_zip_bytes(archives):
        sources = archives.select("archive_name", "_metadata.file_path")
        files = (
            sources.join(name_lookup, "archive_name", "left_semi")
            .select("file_path")
            .distinct()
        )
        paths = [path for (path,) in files.collect()]
        archives = archives.where(F.col("_metadata.file_path").isin(paths))
    return archives.join(name_lookup, "archive_name", "left_semi")


def exclude_known_archives(archives: DataFrame, known_archives: DataFrame) -> DataFrame:
    """Return the archives whose name is not in ``known_archives``.

    The anti join runs on names alone, so a large history does not cause a shuffle of the ZIP bytes.
    """
    new_names = archives.select("archive_name").join(
        known_archives, "archive_name", "left_anti"
    )
    return archives.join(Lookup(new_names).join_side, "archive_name", "left_semi")


def filter_zip_rows(archives: DataFrame) -> DataFrame:
    """Keep the rows whose ``archive_name`` ends in ``.zip``."""
    return archives.where("endswith(archive_name, '.zip')")


def list_members(archives: DataFrame) -> DataFrame:
    """Return the archive status rows, plus one metadata row for each CSV member.

    A member's row has its size, SHA-256, second line as ``header``, and data record count.
    """
    read = partial(_read_archive, read=partial(_read_member_metadata, size=CHUNK_BYTES))
    return _flat_map(
        _plan_archive_splits(archives, "archive_name"),
        read,
        StructType.fromDDL(_INVENTORY_SCHEMA),
    )


def corrupt_archives(inventory: DataFrame) -> DataFrame:
    """Return each corrupt archive in ``list_members`` output, with one ``fault``."""
    errors = inventory.where("fault IS NOT NULL")
    return errors.groupBy("archive_name").agg(F.expr("min(fault) AS fault"))


def filter_valid_members(inventory: DataFrame) -> DataFrame:
    """Return the member rows in ``list_members`` output, excluding corrupt archives."""
    members = inventory.where("member_no IS NOT NULL")
    return members.join(corrupt_archives(inventory), "archive_name", "left_anti")


def read_member_chunks(archives: DataFrame) -> DataFrame:
    """Return the archive status rows, plus each CSV member's text in chunks of whole lines.

    Every chunk carries its member's second line as ``header``, so it can be parsed independently.
    Members are decompressed in a single pass, so a corrupt archive may still emit chunks, which
    the caller must drop.
    """
    read = partial(_read_archive, read=partial(_iter_member_chunks, size=CHUNK_BYTES))
    return _flat_map(
        _plan_archive_splits(archives, "archive_name"),
        read,
        StructType.fromDDL(_CHUNK_SCHEMA),
    )


def explode_chunk_lines(chunks: DataFrame, *columns: str) -> DataFrame:
    """Explode chunks to ``columns``, ``line_no`` and ``line_text``. Null text yields one row."""
    lines = chunks.selectExpr(
        *columns,
        "first_line_no",
        r"posexplode_outer(split(text, '\n')) AS (place, line_text)",
    )
    return lines.selectExpr(*columns, "first_line_no + place AS line_no", "line_text")


def unpack_members(
    requests: DataFrame, folder: Location, staging_dir: Location
) -> DataFrame:
    """Lazily extract members into a folder, returning one row per completed request.

    ``requests`` are archives with ``wanted``, an array of structs with a ``member_no`` and the
    output's ``file_name``, ``size_bytes`` and ``sha256``. Files are written to ``staging_dir`` and
    moved when complete, and those that already match are skipped, so tasks are idempotent.
    """
    folder.make_folder()
    extract = partial(
        _extract_split,
        folder_uri=folder.arrow_uri(),
        drafts_uri=staging_dir.arrow_uri(),
    )
    request_schema = requests.schema["wanted"].dataType.elementType
    return _flat_map(_plan_archive_splits(requests, "wanted"), extract, request_schema)


def _has_zip_bytes(archives: DataFrame) -> bool:
    return "zip_bytes" in archives.columns


def _plan_archive_splits(archives: DataFrame, *columns: str) -> DataFrame:
    """Return one row per input split: a ``share`` struct describing it, then the given columns."""
    if _has_zip_bytes(archives):
        return archives.select(F.struct("zip_bytes").alias("share"), *columns)
    split_col = F.struct("zip_uri", "size_bytes", "start", "end").alias("share")
    return plan_file_splits(archives, SPLIT_BYTES).select(split_col, *columns)


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[dict]], schema: StructType
) -> DataFrame:
    """Call ``func`` with each row's column values and emit its rows in size-bounded batches."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                for row in func(*(value.as_py() for value in values)):
                    buffer.append(row)
                    buffer_bytes += sum(map(sys.getsizeof, row.values()))
                    if buffer_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


class _InPlace(io.RawIOBase):
    """Seekable reader that distinguishes a corrupt archive's bad offsets from storage errors."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("an offset lies before the start of the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._size - self._position, 0)
        read_size = remaining if size < 0 else min(size, remaining)
        try:
            chunk = self._file.read_at(read_size, self._position) if read_size else b""
        except OSError as error:
            raise StorageReadError(error) from error
        self._position += len(chunk)
        return chunk


@contextmanager
def _open_archive(share: dict) -> Iterator[io.IOBase]:
    if "zip_bytes" in share:
        yield io.BytesIO(share["zip_bytes"])
        return
    file_system, path = pyarrow.fs.FileSystem.from_uri(share["zip_uri"])
    with file_system.open_input_file(path) as file:
        yield _InPlace(file)


def _get_split_members(
    archive: zipfile.ZipFile, share: dict
) -> dict[int, zipfile.ZipInfo]:
    """Return a split's members by index. Offsets outside the file map to the nearest split."""
    members = dict(enumerate(archive.infolist()))
    if "zip_bytes" in share:
        return members
    start = share["start"] or -math.inf
    end = share["end"] if share["end"] < share["size_bytes"] else math.inf
    return {
        index: info
        for index, info in members.items()
        if start <= info.header_offset < end
    }


def _load_archive_bytes(share: dict, name: str, landed_at: datetime) -> Iterator[dict]:
    with _open_archive(share) as file:
        yield {"archive_name": name, "landed_at": landed_at, "zip_bytes": file.read()}


def _read_archive(
    share: dict, name: str, read: Callable[[io.BufferedIOBase], Iterable[dict]]
) -> Iterator[dict]:
    """Yield the rows from ``read`` for each CSV member in the split, then the status row.

    Every member is read to EOF to verify its checksum. Each decompressor raises its own exception
    types, so anything but a memory or storage error is recorded in ``fault``.
    """
    status_row = {"archive_name": name}
    with _open_archive(share) as file:
        try:
            archive = zipfile.ZipFile(file)
            for index, member in _get_split_members(archive, share).items():
                with archive.open(member) as stream:
                    if member.filename.lower().endswith(".csv"):
                        keys = status_row | {
                            "member_no": index,
                            "member_path": member.filename,
                        }
                        yield from (keys | row for row in read(stream))
                    while stream.read(CHUNK_BYTES):
                        pass
        except (MemoryError, StorageReadError):
            raise
        except Exception as error:
            status_row["fault"] = f"{type(error).__name__}: {error}"
    yield status_row


def _read_member_metadata(stream: io.BufferedIOBase, size: int) -> Iterator[dict]:
    digest = hashlib.sha256()
    num_bytes = 0
    num_records = 0
    header_parts, line_no, last_bytes = [], 1, b"\n"
    while chunk := stream.read(size):
        digest.update(chunk)
        num_bytes += len(chunk)
        num_records += (last_bytes + chunk).count(b"\nD,")
        last_bytes = (last_bytes + chunk[-2:])[-2:]
        if line_no <= 2:
            lines = chunk.split(b"\n", 2)
            header_parts += lines[2 - line_no :][:1]
            line_no += len(lines) - 1
    metadata = {
        "size_bytes": num_bytes,
        "sha256": digest.hexdigest(),
        "record_count": num_records,
    }
    yield metadata | {"header": _decode(b"".join(header_parts))}


def _iter_member_chunks(stream: io.BufferedIOBase, size: int) -> Iterator[dict]:
    first_line = stream.readline()
    header = stream.readline()
    chunk = first_line + header + stream.read(size) + stream.readline()
    line_no = 1
    while True:
        yield {
            "header": _decode(header),
            "first_line_no": line_no,
            "text": _decode(chunk),
        }
        line_no += chunk.count(b"\n")
        chunk = stream.read(size) + stream.readline()
        if not chunk:
            return


def _decode(lines: bytes) -> str:
    return lines.removesuffix(b"\n").decode("utf-8", errors="replace")


def _extract_split(
    share: dict, wanted: list[dict], folder_uri: str, drafts_uri: str
) -> Iterator[dict]:
    file_system, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    _, staging_dir = pyarrow.fs.FileSystem.from_uri(drafts_uri)
    with _open_archive(share) as file, zipfile.ZipFile(file) as archive:
        members = _get_split_members(archive, share)
        for request in (
            request for request in wanted if request["member_no"] in members
        ):
            path, staging_path = (
                f"{folder}/{request['file_name']}",
                f"{staging_dir}/{uuid.uuid4().hex}",
            )
            if not _is_already_extracted(file_system, path, request):
                with (
                    archive.open(members[request["member_no"]]) as source,
                    file_system.open_output_stream(
                        staging_path, compression=None
                    ) as target,
                ):
                    shutil.copyfileobj(source, target, CHUNK_BYTES)
                file_system.move(staging_path, path)
            yield request


def _is_already_extracted(
    file_system: pyarrow.fs.FileSystem, path: str, request: dict
) -> bool:
    if file_system.get_file_info(path).size != request["size_bytes"]:
        return False
    with file_system.open_input_stream(path, compression=None) as stream:
        return (
            next(_read_member_metadata(stream, CHUNK_BYTES))["sha256"]
            == request["sha256"]
        )

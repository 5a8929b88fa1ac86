"""Stage checkpointing for resumable pipeline runs."""

from __future__ import annotations

import logging
import threading
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gridpanel.storage.files import Journal, Location
from gridpanel.storage.outputs import OutputFolder

logger = logging.getLogger(__name__)


def compute_fingerprint(directory: Location, patterns: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of the matching files. Contents are not read."""
    reader = directory.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    paths = directory.any_of(patterns)
    if not paths:
        raise FileNotFoundError(f"{directory} holds none of {', '.join(patterns)}")
    files_df = reader.load(paths)
    digest_sql = (
        "concat(count(*), '/', bit_xor(xxhash64(path, length, modificationTime)))"
    )
    hidden_checksum = zlib.crc32(
        repr(sorted(directory.hidden_files(patterns).items())).encode()
    )
    return f"{files_df.selectExpr(digest_sql).first()[0]}/{hidden_checksum}"


class StageCache:
    """Stage tables built once per ``identity``, a cache key for the run's inputs and settings.

    A stage is recorded only after its table is fully written, and reused only while the table still
    has the recorded size. A new identity invalidates all stages before any table is overwritten, so
    results from different inputs are never mixed.
    """

    def __init__(self, out: OutputFolder, identity: str):
        self._out = out
        self._lock = threading.Lock()
        self._journal = Journal(out.location / "_progress")
        if self._journal.state.get("identity") != identity:
            self._journal.save({"identity": identity, "tables": {}})

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the table ``name``, calling ``build_fn`` only on a cache miss."""
        return self._stage(name, build_fn, self._out.write)

    def report(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Like ``table``, but for a report of skipped inputs."""
        return self._stage(name, build_fn, self._out.report)

    def _stage(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        write_fn: Callable[[str, DataFrame], DataFrame],
    ) -> DataFrame:
        location = self._out.location / name
        cached_entry = self._journal.state["tables"].get(name)
        if (
            cached_entry
            and location.exists()
            and location.size_bytes() == cached_entry["bytes"]
        ):
            logger.info("reusing %s", location)
            return location.read_parquet(cached_entry["schema"])
        written_df = write_fn(name, build_fn())
        new_entry = {
            "schema": written_df.schema.toDDL(),
            "bytes": location.size_bytes(),
        }
        with self._lock:
            state = self._journal.state
            self._journal.save(state | {"tables": state["tables"] | {name: new_entry}})
        return written_df

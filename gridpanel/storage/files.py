"""File utilities that work on any file system supported by Spark."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark readers treat paths as globs."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def any_of(self, patterns: Sequence[str]) -> list[str]:
        """Return reader paths for the glob patterns that have a match in this directory."""
        return [
            f"{self.pattern}/{pattern}"
            for pattern in patterns
            if self._matches(pattern)
        ]

    def hidden_files(self, patterns: Sequence[str]) -> dict[str, tuple[int, int]]:
        """Return ``{path: (size, mtime)}`` for matching hidden files (``_`` or ``.`` prefix)."""
        file_stats = {}
        for subdir, sep, name in (pattern.rpartition("/") for pattern in patterns):
            hidden_glob = f"[_.]{name}" if name.startswith("*") else name
            can_match_hidden = hidden_glob.startswith(("[_.]", "_", "."))
            statuses = (
                self._matches(f"{subdir}{sep}{hidden_glob}") if can_match_hidden else ()
            )
            for file in (status for status in statuses if status.isFile()):
                path = f"{subdir}{sep}{file.getPath().getName()}"
                file_stats[path] = file.getLen(), file.getModificationTime()
        return file_stats

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same on all nodes."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return a PyArrow-compatible URI for use on executors."""
        return self.uri().replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def parent(self) -> Location:
        file_system, path = self._resolve()
        return Location(
            self.spark, file_system.makeQualified(path).getParent().toString()
        )

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def partitions(self, column: str) -> dict[int, str]:
        """Map each value of an integer partition column to its subdirectory, sorted by value."""
        prefix = f"{column}="
        partition_dirs = (name for name in self.names() if name.startswith(prefix))
        return dict(
            sorted((int(name.removeprefix(prefix)), name) for name in partition_dirs)
        )

    def size_bytes(self) -> int:
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.pattern)

    def read_bytes(self) -> bytes:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> dict:
        return json.loads(self.read_bytes())

    def write_json(self, content: dict) -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def publish(self, name: str, write_fn: Callable[[Location], None]) -> None:
        """Atomically create a child file or directory, so readers never see a partial write.

        ``write_fn`` writes to a hidden staging path, which is then renamed. Never overwrites.
        """
        staging = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        write_fn(staging)
        file_system, path = staging._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise FileExistsError(f"{target} was written by another job")

    def _delete(self) -> None:
        file_system, path = self._resolve()
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)

    def _matches(self, pattern: str) -> Sequence:
        file_system, path = Location(self.spark, f"{self.pattern}/{pattern}")._resolve()
        return file_system.globStatus(path) or ()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Location):
    """A new, uniquely named directory that its creator can safely delete."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, (parent / self.name).path)
        self.make_folder()

    def remove_at_exit(self) -> None:
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def remove(self, subdir: str = "") -> None:
        (self / subdir)._delete()


class Journal:
    """A small JSON state persisted across restarts as numbered version files, one per save.

    The latest version is current. An instance retains only the last two files it wrote itself.
    """

    def __init__(self, directory: Location):
        self._folder = directory
        self._own_files: list[Location] = []
        self._number = self._last_number()
        self.state = (
            (directory / f"{self._number:010d}.json").read_json()
            if self._number
            else {}
        )

    def save(self, state: dict) -> None:
        if self._last_number() != self._number:
            raise FileExistsError(f"{self._folder} was written by another job")
        name = f"{self._number + 1:010d}.json"
        self._folder.publish(name, lambda staging: staging.write_json(state))
        self._number += 1
        self.state = state
        self._own_files.append(self._folder / name)
        if len(self._own_files) > 2:
            self._own_files.pop(0)._delete()

    def _last_number(self) -> int:
        version_files = (
            name for name in self._folder.names() if re.fullmatch(r"\d+\.json", name)
        )
        return max(
            (int(name.removesuffix(".json")) for name in version_files), default=0
        )

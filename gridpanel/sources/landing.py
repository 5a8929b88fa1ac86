"""Read a folder of raw text files as a DataFrame of ``(file_path, line_no, line_text)``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.operators.parallel import repartition_if_needed
from gridpanel.operators.reshape import create_literal_df
from gridpanel.schemas import (
    MARKET_DATASETS,
    WEATHER_FOLDER,
    MarketDataset,
    get_schema_ddl,
)
from gridpanel.sources.hidden_files import read_hidden_files
from gridpanel.storage.files import Location
from gridpanel.storage.scratch import Lookup, materialize

_LINES_PER_BLOCK = 1_000
_SPLIT_KEYS = ["file_path", "split_start"]

TOP_LEVEL_FILE_PATTERNS = ("*.[cC][sS][vV]",)
WEATHER_FILE_PATTERNS = (f"{WEATHER_FOLDER}/*",)


def get_file_patterns(*datasets: MarketDataset) -> tuple[str, ...]:
    """Return the glob patterns for the datasets' files."""
    return tuple(f"{dataset.name}/*" for dataset in datasets)


RAW_FILE_PATTERNS = (
    *TOP_LEVEL_FILE_PATTERNS,
    *get_file_patterns(*MARKET_DATASETS),
    *WEATHER_FILE_PATTERNS,
)


def read_lines(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = RAW_FILE_PATTERNS,
    numbered: Column | None = None,
) -> DataFrame:
    """The lines in ``landed_lines.parquet`` or, without that table, in the folder's raw files.

    The last two arguments say what the caller needs; see ``scan_raw_files``. The table gives more,
    and is pruned by the caller's own filters.
    """
    folder = Location(spark, data_dir)
    table = folder / "landed_lines.parquet"
    if table.exists():
        return table.read_parquet(get_schema_ddl("landed_lines"))
    if not folder.any_of([pattern.removesuffix("/*") for pattern in RAW_FILE_PATTERNS]):
        raise FileNotFoundError(
            f"{folder} holds neither landed_lines.parquet nor raw files"
        )
    return scan_raw_files(folder, patterns, numbered)


def scan_raw_files(
    folder: Location, patterns: Sequence[str], numbered: Column | None = None
) -> DataFrame:
    """Read and number the lines of files matching the glob patterns, including hidden files.

    Large files are read in parallel splits. A line's number is its position in its split plus the
    line count of the file's earlier splits, so no task has to read a whole file. Numbered lines
    must be materialized. If a ``numbered`` predicate is given, lines that fail it are read
    directly from the files with a null ``line_no``.
    """
    lines = read_split_lines(folder, patterns)
    if numbered is None:
        return number_lines(with_sequence_id(lines))
    line_groups = (
        with_sequence_id(lines)
        .withColumn("own_serial", F.when(numbered, F.col("serial")))
        .withColumn("line_text", F.when(numbered, F.col("line_text")))
        .groupBy(*_SPLIT_KEYS, "own_serial", "line_text")
        .agg(F.max("serial").alias("serial"), F.count("*").alias("line_count"))
    )
    unnumbered_lines = lines.filter(~numbered).selectExpr(
        "file_path", "NULL", "line_text"
    )
    return number_lines(line_groups).union(unnumbered_lines)


def with_sequence_id(lines: DataFrame) -> DataFrame:
    """Add ``serial``, consecutive per split, and ``line_count`` 1 to ``read_split_lines`` rows."""
    return lines.withColumns(
        {"serial": F.monotonically_increasing_id(), "line_count": F.lit(1)}
    )


def number_lines(line_groups: DataFrame) -> DataFrame:
    """Return ``(file_path, line_no, line_text)`` for the rows with non-null text.

    ``line_groups`` must account for every line of each file it includes.
    """
    line_groups = materialize(line_groups)
    running_count = F.sum("line_count").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = (
        line_groups.groupBy(*_SPLIT_KEYS)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.max("serial").alias("last_serial"),
        )
        .select(*_SPLIT_KEYS, (running_count - F.col("last_serial")).alias("shift"))
    )
    with_offsets = line_groups.filter("line_text IS NOT NULL").join(
        Lookup(offsets).join_side, _SPLIT_KEYS
    )
    return with_offsets.selectExpr(
        "file_path", "serial + shift AS line_no", "line_text"
    )


def decode_uri(uri: Column) -> Column:
    """Decode percent-encoding. A plus sign in a path is literal, not a space."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def is_in_folders(*folders: str) -> Column:
    """Match lines whose file is directly in one of the named subfolders."""
    path = F.col("file_path")
    pushdown_filter = reduce(or_, (path.startswith(f"{folder}/") for folder in folders))
    return pushdown_filter & path.rlike(r"\A[^/]*+/[^/]*+\z")


def is_top_level_report(label: str) -> Column:
    """Match lines from top-level CSVs whose name contains ``label``, treating ``#`` as ``_``."""
    path = F.col("file_path")
    label_pattern = "[_#]".join(map(re.escape, label.split("_")))
    return ~path.contains("/") & path.rlike(rf"(?is){label_pattern}.*\.csv\z")


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition so even a small scan is parsed on all cores. Only large files are split."""
    block = F.expr(f"coalesce(line_no DIV {_LINES_PER_BLOCK}, xxhash64(line_text))")
    return repartition_if_needed(lines, "file_path", block)


def read_split_lines(folder: Location, patterns: Sequence[str]) -> DataFrame:
    """Read ``(file_path, split_start, line_text)``, keeping each split contiguous and in order."""
    if paths := folder.any_of(patterns):
        lines = folder.spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).select(
            _relative_path(folder, F.col("_metadata.file_path")).alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
        )
    else:
        schema = "file_path string, split_start long, line_text string"
        lines = create_literal_df(folder.spark, [], schema)
    hidden_files = folder.hidden_files(patterns)
    if not hidden_files:
        return lines
    # Avoid duplicates: Spark does read some hidden files, such as names with an equals sign.
    visible_lines = lines.filter(~F.col("file_path").isin(list(hidden_files)))
    sizes = {path: size for path, (size, _) in hidden_files.items()}
    return visible_lines.union(read_hidden_files(folder, sizes))


def _relative_path(folder: Location, uri: Column) -> Column:
    depth = urlparse(folder.uri()).path.rstrip("/").count("/")
    prefix_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]*+){{{depth}}}/"
    return decode_uri(F.regexp_replace(uri, prefix_pattern, ""))

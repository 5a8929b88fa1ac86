"""Exact deduplication using an extendible hash index stored in shared files.

1. Each task logs one *entry* per distinct text in a batch. This map-side aggregation reduces a
   large group of duplicates to a few entries before the shuffle.
2. The *directory* maps a key's leading bits to a bucket. An oversized bucket is split on its next
   bit, and the directory doubles whenever a bucket needs more bits than the directory has.
3. One task processes each *bucket*, a range of keys. It chains texts that share a key, resolves
   collisions by comparing their bytes, and writes the bucket's file.

See Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing" (1979).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.arrays import lengths_to_offsets
from gridpanel.llm.expressions import id_and_text
from gridpanel.llm.selection import deduplicate_documents
from gridpanel.storage.scratch import Lookup, materialize, materialize_result

_WHITESPACE = b" \t\n\v\f\r"
_ENTRY_OVERHEAD_BYTES = 400
# A single key cannot be split, so its load is capped at 1/N of a bucket regardless of text length.
_MIN_KEYS_PER_BUCKET = 8
_INITIAL_HISTOGRAM_BITS = 10
_ROWS_PER_BATCH = 512

_LOG_SCHEMA = (
    "entry long, key long, content binary, copies long, length long, best_id long, "
    "n_bytes long, text_sha256 string, doc_ids array<long>"
)
_BUCKET_SCHEMA = (
    "key long, chain_position long, keep_id long, group_size long, entries array<long>"
)


@materialize_result
def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = 32 << 20, key_bits: int = 60
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row. Each group keeps the
    text with the most code points, breaking ties by lowest id. ``bucket_bytes`` limits the distinct
    text held by one task. Neither it nor ``key_bits`` affects the results.

    Null text is treated as empty, so all blank texts form one group. Rows with a null id are
    excluded. Repeated rows are each counted and get the same result. Other columns are not read,
    texts of any length are compared in full, and an empty input yields no rows.
    """
    if not 0 < key_bits < 64:
        raise ValueError("key_bits must be from 1 to 63")
    rows = docs.select(*id_and_text()).filter("doc_id IS NOT NULL")
    numbered = rows.selectExpr(
        "monotonically_increasing_id() AS row_no",
        "doc_id",
        "length(text)",
        "binary(text)",
    )
    log = materialize(
        numbered.mapInArrow(
            lambda batches: _build_log_entries(batches, key_bits), _LOG_SCHEMA
        )
    )
    directory = build_directory(log, bucket_bytes, key_bits)
    buckets = materialize(_fill_buckets(log, directory, key_bits))
    groups = buckets.select(
        F.explode("entries").alias("entry"), "keep_id", "group_size"
    )
    return (
        log.select("entry", "doc_ids", "text_sha256")
        .join(groups, "entry")
        .withColumn("doc_id", F.explode("doc_ids"))
        .selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the single kept row of each ``find_exact_duplicates`` group, with all its columns."""
    return deduplicate_documents(
        docs, lambda df: find_exact_duplicates(df).filter("NOT kept")
    )


def build_directory(entries: DataFrame, bucket_bytes: int, key_bits: int) -> np.ndarray:
    """Build the directory that maps key prefixes to buckets from ``(key, n_bytes)`` entries.

    The directory has a few slots per bucket, so its size scales with the number of buckets.
    """
    entry_bytes = F.max("n_bytes") + _ENTRY_OVERHEAD_BYTES
    load = F.least(entry_bytes, F.lit(bucket_bytes // _MIN_KEYS_PER_BUCKET))
    key_loads = entries.groupBy("key").agg(load.alias("load"))
    depth = min(_INITIAL_HISTOGRAM_BITS, key_bits)
    while True:
        slot_loads = np.zeros(1 << depth, np.int64)
        histogram = key_loads.groupBy(_slot(depth, key_bits)).sum("load").toArrow()
        slot_loads[histogram[0].to_numpy()] = histogram[1].to_numpy()
        if slot_loads.max() <= bucket_bytes or depth == key_bits:
            return _split_buckets(slot_loads, bucket_bytes)
        extra_bits = int((slot_loads.max() - 1) // bucket_bytes).bit_length()
        depth = min(depth + extra_bits, key_bits)


def _split_buckets(slot_loads: np.ndarray, bucket_bytes: int) -> np.ndarray:
    """Starting from one bucket, repeatedly halve oversized buckets. The deepest gets one slot."""
    cumulative_loads = lengths_to_offsets(slot_loads)
    bounds = np.array([0, len(slot_loads)])
    while True:
        widths = np.diff(bounds)
        needs_split = (np.diff(cumulative_loads[bounds]) > bucket_bytes) & (widths > 1)
        if not needs_split.any():
            return np.repeat(
                np.arange(len(widths), dtype=np.int32), widths // widths.min()
            )
        bounds = np.union1d(bounds, (bounds[:-1] + widths // 2)[needs_split])


def _slot(depth: int, key_bits: int) -> Column:
    return F.shiftright("key", key_bits - depth).alias("slot")


def _fill_buckets(log: DataFrame, directory: np.ndarray, key_bits: int) -> DataFrame:
    slots = pa.table({"slot": np.arange(len(directory)), "bucket": directory})
    columns = ["key", "content", "entry", "copies", "length", "best_id"]
    return (
        log.select(*columns, _slot(len(directory).bit_length() - 1, key_bits))
        .join(Lookup(log.sparkSession.createDataFrame(slots)).join_side, "slot")
        .repartitionById(int(directory[-1]) + 1, "bucket")
        .select(*columns)
        .mapInArrow(_deduplicate_bucket, _BUCKET_SCHEMA)
    )


def _build_log_entries(
    batches: Iterator[pa.RecordBatch], key_bits: int
) -> Iterator[pa.RecordBatch]:
    def build_entry(content: bytes, rows: list[tuple[int, int, int]]) -> dict:
        digest = sha256(content)
        negative_length, best_id, row_no = min(rows)
        return {
            "entry": row_no,
            "key": int.from_bytes(digest.digest()[:8], "big") >> 64 - key_bits,
            "content": content,
            "copies": len(rows),
            "length": -negative_length,
            "best_id": best_id,
            "n_bytes": len(content),
            "text_sha256": digest.hexdigest(),
            "doc_ids": [doc_id for _, doc_id, _ in rows],
        }

    for batch in batches:
        rows_by_content = defaultdict(list)
        for row_no, doc_id, length, text in _iter_rows(batch):
            rows_by_content[text.translate(None, _WHITESPACE)].append(
                (-length, doc_id, row_no)
            )
        yield from _to_batches(
            [build_entry(content, rows) for content, rows in rows_by_content.items()]
        )


class _ChainEntry:
    """One distinct text in a key's collision chain."""

    def __init__(self, content: bytes, best: tuple[int, int]):
        self.content = content
        self.best = best
        self.copies = 0
        self.entries: list[int] = []


def _deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chains: dict[int, list[_ChainEntry]] = defaultdict(list)
    for batch in batches:
        for key, content, entry_id, copies, length, best_id in _iter_rows(batch):
            node = next((node for node in chains[key] if node.content == content), None)
            if node is None:
                node = _ChainEntry(content, (-length, best_id))
                chains[key].append(node)
            node.best = min(node.best, (-length, best_id))
            node.copies += copies
            node.entries.append(entry_id)
    yield from _to_batches(
        [
            {
                "key": key,
                "chain_position": position,
                "keep_id": node.best[1],
                "group_size": node.copies,
                "entries": node.entries,
            }
            for key, chain in chains.items()
            for position, node in enumerate(chain)
        ]
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    for start in range(0, len(batch), _ROWS_PER_BATCH):
        yield from zip(
            *(column.to_pylist() for column in batch.slice(start, _ROWS_PER_BATCH))
        )


def _to_batches(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows[start : start + _ROWS_PER_BATCH])

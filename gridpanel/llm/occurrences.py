"""Find the fingerprints in each document that also occur in other documents.

There are nearly as many fingerprints as words, so they are shuffled as packed arrays into
fixed-size partitions. Each task first deduplicates map-side and forwards only the first owner of
each fingerprint, so a passage shared by most documents does not cause partition skew. With very
many partitions the arrays would be tiny, so the shuffle then runs in two stages through relays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.arrays import as_blobs, to_list_array, from_blobs, find_run_offsets
from gridpanel.llm.words import mix64

TEXT_BYTES_PER_PART = 12 << 20
OCCURRENCES_PER_BLOCK = 500_000
# Maximum number of packed arrays that a block is split into.
MOST_DESTINATIONS = 8192

_PACKED_SCHEMA = (
    "part long, keys binary, doc_ids binary, positions binary, owners binary"
)
_POSITIONS_SCHEMA = "doc_id long, positions array<int>"


class Occurrences(NamedTuple):
    """Fingerprints and their document positions. Two match if both ``route`` and ``key`` are equal.

    ``route`` is a hash that selects the partition and is not itself shuffled. Partitions have a
    fixed size, so the collision probability of a ``key`` does not grow with the corpus. Documents
    with the same ``owner`` are treated as one.
    """

    route: np.ndarray
    key: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    owner: np.ndarray

    def select(self, rows: np.ndarray) -> Occurrences:
        return Occurrences(*(column[rows] for column in self))


Fingerprinter = Callable[[Iterator[pa.RecordBatch]], Iterable[Occurrences]]


def build_32bit_occurrences(
    hashes: np.ndarray, doc_id: np.ndarray, position: np.ndarray
) -> Occurrences:
    """Build occurrences with 32-bit keys, which have a false positive rate of about 1 in 5,000."""
    key = hashes.astype(np.uint32)
    return Occurrences(
        hashes >> 32, key, doc_id, position.astype(np.int32), owner=doc_id
    )


def estimate_num_partitions(docs: DataFrame) -> int:
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        text_bytes // TEXT_BYTES_PER_PART,
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def find_repeated_positions(
    docs: DataFrame,
    fingerprinter: Fingerprinter,
    key_type: type,
    num_partitions: int,
    spare_first: bool,
) -> DataFrame:
    """Return ``(doc_id, positions)``: sorted positions of fingerprints shared with another owner.

    With ``spare_first``, the other owner must have a smaller id. ``fingerprinter`` is called with
    each task's batches of ``docs``. Documents with no such positions are omitted.
    """
    block_size = OCCURRENCES_PER_BLOCK
    span = -(-num_partitions // MOST_DESTINATIONS)
    pack = _pack_block if span == 1 else partial(_pack_for_relays, span=span)
    shuffle_schema = _PACKED_SCHEMA if span == 1 else f"{_PACKED_SCHEMA}, routes binary"

    def route_by_document(repeats: Occurrences) -> Occurrences:
        """Route confirmed duplicates by document id, flagging them by bit-inverting positions."""
        route = mix64(repeats.doc_id.view(np.uint64)) % num_partitions
        zero_keys = np.zeros_like(repeats.key)
        return Occurrences(
            route, zero_keys, repeats.doc_id, ~repeats.position, repeats.doc_id
        )

    def deduplicate_map_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(fingerprinter(batches), block_size):
            first, repeats = _split_first_and_repeats(
                block._replace(route=block.route % num_partitions), spare_first
            )
            yield pack(first)
            yield pack(route_by_document(repeats))

    def deduplicate_reduce_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = []
        for block in _iter_blocks(
            (_unpack_batch(batch, key_type) for batch in batches), block_size
        ):
            is_duplicate = block.position < 0
            yield pack(block.select(is_duplicate))
            first, repeats = _split_first_and_repeats(
                _joined([*seen, block.select(~is_duplicate)]), spare_first
            )
            yield pack(route_by_document(repeats))
            seen = [first]

    def relay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = (
            _unpack_batch(batch, key_type)._replace(
                route=from_blobs(batch["routes"], np.uint32)
            )
            for batch in batches
        )
        return map(_pack_block, _iter_blocks(unpacked, block_size))

    def relay_if_needed(rows: DataFrame) -> DataFrame:
        return (
            rows
            if span == 1
            else rows.groupBy("part").applyInArrow(relay, _PACKED_SCHEMA)
        )

    fingerprints = relay_if_needed(
        docs.mapInArrow(deduplicate_map_side, shuffle_schema)
    )
    repeats = relay_if_needed(
        fingerprints.groupBy("part").applyInArrow(
            deduplicate_reduce_side, shuffle_schema
        )
    )
    return (
        repeats.drop("keys", "owners")
        .groupBy("part")
        .applyInArrow(_group_by_document, _POSITIONS_SCHEMA)
    )


def _split_first_and_repeats(
    block: Occurrences, spare_first: bool
) -> tuple[Occurrences, Occurrences]:
    """Return the occurrences of each fingerprint's smallest owner, and the confirmed duplicates."""
    order = np.argsort(block.key)
    owner = block.owner[order]
    offsets = find_run_offsets(block.key[order], block.route[order])

    def owner_matches(reducer: np.ufunc) -> np.ndarray:
        mask = np.empty(len(order), bool)
        mask[order] = owner == np.repeat(
            reducer.reduceat(owner, offsets[:-1]), np.diff(offsets)
        )
        return mask

    is_first = owner_matches(np.minimum)
    is_retained = is_first if spare_first else is_first & owner_matches(np.maximum)
    return block.select(is_first), block.select(~is_retained)


def _iter_blocks(pieces: Iterable[Occurrences], size: int) -> Iterator[Occurrences]:
    buffer, count = [], 0
    for piece in pieces:
        buffer.append(piece)
        count += len(piece.key)
        if count >= size:
            block, buffer, count = _joined(buffer), [], 0
            yield block
    if count:
        yield _joined(buffer)


def _joined(pieces: list[Occurrences]) -> Occurrences:
    return Occurrences(*map(np.concatenate, zip(*pieces)))


def _pack_block(block: Occurrences) -> pa.RecordBatch:
    sort_key = block.route.astype(np.min_scalar_type(block.route.max(initial=0)))
    route, key, doc_id, position, owner = block.select(
        np.argsort(sort_key, kind="stable")
    )
    offsets = find_run_offsets(route)
    # The owner is usually the document itself, so XOR yields zeros, which compress well.
    columns = {
        "keys": key,
        "doc_ids": doc_id,
        "positions": position,
        "owners": owner ^ doc_id,
    }
    blobs = {name: as_blobs(column, offsets) for name, column in columns.items()}
    return pa.record_batch({"part": route[offsets[:-1]].astype(np.int64), **blobs})


def _pack_for_relays(block: Occurrences, span: int) -> pa.RecordBatch:
    """Pack one array per group of ``span`` partitions.

    Each group has ``span`` relay partitions, and blocks are spread across them to balance the load.
    """
    salt = mix64(block.doc_id[:1].view(np.uint64)) % span
    sorted_block = block.select(np.argsort(block.route))
    routes = sorted_block.route.astype(np.uint32)
    relay_ids = routes // span * span + salt
    batch = _pack_block(sorted_block._replace(route=relay_ids))
    return batch.append_column("routes", as_blobs(routes, find_run_offsets(relay_ids)))


def _unpack_batch(batch: pa.RecordBatch, key_type: type) -> Occurrences:
    counts = pc.binary_length(batch["positions"]).to_numpy() // 4
    doc_id = from_blobs(batch["doc_ids"], np.int64)
    return Occurrences(
        np.repeat(batch["part"].to_numpy().astype(np.int32), counts),
        from_blobs(batch["keys"], key_type),
        doc_id,
        from_blobs(batch["positions"], np.int32),
        from_blobs(batch["owners"], np.int64) ^ doc_id,
    )


def _group_by_document(repeats: pa.Table) -> pa.Table:
    """Group a partition's duplicate positions by document. There is at most one per word."""
    doc_ids, doc_idx = np.unique(
        from_blobs(repeats["doc_ids"], np.int64), return_inverse=True
    )
    composite_keys = np.sort(
        doc_idx << 32 | ~from_blobs(repeats["positions"], np.int32)
    )
    composite_keys = composite_keys[find_run_offsets(composite_keys)[:-1]]
    positions = to_list_array(
        composite_keys.astype(np.int32), find_run_offsets(composite_keys >> 32)
    )
    return pa.table({"doc_id": doc_ids, "positions": positions})

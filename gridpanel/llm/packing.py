"""Pack documents into training sequences using Karmarkar-Karp differencing.

Each task tokenises its own documents and packs them one pool at a time. A pool holds thousands of
pieces, so no shuffle is needed. Differencing fills sequences almost completely unless the lengths
are pathological, such as all just over half a sequence. Any excess padding is then reduced by
splitting the shortest sequences across the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.arrays import slice_text_batches
from gridpanel.llm.expressions import id_and_text
from gridpanel.llm.token_ids import ID_TYPE, pack_ids, make_text_encoder
from gridpanel.storage.files import Location

_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_PER_BATCH = 128
_ID_BYTES = ID_TYPE.itemsize
# Larger encoding batches have a lower proportion of unseen words but use more memory.
_ENCODE_BATCH_BYTES = 4 << 20


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, end: int) -> _Piece:
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return self._replace(
            start=self.start + start, length=len(ids) // _ID_BYTES, ids=ids
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    pool_sequences: int = 1024,
    max_padding: float = 0.01,
) -> DataFrame:
    """Pack each document's token ids, plus ``end_id``, into sequences of up to ``capacity`` tokens.

    Returns ``(sequence_id, n_tokens, ids, pieces)``. ``ids`` holds unpadded little-endian uint32
    values, and ``pieces`` maps them to their documents. A document is split only if it exceeds
    ``capacity``, or to reduce its pool's padding ratio to ``max_padding``. Sequence ids increase
    with input order but are not consecutive, and the packing depends on that order. Executors
    need the ``tokenizers`` package.

    Null or empty text is encoded as just ``end_id``. Every row is packed without truncation,
    including duplicates and rows with a null id. Length ties are broken by input order. Other
    columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or pool_sequences < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "capacity and pool_sequences must be positive, and max_padding in [0, 1)"
        )
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        Location(spark, tokenizer_path).read_bytes()
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        pieces = _encode_and_split(
            batches, make_text_encoder(tokenizer.value), pack_ids([end_id]), capacity
        )
        for pool in _iter_pools(pieces, capacity * pool_sequences):
            windows = fill_windows([piece.length for piece in pool], capacity)
            packed = [[pool[item] for item in window] for window in windows]
            sequences = _reduce_padding(packed, capacity, max_padding)
            for start in range(0, len(sequences), _SEQUENCES_PER_BATCH):
                yield _to_record_batch(
                    sequences[start : start + _SEQUENCES_PER_BATCH], sequence_ids
                )

    return docs.select(*id_and_text()).mapInArrow(pack_partition, _SEQUENCES_SCHEMA)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its source document, sequence offset and token ids."""
    piece_ids = F.expr(
        f"substring(ids, {_ID_BYTES} * offset + 1, {_ID_BYTES} * length)"
    )
    return sequences.select(F.inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", piece_ids
    )


def fill_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack item indices into balanced windows, adding windows until none exceeds capacity."""
    full_windows = [[item] for item, size in enumerate(sizes) if size == capacity]
    remaining = {item: size for item, size in enumerate(sizes) if size < capacity}
    num_over_half = sum(2 * size > capacity for size in remaining.values())
    window_count = max(-(-sum(remaining.values()) // capacity), num_over_half)
    for attempt in count():
        windows = _largest_differencing(remaining, window_count)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return sorted(full_windows + [sorted(items) for _, items in windows])
        # Grow the step gradually so pathological sizes do not cost one attempt per extra window.
        window_count += max(-(-overflow // capacity), attempt // 4)


def _largest_differencing(
    sizes: dict[int, int], window_count: int
) -> list[tuple[int, list[int]]]:
    """Run the largest differencing method and return ``(load, items)`` per non-empty window.

    Each item starts in its own partition. The two most unbalanced partitions are merged, pairing
    the fullest windows of one with the emptiest of the other, until one remains. A partition is
    a heap of its non-empty windows, so the cost of a merge scales with its smaller side.
    """
    partitions = [(-size, item, size, [(size, [item])]) for item, size in sizes.items()]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(other_windows) > len(windows):
            windows, other_windows = other_windows, windows
        max_load = max(max_load, other_max_load)
        other_windows.sort()
        overlap = max(len(windows) + len(other_windows) - window_count, 0)
        for idx in reversed(range(overlap)):
            load, items = heapq.heappop(windows)
            items += other_windows[idx][1]
            other_windows[idx] = (load + other_windows[idx][0], items)
            max_load = max(max_load, other_windows[idx][0])
        for window in other_windows:
            heapq.heappush(windows, window)
        min_load = windows[0][0] if len(windows) == window_count else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, windows))
    return partitions[0][-1] if partitions else []


def _reduce_padding(
    sequences: list[list[_Piece]], capacity: int, max_padding: float
) -> list[list[_Piece]]:
    """Redistribute the shortest sequences into the others' largest gaps, to minimize splits."""
    loads = [sum(piece.length for piece in pieces) for pieces in sequences]
    max_sequences = max(
        -(-sum(loads) // capacity), int(sum(loads) / capacity / (1 - max_padding))
    )
    order = sorted(range(len(sequences)), key=loads.__getitem__)
    donors = order[:-max_sequences]
    receivers = order[-max_sequences:]
    pending = [piece for idx in donors for piece in sequences[idx]]
    for idx in receivers:
        free_space = capacity - loads[idx]
        while pending and free_space:
            piece = pending.pop()
            if piece.length > free_space:
                pending.append(piece.part(free_space, piece.length))
            sequences[idx].append(piece.part(0, free_space))
            free_space -= sequences[idx][-1].length
    return [sequences[idx] for idx in sorted(receivers)]


def _encode_and_split(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.BinaryArray],
    end_token: bytes,
    capacity: int,
) -> Iterator[_Piece]:
    for batch in slice_text_batches(batches, _ENCODE_BATCH_BYTES):
        for doc_id, encoded in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
            ids = encoded.as_py() + end_token
            doc_tokens = len(ids) // _ID_BYTES
            for start in range(0, doc_tokens, capacity):
                piece_ids = ids[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
                yield _Piece(
                    doc_id, start, len(piece_ids) // _ID_BYTES, doc_tokens, piece_ids
                )


def _iter_pools(pieces: Iterable[_Piece], target_tokens: int) -> Iterator[list[_Piece]]:
    """Group consecutive pieces into pools of about ``target_tokens`` tokens.

    Tiny pieces are counted at a minimum size to account for their memory overhead.
    """
    pool, pool_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        pool_tokens += max(piece.length, 64)
        if pool_tokens >= target_tokens:
            yield pool
            pool, pool_tokens = [], 0
    if pool:
        yield pool


def _to_record_batch(
    sequences: list[list[_Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    def build_piece_metadata(pieces: list[_Piece]) -> list[tuple]:
        offsets = accumulate((piece.length for piece in pieces), initial=0)
        return [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)]

    pieces_type = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
    return pa.record_batch(
        {
            "sequence_id": [next(sequence_ids) for _ in sequences],
            "n_tokens": [sum(piece.length for piece in pieces) for pieces in sequences],
            "ids": [b"".join(piece.ids for piece in pieces) for pieces in sequences],
            "pieces": pa.array(list(map(build_piece_metadata, sequences)), pieces_type),
        }
    )

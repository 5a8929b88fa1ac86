"""Merge the gradient updates that parallel tasks computed from the same initial weights.

A weight row's learning rate decays with its token count, so its delta times that count gives the
task's unnormalized update (``evidence``). Summing these and dividing by the total token count adds
up the deltas of a rare row, as a single task would have, and averages those of a frequent row,
which every task has already fitted. Tasks emit only the rows they updated, and these sparse
updates are combined by tree aggregation with bounded fan-in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.arrays import as_blobs, find_run_offsets
from gridpanel.llm.maxent import MaxentSettings

# Sparse update for one block: the token count and mean evidence per token of each updated row.
UPDATES_SCHEMA = "sender long, block long, rows binary, counts binary, evidence binary"
FAN_IN = 32

_BLOCK_ROWS = 1 << 11


def compute_updates(
    before: np.ndarray, after: np.ndarray, settings: MaxentSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the current task's weight updates as batches matching ``UPDATES_SCHEMA``."""
    sender = TaskContext.get().partitionId()
    row_offset = 0
    for (old_weights, old_counts), (new_weights, new_counts) in zip(
        settings.tables(before), settings.tables(after)
    ):
        rows = np.flatnonzero(new_counts > old_counts)
        counts = new_counts[rows] - old_counts[rows]
        scale = (settings.prior_tokens + new_counts[rows]) / counts
        yield _pack_updates(
            sender,
            row_offset + rows,
            counts,
            (new_weights[rows] - old_weights[rows]) * scale[:, None],
        )
        row_offset += len(new_counts)


def apply_updates(
    state: np.ndarray, updates: DataFrame, num_senders: int, settings: MaxentSettings
) -> np.ndarray:
    """Return the updated state. Only one aggregate per updated row is collected to the driver."""
    while num_senders > 1:
        rekeyed = updates.withColumn("sender", F.expr(f"sender DIV {FAN_IN}"))
        by_block = rekeyed.repartition(num_senders, "sender", "block").groupBy(
            "sender", "block"
        )
        updates = by_block.applyInArrow(_sum_updates, UPDATES_SCHEMA)
        num_senders = -(-num_senders // FAN_IN)
    state = state.copy()
    for rows, counts, evidence in _unpack_updates(updates.toArrow()):
        table_ids, rows = np.divmod(rows, 1 << settings.table_bits)
        for table_id, (weights, tokens_seen) in enumerate(settings.tables(state)):
            in_table = table_ids == table_id
            total = tokens_seen[rows[in_table]] + counts[in_table]
            scale = counts[in_table] / (settings.prior_tokens + total)
            weights[rows[in_table]] += evidence[in_table] * scale[:, None]
            tokens_seen[rows[in_table]] = np.minimum(total, settings.remembered_tokens)
    return state


def _sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_counts = np.zeros(_BLOCK_ROWS)
    evidence_sums = None
    for batch in batches:
        for rows, counts, evidence in _unpack_updates(batch):
            if evidence_sums is None:
                evidence_sums = np.zeros((_BLOCK_ROWS, evidence.shape[1]))
            total_counts[rows % _BLOCK_ROWS] += counts
            evidence_sums[rows % _BLOCK_ROWS] += evidence * counts[:, None]
    updated_rows = np.flatnonzero(total_counts)
    rows = batch["block"][0].as_py() * _BLOCK_ROWS + updated_rows
    mean_evidence = evidence_sums[updated_rows] / total_counts[updated_rows, None]
    yield _pack_updates(
        batch["sender"][0].as_py(), rows, total_counts[updated_rows], mean_evidence
    )


def _pack_updates(
    sender: int, rows: np.ndarray, counts: np.ndarray, evidence: np.ndarray
) -> pa.RecordBatch:
    blocks, local_rows = np.divmod(rows, _BLOCK_ROWS)
    offsets = find_run_offsets(blocks)
    return pa.record_batch(
        {
            "sender": np.full(len(offsets) - 1, sender),
            "block": blocks[offsets[:-1]],
            "rows": as_blobs(local_rows.astype(np.uint16), offsets),
            "counts": as_blobs(counts.astype(np.float32), offsets),
            "evidence": as_blobs(
                evidence.astype(np.float16).ravel(), offsets * evidence.shape[1]
            ),
        }
    )


def _unpack_updates(
    updates: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.ndarray, ...]]:
    for block, rows, counts, evidence in zip(*updates.columns[1:]):
        local_rows = np.frombuffer(rows.as_buffer(), np.uint16).astype(np.int64)
        mean_evidence = np.frombuffer(evidence.as_buffer(), np.float16).reshape(
            len(local_rows), -1
        )
        token_counts = np.frombuffer(counts.as_buffer(), np.float32)
        yield block.as_py() * _BLOCK_ROWS + local_rows, token_counts, mean_evidence.astype(
            np.float32
        )

"""Remove passages that already appear in an earlier document, using difference-cover sampling.

A difference cover is a set of remainders modulo a period whose differences give every remainder.
For any passage shared by two documents, some offset smaller than the period therefore falls on the
cover in both. Only the short n-grams that start on the cover (*anchors*) need to be compared across
the corpus. Each shared anchor is then extended to every full window that contains it, and those
windows determine which words are removed.

See Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction and checking" (2003).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridpanel.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    enumerate_segments,
    slice_text_batches,
)
from gridpanel.llm.expressions import id_and_text
from gridpanel.llm.occurrences import (
    Occurrences,
    estimate_num_partitions,
    find_repeated_positions,
    build_32bit_occurrences,
)
from gridpanel.llm.words import Words, window_hashes
from gridpanel.storage.scratch import Lookup

# Minimal difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}


def remove_repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove each window of ``window_words`` words that also occurs in a document with a lower id.

    Returns ``(doc_id, n_words, n_removed, kept_text)`` for every row, with the remaining words
    joined by single spaces. Windows come from the original input and are compared by fingerprint;
    the false-positive probability per window is about 1e-13, regardless of corpus size.

    Null text is treated as empty, and long text is never truncated. Repeats within a document are
    kept. Rows that share an id count as one document and have the same positions removed. Rows with
    a null id are excluded from matching. Other columns are ignored, and empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    cover = _DifferenceCover(window_words)
    text_df = docs.select(*id_and_text())
    keyed_df = text_df.filter("doc_id IS NOT NULL")
    num_partitions = estimate_num_partitions(keyed_df)
    anchors_df = find_repeated_positions(
        keyed_df, cover.anchors, np.uint32, num_partitions, spare_first=False
    )
    anchor_lookup = Lookup(_positions_to_runs(anchors_df))
    candidates_df = keyed_df.join(anchor_lookup.join_side, "doc_id")
    windows_df = find_repeated_positions(
        candidates_df, cover.extensions, np.uint64, num_partitions, spare_first=True
    )
    # If the text must be shuffled, keep both joins in one plan so they reuse the same exchange.
    runs_df = _positions_to_runs(windows_df)
    repeats_df = (
        Lookup(runs_df).join_side
        if anchor_lookup.fits_in_memory
        else runs_df.hint("merge")
    )
    null_id_df = text_df.filter("doc_id IS NULL")
    joined_df = keyed_df.join(repeats_df, "doc_id", "left")
    return null_id_df.unionByName(joined_df, allowMissingColumns=True).mapInArrow(
        cover.remove, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def _positions_to_runs(positions_df: DataFrame) -> DataFrame:
    """Compress sorted positions to the endpoints of consecutive runs, for joining to documents."""
    return positions_df.selectExpr(
        "doc_id",
        "filter(positions, (at, i) -> NOT get(positions, i - 1) <=> at - 1) AS firsts",
        "filter(positions, (at, i) -> NOT get(positions, i + 1) <=> at + 1) AS lasts",
    )


class _DifferenceCover:
    """The anchor, extension and removal passes over the documents.

    Uses the longest period for which an anchor spans at least half a window.
    """

    def __init__(self, window: int):
        self.window = window
        self.period = max(
            period for period in DIFFERENCE_COVERS if 2 * period <= window + 1
        )
        self.remainders = np.array(DIFFERENCE_COVERS[self.period])
        self.anchor = window - self.period + 1

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
        """Yield each document's anchors, indexed from 0."""
        return map(self._anchors, slice_text_batches(batches))

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
        """Expand runs of shared anchors into the full windows that contain them."""
        return map(self._extensions, slice_text_batches(batches))

    def remove(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the documents with runs of duplicate windows removed."""
        for batch in slice_text_batches(batches):
            words = Words(batch["text"])
            row_idx, first, last = _unnest_runs(batch)
            keep_mask = ~_coverage_mask(
                words,
                row_idx,
                first,
                np.minimum(last + self.window, words.counts[row_idx]),
            )
            kept_offsets = lengths_to_offsets(keep_mask)[words.bounds]
            kept_words = to_list_array(words.values.filter(keep_mask), kept_offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_removed": words.counts - np.diff(kept_offsets),
                    "kept_text": pc.binary_join(kept_words, " "),
                }
            )

    def _anchors(self, batch: pa.RecordBatch) -> Occurrences:
        words = Words(batch["text"])
        n_positions = np.where(
            words.counts >= self.window, words.counts - self.anchor + 1, 0
        )
        periods, remainder = np.divmod(n_positions, self.period)
        anchor_counts = periods * len(self.remainders) + np.searchsorted(
            self.remainders, remainder
        )
        row_idx, anchor_idx = enumerate_segments(anchor_counts)
        starts = (
            words.bounds[row_idx]
            + self._start_of(np.arange(anchor_counts.max()))[anchor_idx]
        )
        hashes = window_hashes(words.hashes(), starts, self.anchor)
        return build_32bit_occurrences(
            hashes, batch["doc_id"].to_numpy()[row_idx], anchor_idx
        )

    def _extensions(self, batch: pa.RecordBatch) -> Occurrences:
        words = Words(batch["text"])
        row_idx, first, last = _unnest_runs(batch)
        begin = np.maximum(self._start_of(first) - (self.period - 1), 0)
        end = np.minimum(self._start_of(last), words.counts[row_idx] - self.window) + 1
        starts = np.flatnonzero(_coverage_mask(words, row_idx, begin, end))
        row_idx = np.searchsorted(words.bounds, starts, "right") - 1
        hashes = words.hashes()
        doc_ids = batch["doc_id"].to_numpy()[row_idx]
        return Occurrences(
            window_hashes(hashes, starts, self.window, family=0),
            window_hashes(hashes, starts, self.window, family=1),
            doc_ids,
            (starts - words.bounds[row_idx]).astype(np.int32),
            owner=doc_ids,
        )

    def _start_of(self, anchor_idx: np.ndarray) -> np.ndarray:
        periods, remainder_idx = np.divmod(anchor_idx, len(self.remainders))
        return periods * self.period + self.remainders[remainder_idx]


def _unnest_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    run_starts = batch["firsts"]
    run_ends = batch["lasts"]
    row_idx, _ = enumerate_segments(
        pc.list_value_length(run_starts).fill_null(0).to_numpy()
    )
    return row_idx, run_starts.flatten().to_numpy(), run_ends.flatten().to_numpy()


def _coverage_mask(
    words: Words, row_idx: np.ndarray, begin: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by any of the row-relative ``[begin, end)`` ranges."""
    deltas = np.zeros(len(words.values) + 1, np.int32)
    is_nonempty = begin < end
    np.add.at(deltas, (words.bounds[row_idx] + begin)[is_nonempty], 1)
    np.add.at(deltas, (words.bounds[row_idx] + end)[is_nonempty], -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0

"""Benchmark decontamination: detect and remove passages that overlap with benchmark items.

The items' word windows (n-grams) are broadcast as a hash set. Every document window is looked up in
that set, and hash matches are verified word by word, so the documents are read once and never
shuffled. A benchmark too large to broadcast is split into shards, each requiring its own scan.

A word is a run of digits, letters and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import re
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridpanel.llm.arrays import (
    enumerate_segments,
    find_run_offsets,
    slice_text_batches,
)
from gridpanel.llm.expressions import null_to_empty
from gridpanel.llm.words import Words, window_hashes
from gridpanel.operators.reshape import union_by_name
from gridpanel.storage.scratch import Lookup, materialize

DEFAULT_SHARD_BYTES = 128 << 20

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if re.match(_WORD, chr(byte)) else 32 for byte in range(256)
).lower()

# Items are assigned to shards in overlapping chunks of at most this many windows.
_WINDOWS_PER_CHUNK = 1000
# Index overhead per word, excluding the word's own bytes.
_INDEX_BYTES_PER_WORD = 24

_SPANS_TYPE = "array<struct<start int, end int, first_word int, end_word int>>"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}, clean_text string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans)`` for every document.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item's windows are its n-grams of
    ``window_words`` words, or the whole item if it is shorter. A document word is a hit if it falls
    within any occurrence of a window. ``spans`` holds the runs of hit words as code point and word
    offsets, and ``item_ids`` holds the matched items' ids as sorted strings. ``shard_bytes`` is an
    approximate limit on the size of each broadcast.

    A null text has no words; all other texts are scanned in full. Each row is evaluated
    independently, even if its id is null or duplicated. Items that share an id count as one item, a
    null item id becomes the empty string, and a window shared by several items matches all of them.
    Other columns are not read. Empty ``docs`` yields no rows, and an empty benchmark yields no hits.
    """
    return _scan_documents(
        docs.select("doc_id", "text"), benchmark, window_words, shard_bytes
    ).selectExpr(
        "CAST(row.doc_id AS long) AS doc_id",
        "found.n_words",
        "zeroifnull(found.n_hit) AS n_hit",
        "coalesce(found.item_ids, array()) AS item_ids",
        "coalesce(found.spans, array()) AS spans",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.0,
    window_words: int = 10,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Drop documents whose share of hit words exceeds ``max_hit_share``; remove spans from the rest.

    A threshold of 0 drops every contaminated document, and 1 drops none. Apart from the cleaned
    texts, all columns and values, including nulls, pass through unchanged. Hits are defined as in
    ``find_contamination`` and computed on the input; the cleaned text is not rescanned.
    """
    scanned = _scan_documents(docs, benchmark, window_words, shard_bytes)
    retained = scanned.where(
        F.zeroifnull("found.n_hit") <= max_hit_share * F.col("found.n_words")
    )
    cleaned_row = F.col("row").withField(
        "text", F.coalesce("found.clean_text", "row.text")
    )
    return retained.select(cleaned_row.alias("row")).select("row.*")


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return each ``row`` with its findings in ``found``. The last scan merges hits from all shards."""
    if width < 1 or shard_bytes < 1:
        raise ValueError("window_words and shard_bytes must be positive")
    sc = docs.sparkSession.sparkContext
    rows = docs.select(F.struct("*").alias("row"))
    row_key = F.sha2(F.concat_ws(":", F.xxhash64("row.doc_id"), "row.text"), 256).alias(
        "identity"
    )
    prior_hits = F.lit(None).cast(
        f"struct<item_ids array<string>, spans {_SPANS_TYPE}>"
    )
    *prior_shards, last_shard = _split_into_shards(
        _pieces(benchmark, width), shard_bytes
    )
    shard_hits = []
    for shard in prior_shards:
        index = sc.broadcast(_ShardIndex(shard.toArrow(), width))
        matched = rows.withColumn("found", _scan(index, prior_hits)).where(
            "found.n_hit > 0"
        )
        shard_hits.append(
            materialize(matched.select(row_key, "found.item_ids", "found.spans"))
        )
        index.destroy()
    if shard_hits:
        aggs = (
            F.flatten(F.collect_set(name)).alias(name) for name in ("item_ids", "spans")
        )
        hit_lookup = Lookup(
            union_by_name(shard_hits)
            .groupBy("identity")
            .agg(F.struct(*aggs).alias("hits"))
        )
        rows = rows.select("row", row_key).join(
            hit_lookup.join_side, "identity", "left"
        )
        prior_hits = F.col("hits")
    index = sc.broadcast(_ShardIndex(last_shard.toArrow(), width))
    return rows.select("row", _scan(index, prior_hits).alias("found"))


def _pieces(benchmark: DataFrame, width: int) -> DataFrame:
    """Split items into distinct normalized ``(item_id, text, size)`` chunks covering every window."""
    lowercased = F.translate(null_to_empty("text"), ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")
    last_start = F.greatest(F.size("words") - width + 1, F.lit(1))
    starts = F.sequence(F.lit(1), last_start, F.lit(_WINDOWS_PER_CHUNK))
    slices = F.transform(
        starts, lambda start: F.slice("words", start, _WINDOWS_PER_CHUNK + width - 1)
    )
    chunks = benchmark.select(null_to_empty("item_id"), words).withColumn(
        "words", F.explode(slices)
    )
    text = F.array_join("words", " ")
    size = F.octet_length(text) + _INDEX_BYTES_PER_WORD * F.size("words")
    return materialize(
        chunks.select("item_id", text.alias("text"), size.alias("size")).distinct()
    )


def _split_into_shards(pieces: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition chunks into shards that each fit ``shard_bytes``, excluding their largest chunk."""
    num_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        shard_sizes = pieces.groupBy(shard_id).agg(
            (F.sum("size") - F.max("size")).alias("size")
        )
        max_size = shard_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= shard_bytes:
            return [pieces.where(shard_id == i) for i in range(num_shards)]
        num_shards = num_shards * max_size // shard_bytes + 1


def _scan(index: Broadcast, earlier: Column) -> Column:
    """Scan each row's text against the index. All fields but ``n_words`` are null for clean rows."""
    findings_type = StructType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(findings_type)

    def scan_slice(batch: pa.RecordBatch) -> pa.Array:
        words = _normalize_words(batch["text"])
        findings = pa.array(_find_matches(index.value, batch, words), arrow_type)
        fields = [pa.array(words.counts, pa.int64()), *findings.flatten()[1:]]
        return pa.StructArray.from_arrays(fields, fields=list(arrow_type))

    @F.arrow_udf(findings_type)
    def scan(text: pa.Array, prior_hits: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": text, "earlier": prior_hits})
        return pa.concat_arrays(list(map(scan_slice, slice_text_batches([batch]))))

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return scan.asNondeterministic()(null_to_empty("row.text"), earlier)


def _normalize_words(texts: pa.Array) -> Words:
    texts = texts.cast(pa.string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    normalized = (
        data_buffer[int(offsets[0]) : int(offsets[-1])]
        .to_pybytes()
        .translate(_NORMALIZATION_TABLE)
    )
    buffers = [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(normalized)]
    return Words(pa.Array.from_buffers(pa.string(), len(texts), buffers))


def _find_matches(
    index: _ShardIndex, batch: pa.RecordBatch, words: Words
) -> list[dict | None]:
    is_hit, item_ids_by_row = index.search(words)
    for row in np.flatnonzero(batch["earlier"].is_valid()).tolist():
        prior_hits = batch["earlier"][row].as_py()
        item_ids_by_row.setdefault(row, set()).update(prior_hits["item_ids"])
        for span in prior_hits["spans"]:
            is_hit[words.bounds[row] :][span["first_word"] : span["end_word"]] = True
    findings = [None] * len(batch)
    for row, item_ids in item_ids_by_row.items():
        text, hit_mask = (
            batch["text"][row].as_py(),
            is_hit[words.bounds[row] : words.bounds[row + 1]],
        )
        word_spans = [word.span() for word in re.finditer(_WORD, text)]
        hit_runs = (
            run
            for run in pairwise(find_run_offsets(hit_mask).tolist())
            if hit_mask[run[0]]
        )
        spans = [
            (word_spans[first][0], word_spans[end - 1][1], first, end)
            for first, end in hit_runs
        ]
        bounds = [0, *(offset for span in spans for offset in span[:2]), len(text)]
        findings[row] = {
            "n_hit": int(hit_mask.sum()),
            "item_ids": sorted(item_ids),
            "spans": spans,
            "clean_text": "".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            ),
        }
    return findings


def _window_starts(words: Words, counts: np.ndarray) -> np.ndarray:
    """Return the flat positions of the first ``counts[i]`` words of each text ``i``."""
    row, offset = enumerate_segments(np.maximum(counts, 0))
    return words.bounds[row] + offset


def _positions_to_rows(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, positions, side="right") - 1


class _ShardIndex:
    """Index of a benchmark shard, with one window set per distinct window width."""

    def __init__(self, pieces: pa.Table, width: int):
        words = _normalize_words(pa.array(pieces["text"].to_pylist(), pa.string()))
        widths = np.minimum(words.counts, width)
        window_counts = words.counts - widths + 1
        self._item_ids = pieces["item_id"].to_numpy()
        self._sets = [
            _WindowSet(
                words,
                _window_starts(words, window_counts * (widths == set_width)),
                set_width,
            )
            for set_width in np.unique(widths[widths > 0]).tolist()
        ]

    def search(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Return a per-word hit mask and the matched item ids for each contaminated row."""
        is_hit = np.zeros(len(words.values), bool)
        item_ids_by_row = {}
        hashes = words.hashes()
        for window_set in self._sets:
            starts, window_ids = window_set.occurrences(words, hashes)
            for offset in range(window_set.width):
                is_hit[starts + offset] = True
            rows, window_ids = np.divmod(
                np.unique(_positions_to_rows(words, starts) << 32 | window_ids), 1 << 32
            )
            for first, end in pairwise(find_run_offsets(rows)):
                chunk_ids = window_set.pieces_with(window_ids[first:end])
                item_ids_by_row.setdefault(int(rows[first]), set()).update(
                    self._item_ids[chunk_ids]
                )
        return is_hit, item_ids_by_row


class _WindowSet:
    """Distinct windows of one width, sorted by hash and mapped to the chunks that contain them."""

    def __init__(self, words: Words, starts: np.ndarray, width: int):
        self.width = width
        self._words = words.values
        hashes = window_hashes(words.hashes(), starts, width)
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order].astype(np.int32)
        is_duplicate = self._spell_alike(starts[:-1], words.values, starts[1:])
        unique_idx = np.flatnonzero(np.append(True, ~is_duplicate))
        self._hashes = pd.Index(hashes[unique_idx])
        self._starts = starts[unique_idx]
        self._pieces = _positions_to_rows(words, starts).astype(np.int32)
        self._piece_bounds = np.append(unique_idx, len(starts)).astype(np.int32)
        self._hash_set: pd.Index | None = None

    def occurrences(
        self, words: Words, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``words`` and the window id of each verified match."""
        if self._hash_set is None:
            self._hash_set = self._hashes.unique()
        starts = _window_starts(words, words.counts - self.width + 1)
        hashes = window_hashes(word_hashes, starts, self.width)
        candidates = np.flatnonzero(self._hash_set.get_indexer(hashes) >= 0)
        first, end = (
            self._hashes.searchsorted(hashes[candidates], side)
            for side in ("left", "right")
        )
        candidate_idx, collision_offset = enumerate_segments(end - first)
        starts = starts[candidates[candidate_idx]]
        window_ids = first[candidate_idx] + collision_offset
        is_match = self._spell_alike(self._starts[window_ids], words.values, starts)
        return starts[is_match], window_ids[is_match]

    def pieces_with(self, windows: np.ndarray) -> np.ndarray:
        first = self._piece_bounds[windows]
        window_idx, offset = enumerate_segments(self._piece_bounds[windows + 1] - first)
        return np.unique(self._pieces[first[window_idx] + offset])

    def _spell_alike(
        self, indexed_starts: np.ndarray, words: pa.Array, starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(indexed_starts), bool)
        for i in range(self.width):
            is_equal &= np.asarray(
                pc.equal(self._words.take(indexed_starts + i), words.take(starts + i))
            )
        return is_equal

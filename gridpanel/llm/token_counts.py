"""Count tokens with a SentencePiece model, skipping BPE merges for single-token words.

Two properties are precomputed from the model alone: whether tokens stay within word boundaries,
so that a text can be split into pre-tokens, and which strings encode to a single token. Tasks
count those strings directly and run merges only on the remaining pre-tokens, caching the results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, filterfalse

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gridpanel.llm.arrays import slice_text_batches
from gridpanel.llm.expressions import id_and_text
from gridpanel.storage.files import Location

PRE_TOKEN_CACHE_SIZE = 500_000

_SPACE_MARKER = "▁"
# Matches the first space after a word, unless it ends the text. Encoding a pre-token restores it.
_PRE_TOKEN_BOUNDARY = re.compile(rb" (?<=[^ ] )(?<!%s )(?!\Z)" % _SPACE_MARKER.encode())
_COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, n_whole_tokens long"


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, n_whole_tokens)`` for every row, without a shuffle.

    ``n_tokens`` is the token count of the full text, excluding BOS and EOS tokens, and
    ``n_whole_tokens`` is how many of them needed no merges. If the model normalizes text or has
    tokens that span words, each text is treated as a single pre-token.

    A null text is treated as empty and has no tokens. Each row is counted in full and
    independently, even if its id is null or duplicated. Other columns are not read, and empty
    input returns no rows.
    """
    spark = docs.sparkSession
    model_proto = Location(spark, model_path).read_bytes()
    model = SentencePieceProcessor(model_proto=model_proto)
    model_broadcast = spark.sparkContext.broadcast(
        (model_proto, find_whole_tokens(model), preserves_word_boundaries(model))
    )
    return docs.select(*id_and_text()).mapInArrow(
        lambda batches: _count_partition_tokens(batches, *model_broadcast.value),
        _COUNTS_SCHEMA,
    )


def find_whole_tokens(model: SentencePieceProcessor) -> frozenset[bytes]:
    """Return the pre-tokens that encode to one token. Not every piece is reachable by merges."""
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    candidates = [
        piece[1:].replace(_SPACE_MARKER, " ")
        for piece in pieces
        if piece.startswith(_SPACE_MARKER)
    ]
    encoded = model.encode(candidates, num_threads=1)
    return frozenset(
        text.encode() for text, ids in zip(candidates, encoded) if len(ids) == 1
    )


def preserves_word_boundaries(model: SentencePieceProcessor) -> bool:
    """Return whether texts can be safely split at word boundaries before encoding.

    Normalization must only replace spaces with markers and prepend one, and no token may contain
    a marker after other characters.
    """
    probe = " Aa  \tｆ é\n\x01 "
    if model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARKER):
        return False
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    return not any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces)


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch],
    model_proto: bytes,
    whole_tokens: frozenset[bytes],
    can_split: bool,
) -> Iterator[pa.RecordBatch]:
    model = SentencePieceProcessor(model_proto=model_proto)
    count_cache: dict[bytes, int] = {}
    for batch in slice_text_batches(batches):
        whole_counts, to_merge = [], []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            pre_tokens = _PRE_TOKEN_BOUNDARY.split(text) if can_split else [text]
            to_merge.append(list(filterfalse(whole_tokens.__contains__, pre_tokens)))
            whole_counts.append(len(pre_tokens) - len(to_merge[-1]))
        if len(count_cache) > PRE_TOKEN_CACHE_SIZE:
            count_cache.clear()
        if uncached := list(
            set(filterfalse(count_cache.__contains__, chain.from_iterable(to_merge)))
        ):
            count_cache.update(
                zip(uncached, map(len, model.encode(uncached, num_threads=1)))
            )
        totals = [
            sum(map(count_cache.__getitem__, remaining), n_whole)
            for n_whole, remaining in zip(whole_counts, to_merge)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": totals,
                "n_whole_tokens": whole_counts,
            }
        )

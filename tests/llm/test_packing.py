from __future__ import annotations

import os
import random
import string
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridpanel.llm import queries
from gridpanel.llm.packing import fill_windows, pack_sequences
from gridpanel.llm.token_ids import pack_ids, make_text_encoder
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_documents,
)


def tokenizer_file(name: str = queries.PACKING_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_encoder(path: Path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_sample_is_fully_packed_with_little_padding(spark, data_dir):
    pieces = queries.packing(spark, data_dir).collect()
    encode = reference_encoder(tokenizer_file())
    assert (
        brute_force.check_packing(pieces, read_sample_documents(data_dir), encode)
        > 0.98
    )


def test_edge_cases_and_exact_fits_are_fully_packed(spark):
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096, generate_prose(1, 30_000)]
        )
    )
    pieces = queries.packing_manifest(documents(spark, docs)).collect()
    brute_force.check_packing(pieces, docs, reference_encoder(tokenizer_file()))


@pytest.mark.parametrize(
    ("shortest", "longest"), [(2100, 2100), (2050, 3000), (1400, 1600)]
)
def test_poorly_fitting_documents_are_split_to_reduce_padding(spark, shortest, longest):
    rng, (token_id,) = random.Random(1), reference_encoder(tokenizer_file())("a")
    docs = [(n, "a " * (rng.randint(shortest, longest) - 1)) for n in range(1000)]
    pieces = queries.packing_manifest(documents(spark, docs)).collect()
    assert (
        brute_force.check_packing(
            pieces, docs, lambda text: [token_id] * text.count("a")
        )
        > 0.985
    )
    assert sum(piece.length == piece.doc_tokens for piece in pieces) > len(docs) / 2


def test_packs_duplicate_rows_and_null_ids(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, "a")], partitions=1)
    (sequence,) = pack_sequences(
        docs_df, str(tokenizer_file()), end_id=9, capacity=6
    ).collect()
    assert sequence.ids == pack_ids([*reference_encoder(tokenizer_file())("a"), 9] * 3)
    doc_offsets = [(piece.doc_id, piece.offset) for piece in sequence.pieces]
    assert doc_offsets == [(1, 0), (1, 2), (None, 4)]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoder_matches_tokenizer(name):
    parts = [*string.printable, *"éÉßÿ×İΣ😀\xa0\x1f\x85\u0301\u030c\u0338 "]
    parts += ["'s", "'LL", "J", "word", "<|endoftext|>", "<|ENDOFTEXT|>"]
    path = tokenizer_file(name)
    encode = make_text_encoder(path.read_bytes())
    reference_encode = reference_encoder(path)
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(20_000)]
    for batch in (texts, [""], ["word"], ["7"]):
        assert encode(pa.array(batch)).to_pylist() == [
            pack_ids(reference_encode(text)) for text in batch
        ]


@pytest.mark.parametrize(("capacity", "loads"), [(16, [14, 16]), (15, [8, 11, 11])])
def test_window_loads_match_differencing_method(capacity, loads):
    sizes = [8, 7, 6, 5, 4]
    windows = fill_windows(sizes, capacity)
    assert sorted(sum(sizes[item] for item in window) for window in windows) == loads


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_each_item_is_assigned_to_one_window_within_capacity(sizes):
    windows = fill_windows(sizes, 20)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 20 for window in windows)

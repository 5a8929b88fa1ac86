"""Tests for secret scanning. All passwords and keys here are fake."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from gridpanel.llm import queries
from gridpanel.llm.secret_scan import ENCODINGS, randomness_p_value, scan_secrets
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_documents,
    write_documents,
)
from tests.support import assert_rows, make_df


def random_strings(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(encoding)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def reference_p_value(string: str, alphabet: str) -> float:
    def approx_normal_sf(z: float) -> float:
        return 1 / (1 + math.exp(min(1.5976 * z + 0.070566 * z**3, 700)))

    size = len(alphabet)
    expected = len(string) / len(alphabet)
    chi_squared = sum(
        (string.count(symbol) - expected) ** 2 / expected for symbol in alphabet
    )
    variance = 2 / (9 * (size - 1))
    p_product = approx_normal_sf(
        ((chi_squared / (size - 1)) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    )
    lag_products = [
        a * b for a, b in pairwise(alphabet.index(c) - (size - 1) / 2 for c in string)
    ]
    for statistic in (
        sum(np.sign(lag_products)),
        sum(lag_products) * 12 / (size**2 - 1),
    ):
        p_product *= 2 * approx_normal_sf(abs(statistic) / math.sqrt(len(lag_products)))
    x = -math.log(p_product + 1e-300)
    return math.exp(-x) * (1 + x + x * x / 2)


def reference_random_spans(
    docs: list[tuple[int, str | None]],
) -> list[tuple[int, int, int]]:
    strata, spans = defaultdict(list), []
    for doc_id, text in docs:
        for match in re.finditer("[A-Za-z0-9+/_-]{20,}", text or ""):
            matching_alphabets = [
                alphabet
                for alphabet in ENCODINGS.values()
                if set(match[0]) <= set(alphabet)
            ]
            if matching_alphabets and not re.fullmatch(
                "[A-Z]?[a-z]+|[A-Z]+|[0-9]+", match[0]
            ):
                strata[matching_alphabets[0], int(2 * math.log2(len(match[0])))].append(
                    (doc_id, match)
                )
    for (alphabet, _), matches in strata.items():
        p_values = {
            match[0]: reference_p_value(match[0], alphabet) for _, match in matches
        }
        upper_half_count = sum(p >= 0.5 for p in p_values.values())
        for threshold in (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5):
            estimated_true_positives = (
                2
                * (upper_half_count + math.sqrt(upper_half_count + 1))
                * (1 - threshold)
            )
            if estimated_true_positives >= 0.95 * sum(
                p >= threshold for p in p_values.values()
            ):
                break
        spans += [
            (doc_id, *match.span())
            for doc_id, match in matches
            if p_values[match[0]] >= threshold
        ]
    return spans


def test_pattern_spans_match_brute_force(spark, data_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é PassWord' : 'made-up.1' api_key=short APIKEY=abcdef",
        "token: token: swallowed, ſecret=abcdefgh, secret\t=abcdefgh",
        f"AKIA{'A' * 15} AKIA{'1' * 24} {'a' * 23} x{'b' * 24}",
        f"{generate_prose(1, 50_000)} secret={'c0' * 20}",
        "é token=abcdef " * 1100,
        *(text for _, text in read_sample_documents(data_dir)),
    ]
    docs = [*enumerate(texts), (None, "secret=abcdef"), (3, "one")]
    rows = queries.secret_scan(spark, write_documents(tmp_path, docs)).collect()
    expected = []
    for doc_id, text in docs:
        serialized = ",".join(
            f"{kind}:{start}:{end}"
            for start, end, kind in brute_force.find_pattern_spans(text)
        )
        counts = (serialized.count(kind) for kind in ("assign", "access", "hex"))
        expected.append((doc_id, *counts, brute_force.digest(serialized), serialized))
    pattern_spans = (
        ",".join(s for s in row.spans.split(",") if "random" not in s) for row in rows
    )
    assert_rows(
        [(*row[:5], serialized) for row, serialized in zip(rows, pattern_spans)],
        expected,
    )


def test_locates_all_spans_in_text_with_many_matches(spark):
    docs_df = documents(spark, [(1, "é token=abcdef " * 2**17)])
    spans_pdf = scan_secrets(docs_df).select(F.inline("spans")).toPandas()
    assert np.array_equal(spans_pdf.start, np.arange(2**17) * 15 + 2)


def test_detects_keys_among_many_identifiers_and_paths(spark):
    keys = [
        key
        for encoding in ENCODINGS
        for n in (24, 40)
        for key in random_strings(encoding, n, 40)
    ]
    rng = random.Random(3)
    words = generate_prose(1, 400).replace(".", "").replace("é", "e").split()
    non_secrets = [
        separator.join(rng.choices(words, k=5))
        for separator in "_/-"
        for _ in range(700)
    ]
    non_secrets += [
        "".join(map(str.capitalize, rng.choices(words, k=5))) for _ in range(700)
    ]
    non_secrets += ["0123456789abcdef" * 2, "Ab" * 20, "x" * 5000, "1234567890" * 3]
    docs = list(enumerate(f"use {string}." for string in keys + non_secrets))
    spans_df = scan_secrets(documents(spark, docs)).select("doc_id", F.inline("spans"))
    spans = spans_df.where("kind = 'random'").collect()
    assert_rows([span[:3] for span in spans], reference_random_spans(docs))
    true_positives = [span for span in spans if span.doc_id < len(keys)]
    assert all(
        (span.start, span.end) == (4, 4 + len(keys[span.doc_id]))
        for span in true_positives
    )
    assert len(true_positives) > 0.93 * len(keys) and len(true_positives) > 0.9 * len(
        spans
    )


def test_random_strings_have_uniform_p_values(spark):
    rows = [
        (s, ENCODINGS[e]) for e in ("hex", "base64") for s in random_strings(e, 40, 600)
    ]
    strings_df = make_df(spark, "string string, alphabet string", rows)
    p_values = strings_df.select(
        randomness_p_value(F.col("string"), F.col("alphabet"))
    ).collect()
    quantiles = [0.05, 0.25, 0.5, 0.75]
    assert np.allclose(np.quantile(p_values, quantiles), quantiles, atol=0.05)

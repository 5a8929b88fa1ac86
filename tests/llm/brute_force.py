"""Brute-force reference implementations of the operators over ``(doc_id, text)`` pairs."""

from __future__ import annotations

import math
import re
import struct
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from hashlib import sha256
from itertools import combinations

Documents = Sequence[tuple[int, str | None]]


def words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def ngrams(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def exact_duplicates(docs: Documents) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups["".join(words(text))].append((-len(text or ""), doc_id))
    return [
        (doc_id, keep_id, len(members), doc_id == keep_id, digest(content))
        for content, members in groups.items()
        for keep_id in [min(members)[1]]
        for _, doc_id in members
    ]


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = ngrams(tokens, 3)
    counts = Counter(trigrams)
    starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated = len({start + offset for start in starts for offset in range(3)})
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * repeated > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def fits_reference(text: str, reference, check_words: bool) -> bool:
    """Check whether a text's three histograms are within the default distances of a reference."""

    def classify_char(char: str) -> int:
        category = unicodedata.category(char)
        is_lower_or_uncased = category in ("Ll", "Lo", "Lm") or category[0] == "M"
        matches = [
            not words(char),
            is_lower_or_uncased,
            category in ("Lu", "Lt"),
            category[0] == "N",
        ]
        matches += [char in marks for marks in (".,;:", "!?", "#*$%&|<>")]
        return [*matches, True].index(True)

    def is_close(
        bins: list[int], expected: Sequence[float], max_distance: float
    ) -> bool:
        observed = [bins.count(bin_id) / len(bins) for bin_id in range(len(expected))]
        pairs = [*zip(observed, expected), *zip(expected, observed)]
        js_divergence = sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2
        return js_divergence <= max_distance**2 + (len(expected) - 1) / (
            4 * math.log(2) * len(tokens)
        )

    tokens = words(text)
    common_words = list(reference.words)
    classes = {char: classify_char(char) for char in set(text)}
    word_bins = [[*common_words, word].index(word) for word in tokens]
    return (
        is_close([classes[char] for char in text], reference.class_shares, 0.22)
        and is_close(
            [not any(map(str.isalpha, word)) for word in tokens],
            reference.kind_shares,
            0.35,
        )
        and (
            len(tokens) < 80
            or not check_words
            or is_close(word_bins, reference.word_shares, 0.2)
        )
    )


def near_duplicates(
    docs: Documents, width: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in docs:
        tokens = words(text, lower=True)
        shingle_sets[doc_id] = (
            set(map(hash, ngrams(tokens, min(width, len(tokens))))) if tokens else set()
        )
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ]


def find_pattern_spans(text: str | None) -> list[tuple[int, int, str]]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (("assign", f"(?ai){assignment}", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20))
    spans = [
        (*match.span(), kind)
        for kind, pattern, group, min_length in (*rules, ("hex", "[0-9a-f]+", 0, 24))
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def unigram_scores(docs: Documents) -> list[tuple]:
    tokens_by_id = {doc_id: [*words(text, lower=True), None] for doc_id, text in docs}
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in tokens_by_id
    }
    counts = Counter(
        token
        for key, tokens in tokens_by_id.items()
        if not held_out[key]
        for token in tokens
    )
    total_tokens = counts.total()
    smoothed_total = total_tokens + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            total_tokens,
        )
        + (
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_id.items()
    ]


def remove_repeated_spans(docs: Documents, width: int = 13) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        tokens = words(text)
        starts = [i for i, ngram in enumerate(ngrams(tokens, width)) if ngram in seen]
        removed = {start + offset for start in starts for offset in range(width)}
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        results.append((doc_id, len(tokens), len(removed), deduped_text))
        seen.update(ngrams(tokens, width))
    return results


def check_packing(
    pieces: Sequence[Sequence], docs: Documents, encode: Callable[[str], list[int]]
) -> float:
    """Assert that a manifest covers every token exactly once and return its packing efficiency."""
    token_ids = {doc_id: [*encode(text or ""), 2] for doc_id, text in docs}
    next_start = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(map(tuple, pieces)):
        assert (start, doc_tokens) == (next_start[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            struct.pack(f"<{length}I", *token_ids[doc_id][start:][:length])
        )
        next_start[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[5:]
    ):
        assert offset == sequence_lengths[sequence_id] <= 4096 - length
        sequence_lengths[sequence_id] += length
    assert next_start == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    return sequence_lengths.total() / (4096 * len(sequence_lengths))

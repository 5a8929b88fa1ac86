"""Similarity scores from 0 to 100 for fuzzy matching of normalised names."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum length ratio at which the shorter name is also matched against substrings of the longer.
_PARTIAL_LENGTH_RATIO = 1.5
# Partial match weights, in percent. The lower weight applies when one name is much longer.
_PARTIAL_WEIGHT = 90
_LONG_PARTIAL_LENGTH_RATIO = 8
_LONG_PARTIAL_WEIGHT = 60


@dataclass(frozen=True)
class Scorer:
    """A similarity metric with an upper bound that lets a join prune pairs before scoring.

    ``score`` takes the names of two string columns. ``ceiling`` takes SQL expressions for the
    number of shared characters, the shorter length and the longer length, and returns a SQL
    expression for an upper bound on the pair's score.
    """

    score: Callable[[str, str], Column]
    ceiling: Callable[[str, str, str], str]


def weighted_score(left: str, right: str) -> Column:
    """Score two string columns by their longest common subsequence (LCS) ratio.

    When one string is much longer, its best substring of the shorter one's length is also scored,
    with a lower weight. This matches a bare name embedded in a longer code, and vice versa.
    """
    return F.arrow_udf(_weighted_scores, "int")(left, right)


def edit_score(left: str, right: str) -> Column:
    """Return the Levenshtein similarity, normalised by the longer length, rounded half to even."""
    max_len = f"greatest(length(`{left}`), length(`{right}`))"
    unedited_len = f"({max_len} - levenshtein(`{left}`, `{right}`))"
    return F.expr(f"CAST(rint(100D * {unedited_len} / greatest({max_len}, 1)) AS INT)")


def _weighted_upper_bound(shared: str, shorter: str, longer: str) -> str:
    full_ratio = f"rint(200D * {shared} / greatest({shorter} + {longer}, 1))"
    partial_ratio = f"rint(200D * {shared} / greatest({shorter} + {shared}, 1))"
    weight = (
        f"CASE WHEN {longer} > {_LONG_PARTIAL_LENGTH_RATIO}D * {shorter} THEN {_LONG_PARTIAL_WEIGHT} "
        f"WHEN {longer} >= {_PARTIAL_LENGTH_RATIO}D * {shorter} THEN {_PARTIAL_WEIGHT} ELSE 0 END"
    )
    return f"greatest({full_ratio}, rint({partial_ratio} * {weight} / 100))"


def _edit_upper_bound(shared: str, shorter: str, longer: str) -> str:
    return f"rint(100D * least({shared}, {shorter}) / greatest({longer}, 1))"


WEIGHTED = Scorer(weighted_score, _weighted_upper_bound)
EDIT_DISTANCE = Scorer(edit_score, _edit_upper_bound)


def _weighted_scores(left: pa.Array, right: pa.Array) -> pa.Array:
    """Score a batch in length buckets so that one long name does not force padding on all rows."""
    left_np, right_np = (
        side.fill_null("").to_numpy(zero_copy_only=False) for side in (left, right)
    )
    lengths = np.array([[*map(len, left_np)], [*map(len, right_np)]])
    short, long = np.where(
        lengths[0] <= lengths[1], (left_np, right_np), (right_np, left_np)
    )
    buckets = np.frexp(np.sort(lengths, axis=0))[1]
    scores = np.zeros(len(left), np.int32)
    for short_bucket, long_bucket in set(zip(*buckets.tolist())):
        mask = (buckets[0] == short_bucket) & (buckets[1] == long_bucket)
        if short_bucket > 0:
            scores[mask] = _score_pairs(short[mask].astype(str), long[mask].astype(str))
    return pa.array(scores)


def _score_pairs(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    short_len = np.strings.str_len(short)
    long_len = np.strings.str_len(long)
    scores = _best_partial_ratio(short, long, long_len, 1)
    use_partial = long_len >= _PARTIAL_LENGTH_RATIO * short_len
    if use_partial.any():
        ratio = _best_partial_ratio(
            short[use_partial],
            long[use_partial],
            short_len[use_partial],
            long_len.max(),
        )
        weight = np.where(
            long_len > _LONG_PARTIAL_LENGTH_RATIO * short_len,
            _LONG_PARTIAL_WEIGHT,
            _PARTIAL_WEIGHT,
        )[use_partial]
        scores[use_partial] = np.maximum(
            scores[use_partial], np.rint(ratio * weight / 100)
        )
    return scores


def _best_partial_ratio(
    short: np.ndarray, long: np.ndarray, width: np.ndarray, num_windows: int
) -> np.ndarray:
    """Return each pair's best LCS ratio over the long string's first ``num_windows`` windows.

    LCS lengths are computed with the bit-vector algorithm of Crochemore, Iliopoulos, Pinzon and
    Reid (2001), in which each carry out of the top bit increases the length by one.
    """
    short_chars, long_chars = (
        texts.view(np.uint32).reshape(len(texts), -1) for texts in (short, long)
    )
    num_bits = short_chars.shape[1]
    mask_dtype = np.min_scalar_type(1 << num_bits)
    match_masks = np.zeros((len(short), long_chars.shape[1] + num_windows), mask_dtype)
    for pos in range(num_bits):
        is_equal = (long_chars == short_chars[:, pos, None]) & (long_chars != 0)
        match_masks[:, : long_chars.shape[1]] |= is_equal.astype(mask_dtype) << pos
    full_mask = (1 << num_bits) - 1
    unmatched = np.full((len(short), num_windows), full_mask, mask_dtype)
    lcs_lengths = np.zeros_like(unmatched)
    for step in range(width.max()):
        matches = (unmatched & match_masks[:, step : step + num_windows]) * (
            step < width
        )[:, None]
        sum_with_carry = unmatched + matches
        lcs_lengths += sum_with_carry >> num_bits
        unmatched = (sum_with_carry | (unmatched ^ matches)) & full_mask
    remaining = np.strings.str_len(long)[:, None] - np.arange(num_windows)
    total_lengths = np.strings.str_len(short)[:, None] + np.clip(
        remaining, 0, width[:, None]
    )
    return np.rint(200 * lcs_lengths.astype(float) / total_lengths).max(axis=1)

from __future__ import annotations

import random

import pytest

from gridpanel.functions.similarity import EDIT_DISTANCE, WEIGHTED
from gridpanel.operators.similarity_join import NameIndex
from tests import brute_force
from tests.support import assert_rows, make_df


def generate_names(seed: int, count: int) -> list[str | None]:
    rng = random.Random(seed)
    lengths = [1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 17, 30]
    names = [
        "".join(rng.choices("aabcdeefgh12 _", k=rng.choice(lengths)))
        for _ in range(count)
    ]
    return [*names, names[0].upper(), "--", "", None]


CODES = list(dict.fromkeys([*generate_names(1, 120), "xyz", "x", "zzzzzza"]))
STATIONS = list(enumerate(generate_names(2, 90) + CODES[:5]))


def rank_stations(code, score_fn):
    normalized_code = brute_force.normalize_name(code)
    return sorted(
        (-score_fn(normalized_code, brute_force.normalize_name(name)), station_no, name)
        for station_no, name in STATIONS
    )


def build_index(spark, stations):
    return NameIndex(make_df(spark, "no int, name string", stations), "name", "no")


@pytest.fixture
def codes(spark):
    return make_df(spark, "code string", zip(CODES))


@pytest.mark.parametrize("top", [1, 3])
@pytest.mark.parametrize(
    ("scorer", "slow_score"),
    [(WEIGHTED, brute_force.weighted_score), (EDIT_DISTANCE, brute_force.edit_score)],
    ids=["weighted", "edit"],
)
def test_best_matches_agree_with_brute_force(spark, codes, scorer, slow_score, top):
    expected = [
        (code, station_no, name, -neg_score, rank)
        for code in CODES
        for rank, (neg_score, station_no, name) in enumerate(
            rank_stations(code, slow_score)[:top], start=1
        )
    ]
    assert_rows(
        build_index(spark, STATIONS).best_matches(codes, "code", scorer, top), expected
    )


def test_strong_matches_agree_with_brute_force(spark, codes, as_on_a_cluster):
    best_matches = (
        (code, *rank_stations(code, brute_force.weighted_score)[0]) for code in CODES
    )
    expected = [
        (code, station_no, name, -neg_score, 1)
        for code, neg_score, station_no, name in best_matches
        if -neg_score >= 80
    ]
    assert_rows(
        build_index(spark, STATIONS).strong_matches(codes, "code", 80), expected
    )


def test_empty_index_returns_no_matches(spark, codes):
    assert build_index(spark, []).best_matches(codes, "code").isEmpty()

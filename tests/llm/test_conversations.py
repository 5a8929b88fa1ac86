"""Tests for conversation repair. All chat turns, including malformed ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest

from gridpanel.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from gridpanel.llm.edit_lattice import EditCosts, find_min_cost_repair
from tests.llm.brute_force import digest, words
from tests.llm.support import EDGE_CASE_TEXTS, with_dummy_columns
from tests.support import assert_rows, make_df

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")
CLASHING_NAMES = ["row", "rows", "section", "count", "serial", "cost", "audit", "a.b"]


def make_conversations_df(spark, rows):
    df = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    return with_dummy_columns(df, CLASHING_NAMES).coalesce(2)


def enumerate_repairs(turns, initials="", inserts_left=3):
    """Yield ``(cost, audit)`` for every valid repair with at most ``inserts_left`` insertions."""
    if not VALID_ROLE_PREFIX.fullmatch(initials):
        return
    if not turns and VALID_ROLE_SEQUENCE.fullmatch(initials):
        yield 0, ""
    steps = [(5, "I", turns, role) for role in "ua" if inserts_left]
    if turns:
        (initial, defect), rest = turns[0], turns[1:]
        steps.append((2, "D", rest, ""))
        if defect in (None, "truncated"):
            penalty = 5 * (defect == "truncated")
            steps += [
                (penalty, "K", rest, initial),
                *((1 + penalty, "R", rest, role) for role in "ua"),
            ]
    for cost, edit, rest, role in steps:
        for rest_cost, audit in enumerate_repairs(
            rest, initials + role, inserts_left - (edit == "I")
        ):
            yield cost + rest_cost, edit + audit


def reference_report(rows):
    """Build the expected report by dynamic programming, keeping the best repair per last role."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append((turn is not None, turn, role or "", text or ""))
    return [
        (conv_id, *_reference_repair(sorted(turns)))
        for conv_id, turns in turns_by_id.items()
    ]


def _reference_repair(rows):
    def append_turn(repairs, cost, edit, roles, text):
        return [
            (prefix_cost + cost, audit + edit, (*lines, f"{role}:{text}"), role[0])
            for prefix_cost, audit, lines, last_initial in repairs
            for role in roles
            if role and last_initial + role[0] in ("s", "u", "su", "ua", "au")
        ]

    def expand_insertions(repairs):
        for _ in range(3):
            repairs = repairs + append_turn(repairs, 5, "I", ("user", "assistant"), "")
        return list(
            {repair[-1]: repair for repair in sorted(repairs, reverse=True)}.values()
        )

    repairs, defects, seen = expand_insertions([(0, "", (), "")]), [], set()
    for *_, role, text in rows:
        checks = (
            not words(text),
            (role, text) in seen,
            "".join(words(text))[-1:] not in ".!?",
        )
        defects.append([*checks, True].index(True))
        seen.add((role, text))
        candidates = [(cost + 2, audit + "D", *rest) for cost, audit, *rest in repairs]
        if defects[-1] >= 2:
            penalty = 5 * (defects[-1] == 2)
            candidates += append_turn(repairs, penalty, "K", [role], text)
            candidates += append_turn(
                repairs, 1 + penalty, "R", ("user", "assistant"), text
            )
        repairs = expand_insertions(candidates)
    cost, audit, lines, _ = min(repair for repair in repairs if repair[-1] in ("", "a"))
    turns = {turn for has_turn, turn, *_ in rows if has_turn}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    invalid_transitions = sum(
        a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    return (
        gaps,
        *map(defects.count, range(3)),
        invalid_transitions,
        cost,
        audit,
        digest("\n".join(lines)),
    )


def random_rows(seed: int, lengths: list[int]) -> list[tuple]:
    rng = random.Random(seed)
    roles = [*["user", "assistant"] * 4, "system", "tool", "agent", "", None]
    return [
        (
            conv_id,
            rng.choice([None, *range(-1, 2 * length)]),
            rng.choice(roles),
            rng.choice(
                [None, " ", *(f"{rng.randrange(length)}{end}" for end in "..!?,")]
            ),
        )
        for conv_id, length in enumerate(lengths)
        for _ in range(length)
    ]


def test_min_cost_repair_matches_exhaustive_search():
    turn_types = [*product("suax", (None, "truncated")), ("u", "blank")]
    rng = random.Random(1)
    cases = [
        turns for length in range(4) for turns in product(turn_types, repeat=length)
    ]
    for turns in [*cases, *(tuple(rng.choices(turn_types, k=6)) for _ in range(40))]:
        assert find_min_cost_repair(turns, EditCosts()) == min(enumerate_repairs(turns))


def test_repairs_example_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Because. "),
        (1, 5, "user", "And th"),
        (1, 6, "assistant", "\n"),
        (2, 0, "user", "Hello!"),
    ]
    sections_df = repair_conversations(make_conversations_df(spark, rows))
    transcript = "system:Be brief.\nuser:Why?\nassistant:Because. "
    assert_rows(
        build_repair_report(sections_df),
        [
            (1, 2, 1, 1, 1, 3, 7, "KKDRDD", digest(transcript)),
            (2, 0, 0, 0, 0, 0, 2, "D", digest("")),
        ],
    )
    completed_df = repair_conversations(
        make_conversations_df(spark, rows[-1:]), EditCosts(delete=9)
    )
    expected_turns = [(2, 0, 0, 0, "user", "Hello!"), (2, 0, 1, None, "assistant", "")]
    assert_rows(explode_repaired_turns(completed_df), expected_turns)


def test_sample_and_edge_cases_match_reference_repair(spark, data_dir):
    sample = pq.read_table(f"{data_dir}/conversations.parquet").to_pylist()
    rows = [
        (row["conv_id"] + 1000, row["turn"], row["role"], row["text"]) for row in sample
    ]
    rows += random_rows(2, [*range(1, 13)] * 40)
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000 + "end.", "stop.\xa0", "stop.\v"]
    rows += [
        (-1, None, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)
    ]
    sections_df = repair_conversations(
        make_conversations_df(spark, [*rows, (None, 0, "user", "No id.")])
    )
    assert_rows(build_repair_report(sections_df), reference_report(rows))


@pytest.mark.parametrize("section_rows", [1, 7])
def test_splitting_by_row_count_preserves_repairs(spark, as_on_a_cluster, section_rows):
    rows = random_rows(3, [600, *range(1, 30)]) + [(-1, 0, "user", "Again.")] * 300
    sections_df = repair_conversations(
        make_conversations_df(spark, rows), section_rows=section_rows
    )
    assert_rows(build_repair_report(sections_df), reference_report(rows))
    assert (
        max(len(row.audit.replace("I", "")) for row in sections_df.collect())
        == section_rows
    )


def test_conversations_with_long_turns_are_split_by_byte_size(spark, as_on_a_cluster):
    roles = ("user", "assistant")
    rows = [
        (-1, turn, roles[turn % 2], f"{'long ' * 8 * turn}end.") for turn in range(20)
    ]
    rows += [
        (-1, 20, *rows[3][2:]),
        (-2, 0, "user", "long " * 999),
        *random_rows(4, [300, 5]),
    ]
    sections_df = repair_conversations(
        make_conversations_df(spark, rows), section_bytes=200
    )
    assert_rows(build_repair_report(sections_df), reference_report(rows))
    for section in sections_df.filter("conv_id = -1").collect():
        assert sum(len(turn.role + turn.text) for turn in section.turns[:-1]) < 200


def test_empty_input_returns_no_rows(spark):
    assert (
        build_repair_report(
            repair_conversations(make_conversations_df(spark, []))
        ).collect()
        == []
    )

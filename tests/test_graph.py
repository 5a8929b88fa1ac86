from __future__ import annotations

import random

from gridpanel.operators.graph import connected_components
from gridpanel.plans.outages.activity import resolve_rebooking_chains
from gridpanel.plans.substations.codes import find_alias_groups
from tests import brute_force
from tests.support import assert_rows, make_df


def test_resolves_long_rebooking_chains_and_flags_cycles(spark):
    chain = [(outage_id, outage_id + 1) for outage_id in range(150)]
    cycle = [(200, 201), (201, 202), (202, 200), (203, 200)]
    edge_cases = [(300, 300), (301, None), (302, 3), (302, 149), (302, 999), (302, 149)]
    outages_df = make_df(
        spark, "outageid bigint, resubmitoutageid bigint", chain + cycle + edge_cases
    )
    assert_rows(
        resolve_rebooking_chains(outages_df),
        [
            *((outage_id, 149, 149 - outage_id, False) for outage_id in range(150)),
            *((outage_id, None, None, True) for outage_id, _ in cycle),
            (300, 300, 0, False),
            (301, 301, 0, False),
            (302, 149, 1, False),
        ],
    )


def test_long_shuffled_path_is_one_component(spark):
    nodes = random.Random(8).sample(range(60), 60)
    edges_df = make_df(
        spark, "a int, b int", [*zip(nodes, nodes[1:]), (90, 91), (91, 90), (95, 95)]
    )
    assert_rows(
        connected_components(edges_df),
        [*((node, 0) for node in range(1, 60)), (91, 90)],
    )


def test_alias_groups_match_pairwise_comparison(spark):
    rng = random.Random(9)
    codes = {"".join(rng.choices("abcd", k=rng.randint(4, 7))) for _ in range(150)}
    codes |= {"--", "++", "é", "QV", "qv ", "Q_V", "QW", "ABCDE", " abcde"}

    def are_aliases(left, right):
        a = brute_force.normalize_name(left)
        b = brute_force.normalize_name(right)
        return a == b != "" or (
            min(len(a), len(b)) >= 5 and brute_force.edit_distance(a, b) == 1
        )

    groups = []
    for code in codes:
        matched_groups = [
            group
            for group in groups
            if any(are_aliases(code, member) for member in group)
        ]
        groups = [group for group in groups if group not in matched_groups] + [
            {code}.union(*matched_groups)
        ]
    expected = [(code, min(group), len(group)) for group in groups for code in group]
    assert_rows(
        find_alias_groups(make_df(spark, "substationid string", zip([*codes, *codes]))),
        expected,
    )

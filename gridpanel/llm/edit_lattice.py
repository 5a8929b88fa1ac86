"""Find the minimum-cost edits that give a sequence of conversation rows a valid role order.

A valid conversation is either empty, or an optional system turn followed by user/assistant
exchanges. Each lattice node pairs the number of rows consumed with a state of that grammar.
The edges are the edits Keep, Rerole, Delete and Insert. An *audit* is the edit script: the
edits' initials in order.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

START, INSTRUCTED, ASKED, ANSWERED, CLOSED = range(5)
OPEN_STATES = (START, INSTRUCTED, ASKED, ANSWERED)
STATES = (*OPEN_STATES, CLOSED)

# Maps (state, role initial) to the next state.
_TRANSITIONS = {
    (START, "s"): INSTRUCTED,
    (START, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
_CLOSING_INSERTS = {START: "", INSTRUCTED: "II", ASKED: "I", ANSWERED: ""}


class EditCosts(NamedTuple):
    """Positive costs for each edit except Keep, and the penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Repair(NamedTuple):
    """An edit script and its total cost. Repairs sort by cost, then by audit."""

    cost: int
    audit: str


# The row attributes the search needs: the role's initial and the row's fault, if any.
RowShape = tuple[str, str | None]


def find_min_cost_repair(
    rows: Sequence[RowShape], costs: EditCosts, entry: int = START, goal: int = CLOSED
) -> Repair | None:
    """Find the minimum-cost repair from state ``entry`` to ``goal`` using bidirectional Dijkstra.

    Each edge between the two searches' settled nodes completes a candidate repair. The searches
    continue until their combined frontier cost exceeds the best cost, so all ties are considered.
    """
    forward = _DijkstraSearch(_node_id(0, entry), direction=1)
    reverse = _DijkstraSearch(_node_id(len(rows), goal), direction=-1)
    for source, target, cost, edits in _generate_edges(rows, costs):
        forward.edges[source].append((target, cost, edits))
        reverse.edges[target].append((source, cost, edits))
    best = (math.inf, "")
    while True:
        best = min([best, *forward.settle_next(reverse), *reverse.settle_next(forward)])
        frontier_cost = forward.next_cost() + reverse.next_cost()
        if frontier_cost > best[0] or frontier_cost == math.inf:
            return Repair(*best) if best[0] < math.inf else None


def apply_audit(
    audit: str, roles: Sequence[str], entry: int
) -> Iterator[tuple[int | None, str]]:
    """Apply the edits, yielding each turn's source row index (None if inserted) and role."""
    state = entry
    row_indices = iter(range(len(roles)))
    for edit in audit:
        row_idx = None if edit == "I" else next(row_indices)
        if edit != "D":
            role = roles[row_idx] if edit == "K" else _expected_role(state)
            state = _TRANSITIONS[state, role[0]]
            yield row_idx, role


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _node_id(rows_consumed: int, state: int) -> int:
    """Return a node id such that every zero-cost edge leads to a higher id."""
    return rows_consumed * len(STATES) + state


def _generate_edges(
    rows: Sequence[RowShape], costs: EditCosts
) -> Iterator[tuple[int, int, int, str]]:
    """Yield the lattice edges as ``(source, target, cost, edits)``.

    Inserts after the last row may only close the conversation, so row sequences chain unambiguously.
    """
    for row_idx, (role_initial, fault) in enumerate(rows):
        penalty = costs.truncated if fault == "truncated" else 0
        for state in OPEN_STATES:
            source = _node_id(row_idx, state)
            expected_state = _TRANSITIONS[state, _expected_role(state)[0]]
            yield source, _node_id(row_idx + 1, state), costs.delete, "D"
            yield source, _node_id(row_idx, expected_state), costs.insert, "I"
            if fault in (None, "truncated"):
                keep_state = _TRANSITIONS.get((state, role_initial))
                if keep_state is not None:
                    yield source, _node_id(row_idx + 1, keep_state), penalty, "K"
                if keep_state != expected_state:
                    yield source, _node_id(
                        row_idx + 1, expected_state
                    ), costs.rerole + penalty, "R"
    for state, inserts in _CLOSING_INSERTS.items():
        cost = costs.insert * len(inserts)
        yield _node_id(len(rows), state), _node_id(len(rows), CLOSED), cost, inserts


class _DijkstraSearch:
    """One direction of the Dijkstra search, labeling each node with its minimum ``(cost, audit)``.

    Equal-cost nodes are settled in topological order of the zero-cost edges, so a settled node's
    label is final. No audit to a node is a prefix of another of equal cost, so it is enough to keep
    the lexicographically smallest.
    """

    def __init__(self, origin: int, direction: int):
        self.edges: dict[int, list[tuple[int, int, str]]] = defaultdict(list)
        self.settled: dict[int, tuple[int, str]] = {}
        self._direction = direction
        self._labels = {origin: (0, "")}
        self._heap = [(0, direction * origin)]

    def next_cost(self) -> float:
        while self._heap and abs(self._heap[0][1]) in self.settled:
            heapq.heappop(self._heap)
        return self._heap[0][0] if self._heap else math.inf

    def settle_next(self, other: _DijkstraSearch) -> Iterator[tuple[int, str]]:
        """Settle the nearest open node and yield a repair for each edge to a node settled by ``other``."""
        node = abs(heapq.heappop(self._heap)[1])
        cost, audit = self.settled[node] = self._labels[node]
        for target, edge_cost, edits in self.edges[node]:
            label = (cost + edge_cost, self._joined(audit, edits))
            if target not in self._labels or label < self._labels[target]:
                self._labels[target] = label
                heapq.heappush(self._heap, (label[0], self._direction * target))
            if other_label := other.settled.get(target):
                yield label[0] + other_label[0], self._joined(label[1], other_label[1])

    def _joined(self, audit: str, extension: str) -> str:
        return audit + extension if self._direction > 0 else extension + audit

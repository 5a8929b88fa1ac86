"""Minimum-cost repair of conversation structure (see ``edit_lattice``).

Conversations are repaired in *sections* with row and byte limits, and nearly all fit in one.
Longer conversations are split, and the cost of each section is computed in parallel for every pair
of grammar states. Only these cost matrices are streamed through a single task to choose the state
at each boundary, so the result is identical to a single search over the whole conversation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridpanel.llm.edit_lattice import (
    CLOSED,
    OPEN_STATES,
    START,
    STATES,
    EditCosts,
    RowShape,
    apply_audit,
    find_min_cost_repair,
)
from gridpanel.llm.expressions import null_to_empty
from gridpanel.operators.reshape import union_by_name
from gridpanel.storage.scratch import Lookup, materialize, materialize_result

DEFAULT_COSTS = EditCosts()
DEFECT_TYPES = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

_SECTIONS_PER_BATCH = 64
_SEARCH_CACHE_SIZE = 1024

_ROW_BYTES = "bigint(octet_length(row.role)) + octet_length(row.text)"
_SORTED_ROWS = "sort_array(collect_list(row)) AS rows"

_SECTION_KEYS = ["conv_id", "section"]
_KEY_SCHEMA = "conv_id long, section long"
_OUTCOME_SCHEMA = (
    f"{', '.join(f'{name} long' for name in METRIC_COLUMNS)}, audit string"
)
_REPAIRED_SCHEMA = (
    f"{_KEY_SCHEMA}, is_whole boolean, {_OUTCOME_SCHEMA}, "
    "turns array<struct<turn long, role string, text string>>"
)
_LAST_TURN_TYPE = "struct<turn long, role string>"
_COSTS_SCHEMA = f"{_KEY_SCHEMA}, costs array<array<double>>, preferred array<array<int>>, last {_LAST_TURN_TYPE}"
_GOALS_SCHEMA = f"{_KEY_SCHEMA}, goals array<int>, last {_LAST_TURN_TYPE}"
_BOUNDARY_STATES_SCHEMA = (
    f"{_KEY_SCHEMA}, entry int, goal int, before {_LAST_TURN_TYPE}"
)


@materialize_result
def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    section_rows: int = 512,
    section_bytes: int = 1 << 20,
) -> DataFrame:
    """Repair each conversation of ``(conv_id, turn, role, text)`` rows into a valid one.

    Returns one row per section with its repaired ``turns``, the ``cost`` and ``audit`` of its
    edits, and defect counts. Pass the result to ``explode_repaired_turns`` or
    ``build_repair_report``. A section has at most ``section_rows`` rows and, excluding its last
    row, at most ``section_bytes`` of role and text data. Neither limit affects the repair.

    Each row is classified by its first matching defect: *blank*, *duplicate* of an earlier role and
    text, or *truncated* if it does not end a sentence. Blank and duplicate rows are always deleted.
    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between
    adjacent rows. Cost ties are broken by the lexicographically smallest audit string.

    Rows are ordered by turn (nulls first), then role, then text. A null role or text is treated as
    empty, and texts are evaluated and kept in full regardless of length. Repeated rows count as
    duplicates. Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    if min(*costs, section_rows, section_bytes) < 1:
        raise ValueError("the costs, section_rows and section_bytes must be positive")
    row = F.struct(
        F.col("turn").cast("long").alias("turn"),
        null_to_empty("role"),
        null_to_empty("text"),
    )
    rows = turns.select(F.col("conv_id").cast("long"), row.alias("row")).dropna(
        subset="conv_id"
    )
    is_long = F.expr(
        f"count(*) > {section_rows:d} OR sum({_ROW_BYTES}) > {section_bytes:d}"
    )
    long_conv_ids = Lookup(
        rows.groupBy("conv_id").agg(is_long.alias("is_long")).where("is_long")
    )
    if long_conv_ids.rows.isEmpty():
        sections = _as_single_sections(rows)
    else:
        short_convs = rows.join(long_conv_ids.join_side, "conv_id", "left_anti")
        long_convs = rows.join(long_conv_ids.join_side, "conv_id", "left_semi")
        sections = union_by_name(
            [
                _as_single_sections(short_convs),
                _split_into_sections(long_convs, costs, section_rows, section_bytes),
            ]
        )
    return _map_partitions(
        sections, partial(_repair_sections, costs=costs), _REPAIRED_SCHEMA
    )


def explode_repaired_turns(sections: DataFrame) -> DataFrame:
    """Explode sections into one row per turn, with ``section`` and ``place`` as the sort keys.

    Inserted turns have a null ``turn``.
    """
    exploded = sections.select(
        *_SECTION_KEYS, F.posexplode("turns").alias("place", "row")
    )
    return exploded.select(*_SECTION_KEYS, "place", "row.*")


def build_repair_report(sections: DataFrame) -> DataFrame:
    """Return each conversation's metrics, audit string and the SHA-256 of its ``role:text`` lines.

    Hashing is sequential, so the sections of a split conversation are streamed through one task.
    """
    lines = F.expr(
        r"array_join(transform(turns, t -> concat(t.role, ':', t.text)), '\n')"
    )
    serialized = sections.withColumn("lines", lines).drop("turns")
    digest = F.sha2("lines", 256).alias("repaired_sha256")
    single_section = serialized.where("is_whole").select(
        "conv_id", *METRIC_COLUMNS, "audit", digest
    )
    multi_section = _partition_and_sort(serialized.where("NOT is_whole"))
    return single_section.union(
        _map_partitions(
            multi_section,
            _aggregate_sections,
            f"conv_id long, {_OUTCOME_SCHEMA}, repaired_sha256 string",
        )
    )


def _as_single_sections(rows: DataFrame) -> DataFrame:
    grouped = rows.repartition("conv_id").groupBy("conv_id").agg(F.expr(_SORTED_ROWS))
    return grouped.selectExpr(
        "*", "0L AS section", f"{START} AS entry", f"{CLOSED} AS goal"
    )


def _split_into_sections(
    rows: DataFrame, costs: EditCosts, section_rows: int, section_bytes: int
) -> DataFrame:
    """Split long conversations into sections with the context to repair each independently."""
    row_id = F.monotonically_increasing_id()
    # A unique id in the sort key lets even identical rows spread across partitions, avoiding skew.
    ordered = rows.withColumn("serial", row_id).orderBy("conv_id", "row", "serial")
    numbered = materialize(ordered.withColumn("serial", row_id))
    preceding_window = Window.partitionBy("conv_id", "block").orderBy("serial")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    materialized = materialize(
        numbered.withColumn("block", F.expr(f"serial DIV {section_rows:d}"))
        .withColumn(
            "bytes_before",
            F.zeroifnull(F.sum(F.expr(_ROW_BYTES)).over(preceding_window)),
        )
        .groupBy("conv_id", "block", F.expr(f"bytes_before DIV {section_bytes:d}"))
        .agg(F.min("serial").alias("section"), F.expr(_SORTED_ROWS))
        .select(*_SECTION_KEYS, "rows")
    )
    sections = materialized.join(
        Lookup(_find_cross_section_duplicates(materialized)).join_side,
        _SECTION_KEYS,
        "left",
    )
    section_costs = _map_partitions(
        sections, partial(_compute_section_costs, costs=costs), _COSTS_SCHEMA
    )
    reverse_ordered = section_costs.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("section")
    )
    goal_states = _map_partitions(reverse_ordered, _choose_goal_states, _GOALS_SCHEMA)
    return sections.join(
        Lookup(
            _map_partitions(
                _partition_and_sort(goal_states),
                _resolve_boundary_states,
                _BOUNDARY_STATES_SCHEMA,
            )
        ).join_side,
        _SECTION_KEYS,
    )


def _find_cross_section_duplicates(sections: DataFrame) -> DataFrame:
    """Find the positions of rows whose role and text already appear in an earlier section."""
    content_hash = F.expr(
        "sha2(concat(length(row.role), ':', row.role, row.text), 256)"
    )
    section_hashes = (
        sections.select(*_SECTION_KEYS, F.posexplode("rows").alias("place", "row"))
        .groupBy(*_SECTION_KEYS, content_hash.alias("content"))
        .agg(F.min("place").alias("place"))
    )
    first_seen = section_hashes.groupBy("conv_id", "content").agg(
        F.min("section").alias("first_section")
    )
    duplicates = section_hashes.join(first_seen, ["conv_id", "content"]).where(
        "section > first_section"
    )
    return duplicates.groupBy(*_SECTION_KEYS).agg(
        F.collect_list("place").alias("seen_earlier")
    )


def _partition_and_sort(sections: DataFrame) -> DataFrame:
    return sections.repartition("conv_id").sortWithinPartitions(*_SECTION_KEYS)


def _map_partitions(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply a generator to each partition's rows as dicts, in small batches to limit memory use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = func(
            row
            for batch in batches
            for start in range(0, len(batch), _SECTIONS_PER_BATCH)
            for row in batch.slice(start, _SECTIONS_PER_BATCH).to_pylist()
        )
        while chunk := list(islice(rows, _SECTIONS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _get_row_shapes(section: dict) -> tuple[RowShape, ...]:
    contents = [(row["role"], row["text"]) for row in section["rows"]]
    seen = {contents[pos] for pos in section.get("seen_earlier") or ()}
    shapes = []
    for role, text in contents:
        if not (stripped := text.rstrip(_WHITESPACE)):
            defect = "blank"
        elif (role, text) in seen:
            defect = "duplicate"
        else:
            defect = None if stripped[-1] in _SENTENCE_ENDS else "truncated"
        seen.add((role, text))
        shapes.append((role[:1], defect))
    return tuple(shapes)


def _compute_section_costs(
    sections: Iterable[dict], costs: EditCosts
) -> Iterator[dict]:
    """For each entry state, compute the cost to each goal state and rank goals by audit string."""
    for section in sections:
        shapes, cost_matrix, preferred = _get_row_shapes(section), [], []
        for entry in OPEN_STATES:
            repairs = [
                find_min_cost_repair(shapes, costs, entry, goal) for goal in STATES
            ]
            by_audit = sorted(
                (repair.audit, goal) for goal, repair in enumerate(repairs) if repair
            )
            cost_matrix.append(
                [repair.cost if repair else math.inf for repair in repairs]
            )
            preferred.append([goal for _, goal in by_audit])
        last_row = section["rows"][-1]
        last_turn = {"turn": last_row["turn"], "role": last_row["role"][:1]}
        yield section | {
            "costs": cost_matrix,
            "preferred": preferred,
            "last": last_turn,
        }


def _choose_goal_states(priced: Iterable[dict]) -> Iterator[dict]:
    """Choose each entry state's goal on a minimum-cost path to the end, breaking ties by audit."""
    for _, reversed_sections in groupby(priced, itemgetter("conv_id")):
        remaining_costs = np.where(np.equal(STATES, CLOSED), 0.0, math.inf)
        for section in reversed_sections:
            totals = np.add(section["costs"], remaining_costs)
            goals = [
                min(states, key=entry_totals.item)
                for states, entry_totals in zip(section["preferred"], totals)
            ]
            yield section | {"goals": goals}
            remaining_costs = np.append(totals.min(axis=1), math.inf)


def _resolve_boundary_states(chosen: Iterable[dict]) -> Iterator[dict]:
    for _, conversation in groupby(chosen, itemgetter("conv_id")):
        entry, prev_turn = START, None
        for section in conversation:
            yield section | {
                "entry": entry,
                "goal": section["goals"][entry],
                "before": prev_turn,
            }
            entry = section["goals"][entry]
            prev_turn = section["last"]


def _repair_sections(sections: Iterable[dict], costs: EditCosts) -> Iterator[dict]:
    cached_search = lru_cache(_SEARCH_CACHE_SIZE)(find_min_cost_repair)
    for section in sections:
        rows, prev_turn, shapes = (
            section["rows"],
            section.get("before"),
            _get_row_shapes(section),
        )
        repair = cached_search(shapes, costs, section["entry"], section["goal"])
        edited = apply_audit(
            repair.audit, [row["role"] for row in rows], section["entry"]
        )
        rows_with_prev = [prev_turn, *rows] if prev_turn else rows
        turn_numbers = (
            row["turn"] for row in rows_with_prev if row["turn"] is not None
        )
        role_initials = (row["role"][:1] for row in rows_with_prev)
        defects = [defect for _, defect in shapes]
        yield {
            "conv_id": section["conv_id"],
            "section": section["section"],
            "is_whole": not prev_turn and section["goal"] == CLOSED,
            "gaps": sum(
                max(curr - prev - 1, 0) for prev, curr in pairwise(turn_numbers)
            ),
            **{defect: defects.count(defect) for defect in DEFECT_TYPES},
            "illegal": sum(
                pair not in _VALID_ROLE_TRANSITIONS for pair in pairwise(role_initials)
            ),
            **repair._asdict(),
            "turns": [
                (
                    (None, role, "")
                    if pos is None
                    else (rows[pos]["turn"], role, rows[pos]["text"])
                )
                for pos, role in edited
            ],
        }


def _aggregate_sections(sections: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conversation in groupby(sections, itemgetter("conv_id")):
        totals = Counter()
        audits = []
        digest = sha256()
        separator = ""
        for section in conversation:
            totals.update({name: section[name] for name in METRIC_COLUMNS})
            audits.append(section["audit"])
            if section["lines"]:
                digest.update((separator + section["lines"]).encode())
                separator = "\n"
        outcome = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
        yield {"conv_id": conv_id, **totals, **outcome}

"""Column expression helpers for operators that use only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string, preserving its name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def id_and_text() -> list[Column]:
    """Return the ``doc_id`` and ``text`` projection that isolates operators from other columns."""
    return [F.col("doc_id").cast("long").alias("doc_id"), null_to_empty("text")]


def nested_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal column."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array column."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as ``(start, end, text)``, with code point offsets."""

    def add_offsets(matches: Column) -> Column:
        segment_lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(F.concat_ws("", gap, match)),
        )
        ends = F.slice(let(segment_lengths, _prefix_sums), 1, F.size(matches))
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("text"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(F.size(matches) > 0, add_offsets(matches)).otherwise(
            F.array()
        ),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending to an array would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda x, index: x + F.zeroifnull(F.get(sums, index - stride))
        )

    levels = F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int"))
    return F.aggregate(levels, numbers, scan_step)

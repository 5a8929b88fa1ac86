"""Missing-value handling, comparisons and binning for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(column: str) -> Column:
    """Replace NaN with null so that aggregates skip it and comparisons never match it."""
    return F.expr(f"nanvl(`{column}`, NULL)")


def is_above(column: str, threshold: Column | float) -> Column:
    """Check whether a value exceeds a threshold. Return false, not null, if either is missing."""
    return F.coalesce(nan_to_null(column) > threshold, F.lit(False))


def bin_number(column: str, edges: Sequence[float]) -> Column:
    """Return the 1-based bin index of a value, or null if it is out of range.

    A bin includes its lower edge and excludes its upper edge, which may be infinite.
    """
    cases = " ".join(
        f"WHEN `{column}` >= double('{low}') AND `{column}` < double('{high}') THEN {index}"
        for index, (low, high) in enumerate(pairwise(edges), start=1)
    )
    return F.expr(f"CASE {cases} END")

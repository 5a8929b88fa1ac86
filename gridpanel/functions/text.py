"""String helpers for station names and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(column: str) -> Column:
    """Lowercase a name and keep only ``a-z`` and ``0-9``. Null becomes an empty string."""
    return F.expr(f"regexp_replace(lower(coalesce(`{column}`, '')), '[^a-z0-9]+', '')")


def base_name(path: str) -> Column:
    """Return the part of a path column after the last slash."""
    return F.substring_index(path, "/", -1)


def top_level_dir(path: str) -> Column:
    """Return the part of a path column before the first slash."""
    return F.substring_index(path, "/", 1)

"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import math
import re
import zipfile
import zlib
from datetime import datetime
from fractions import Fraction


def normalize_name(name: str | None) -> str:
    return "".join(
        char for char in (name or "").lower() if char.isascii() and char.isalnum()
    )


def lcs_length(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for column, y in enumerate(b):
            row.append(
                prev_row[column] + 1 if x == y else max(prev_row[column + 1], row[-1])
            )
    return row[-1]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for column, y in enumerate(b):
            row.append(
                min(prev_row[column] + (x != y), prev_row[column + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def weighted_score(a: str, b: str) -> int:
    shorter, longer = sorted((a, b), key=len)
    if not shorter:
        return 0

    def lcs_ratio(other: str) -> int:
        return round(
            Fraction(200 * lcs_length(shorter, other), len(shorter) + len(other))
        )

    if 2 * len(longer) < 3 * len(shorter):
        return lcs_ratio(longer)
    weight = Fraction(6 if len(longer) > 8 * len(shorter) else 9, 10)
    partial_ratio = max(
        lcs_ratio(longer[start : start + len(shorter)]) for start in range(len(longer))
    )
    return round(max(lcs_ratio(longer), weight * partial_ratio))


def edit_score(a: str, b: str) -> int:
    max_len = max(len(a), len(b))
    return (
        round(Fraction(100 * (max_len - edit_distance(a, b)), max_len))
        if a and b
        else 0
    )


def read_csv_members(content: bytes) -> list[tuple[str, bytes]] | None:
    """Return the path and bytes of each CSV member, or None if any of the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = [
                (member.filename, archive.read(member)) for member in archive.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return None
    return [(path, data) for path, data in members if path.lower().endswith(".csv")]


def parse_report_values(
    text: str, measure: str
) -> list[tuple[datetime, str, float | None]]:
    """Return (time, region, measure value) per valid record, or [] if the report is malformed."""
    records = [next(csv.reader([line]), []) for line in text.split("\n")]
    header = records[1] if len(records) > 1 else []
    data = [record for record in records if record[:1] == ["D"]]
    if not {"SETTLEMENTDATE", "REGIONID"} <= set(header) or any(
        len(r) > len(header) for r in data
    ):
        return []
    row_dicts = (dict(zip(header, record)) for record in data)
    values = (
        (_parse_time(r.get("SETTLEMENTDATE")), r.get("REGIONID"), r.get(measure))
        for r in row_dicts
    )
    return [
        (time, region, _number(value))
        for time, region, value in values
        if time and region
    ]


def _parse_time(text: str | None) -> datetime | None:
    try:
        well_formed = re.fullmatch(r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d", text or "")
        return well_formed and datetime.strptime(text, "%Y/%m/%d %H:%M:%S")
    except ValueError:
        return None


def _number(text: str | None) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None

"""SQL expressions for parsing CSV files whose schemas differ and so cannot share one scan.

Each function takes and returns SQL strings. ``split_fields`` preserves quotes, and only the fields
a job selects are then parsed, with ``parse_text_field`` or ``parse_numeric_field``. All regexes
are possessive and run in linear time.
"""

from __future__ import annotations

_FIELD = r',((?:"[^"]*+"?)*+[^,]*+)'
_QUOTES = r'\A"|"("?)'
_CLOSED_QUOTES = r'(?:"[^"]*+")*+'
_ENDS_IN_QUOTES = rf'\A(?:{_CLOSED_QUOTES}(?!")[^,]*+,)*+{_CLOSED_QUOTES}"[^"]*+\z'
_NUMBER = r'\A("?)[-+.0-9eE \t]++\1\z'
_FINITE_NUMBER_FAST_PATH = r"\A[-.0-9]{1,300}+\z"


def split_fields(record: str) -> str:
    """Split a record into fields, preserving quotes and stripping a trailing carriage return.

    An opening quote is only recognised at the start of a field. Most records have no quoted
    commas and use a plain split, which is much faster than the regex.
    """
    text = (
        rf"IF(endswith({record}, '\r'), left({record}, length({record}) - 1), {record})"
    )
    has_quoted_comma = "(piece, place) -> place % 2 = 1 AND contains(piece, ',')"
    return f"""IF(
        size(filter(split({record}, '"'), {has_quoted_comma})) = 0,
        split({text}, ','),
        regexp_extract_all(concat(',', {text}), r'{_FIELD}', 1)
    )"""


def parse_text_field(field: str) -> str:
    """Unquote a field without trimming it. Missing or empty fields become null."""
    return f"""CASE
        WHEN {field} IN ('', '"', '""') THEN NULL
        WHEN startswith({field}, '"') THEN regexp_replace({field}, r'{_QUOTES}', '$1')
        ELSE {field}
    END"""


def parse_numeric_field(field: str) -> str:
    """Parse a field as a double, or null if it is missing, empty or not a finite decimal number."""
    number = f"""try_cast(replace({field}, '"') AS DOUBLE)"""
    return f"""CASE
        WHEN {field} RLIKE r'{_FINITE_NUMBER_FAST_PATH}' THEN try_cast({field} AS DOUBLE)
        WHEN {field} RLIKE r'{_NUMBER}' AND abs({number}) < double('inf') THEN {number}
    END"""


def parse_text_fields(record: str) -> str:
    """Parse all fields of a record as strings."""
    return f"transform({split_fields(record)}, field -> {parse_text_field('field')})"


def ends_in_quotes(line: str, starts_in_quotes: bool) -> str:
    """Check whether a line ends inside a quoted field."""
    text = f"""concat('"', {line})""" if starts_in_quotes else line
    return f"{text} RLIKE r'{_ENDS_IN_QUOTES}'"

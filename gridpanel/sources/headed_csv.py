"""Read externally produced CSV files in parallel, selecting columns by header name.

A first pass finds each file's header and whether it has multiline values, which cannot be
determined from a single split. Lines in such files are reassembled into records; in all other
files, each line is a record. The same parser handles both cases, so the results are consistent.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.csv_fields import (
    ends_in_quotes,
    parse_text_field,
    split_fields,
    parse_text_fields,
)
from gridpanel.sources.landing import number_lines, read_split_lines, with_sequence_id
from gridpanel.sources.multiline import join_continued_lines
from gridpanel.storage.files import Location
from gridpanel.storage.scratch import Lookup

# In a folder, files starting with ``_`` or ``.`` are writer metadata unless they end in ``.csv``.
_TABLE_FILE_PATTERNS = ("[!_.]*", "[_.]*.[cC][sS][vV]")
_NOT_BLANK = r"line_text NOT IN ('', '\r')"


def read_named_columns(
    location: Location,
    columns: Sequence[str],
    optional: Collection[str] = (),
    numbered: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read each record's ``file_path``, ``line_no`` if ``numbered``, and ``columns`` as strings.

    ``location`` is a file or a folder of files, whose headers may differ in column order and count.
    Names match case-insensitively, with exact matches preferred. All but the ``optional`` columns
    are required. Fields beyond the header are ignored, or raise an error if ``strict``. Empty and
    missing values are null. Blank lines and repeated headers are skipped.
    """
    records, headers = _read_records_and_headers(location, numbered)
    layouts = Lookup(_parse_header_layouts(headers, columns))
    _validate_header_layouts(
        layouts.rows, location, [name for name in columns if name not in optional]
    )
    width_error = "raise_error(concat(file_path, ' has a record longer than its header: ', line_text))"
    column_exprs = (
        f"{parse_text_field(f'get(fields, places[{index}])')} AS `{name}`"
        for index, name in enumerate(columns)
    )
    # Null out header fields, as the optimizer may run a caller's filter before the header filter.
    is_record = F.expr("line_text != header")
    parsed = (
        records.join(layouts.join_side, "file_path")
        .filter(is_record)
        .withColumn("fields", F.when(is_record, F.expr(split_fields("line_text"))))
    )
    if strict:
        parsed = parsed.withColumn(
            "fields", F.expr(f"IF(size(fields) > width, {width_error}, fields)")
        )
    return parsed.selectExpr("file_path", *["line_no"] * numbered, *column_exprs)


def _read_records_and_headers(
    location: Location, numbered: bool
) -> tuple[DataFrame, DataFrame]:
    if location.is_file():
        lines = read_split_lines(
            location.parent(), [location.pattern.rpartition("/")[2]]
        )
    else:
        lines = read_split_lines(location, _TABLE_FILE_PATTERNS)
    if numbered:
        return _reassemble_records(with_sequence_id(lines))
    has_open_quote = (
        f"""contains(line_text, '"') AND {ends_in_quotes("line_text", False)}"""
    )
    by_file = with_sequence_id(lines).filter(_NOT_BLANK).groupBy("file_path")
    # Including collect_set makes Spark use hash aggregation instead of sorting the lines by file.
    files = Lookup(
        by_file.agg(
            F.expr("min_by(line_text, struct(split_start, serial)) AS header"),
            F.expr(f"array_max(collect_set({has_open_quote})) AS spans_lines"),
        )
    )
    single_line_records = lines.filter(_NOT_BLANK).selectExpr(
        "file_path", "bigint(NULL) AS line_no", "line_text"
    )
    single_line_headers = files.rows.filter("NOT spans_lines").drop("spans_lines")
    if files.rows.filter("spans_lines").isEmpty():
        return single_line_records, single_line_headers
    multiline_files = files.join_side.filter("spans_lines")
    records, headers = _reassemble_records(
        with_sequence_id(lines).join(multiline_files, "file_path", "left_semi")
    )
    remaining_records = single_line_records.join(
        multiline_files, "file_path", "left_anti"
    )
    return records.unionByName(remaining_records), headers.union(single_line_headers)


def _reassemble_records(line_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    records = join_continued_lines(number_lines(line_groups)).filter(_NOT_BLANK)
    return records, records.groupBy("file_path").agg(
        F.expr("min_by(line_text, line_no) AS header")
    )


def _parse_header_layouts(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each header's ``width``, 0-based indexes (``places``) and missing names (``lacks``)."""

    def find_index(name: Column) -> Column:
        exact_pos = F.array_position("names", name)
        case_insensitive_pos = F.array_position(
            F.transform("names", F.lower), F.lower(name)
        )
        return (
            F.when(exact_pos > 0, exact_pos).otherwise(case_insensitive_pos).cast("int")
            - 1
        )

    requested_columns = F.lit(list(columns))
    return headers.withColumn("names", F.expr(parse_text_fields("header"))).select(
        "file_path",
        "header",
        F.size("names").alias("width"),
        F.transform(requested_columns, find_index).alias("places"),
        F.filter(requested_columns, lambda name: find_index(name) < 0).alias("lacks"),
    )


def _validate_header_layouts(
    layouts: DataFrame, location: Location, required: list[str]
) -> None:
    missing = F.array_intersect("lacks", F.lit(required)).alias("absent")
    worst_file = (
        layouts.select("file_path", missing).orderBy(F.size("absent").desc()).first()
    )
    if worst_file is None:
        raise ValueError(f"{location} has no header")
    if worst_file.absent:
        names = ", ".join(worst_file.absent)
        raise ValueError(
            f"{worst_file.file_path} has no column headed {names}; see {location}"
        )

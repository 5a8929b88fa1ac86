"""Readers for multi-record CSV reports, where each file is parsed using its own header.

A report's first field gives the record type: ``C`` for the banner and footer, ``I`` for the
header on line 2 and ``D`` for data. Four envelope fields precede the columns. Headers differ
between files, so each is reduced to a *layout* (the positions of the requested columns) and
joined to the file's lines. Lines are never grouped by file, regardless of file size.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.csv_fields import (
    parse_numeric_field,
    parse_text_field,
    split_fields,
    parse_text_fields,
)
from gridpanel.functions.text import top_level_dir
from gridpanel.functions.times import day_of, parse_timestamp
from gridpanel.schemas import DAY_KEYS, MarketDataset
from gridpanel.sources.landing import is_in_folders, repartition_lines
from gridpanel.storage.scratch import Lookup, materialize

HEADER_LINE = 2
ENVELOPE_FIELDS = 4
MARKET_KEYS = ("settlementdate", "regionid")

_VALIDATION_FLAGS = ("has_header", "has_keys", "too_long", "bad_time")
_PARTIAL_AGGREGATES = ("sum", "count")


class MarketReports(NamedTuple):
    """Records from a dataset's valid files, plus the skipped files and their validation status."""

    records: DataFrame
    skipped: DataFrame


def is_record(record_type: str, line_col: str = "line_text") -> Column:
    """Return whether the first field of a line equals ``record_type``."""
    return F.col(line_col).rlike(rf'\A(?:{record_type}|"{record_type}")(?:,|\r?\z)')


def is_header() -> Column:
    """Return whether a line is the report header."""
    return (F.col("line_no") == HEADER_LINE) & is_record("I")


def is_csv_file() -> Column:
    """Return whether the file path has a report extension (``.csv`` or ``.CSV``)."""
    return F.expr("endswith(file_path, '.csv') OR endswith(file_path, '.CSV')")


def declared_line_count() -> Column:
    """Extract the file's line count from a footer line, or return null for any other line."""
    footer_pattern = r'\A("?)C\1,("?)END OF REPORT\2,("?)(\d+)\3\r?\z'
    return F.when(
        is_record("C"),
        F.regexp_extract("line_text", footer_pattern, 4).try_cast("bigint"),
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array column, preserving quotes."""
    return lines.selectExpr("*", f"{split_fields('line_text')} AS fields")


def column_names(header: str) -> Column:
    """Extract a header's column names, skipping envelope fields, which may duplicate a name."""
    return F.expr(
        f"filter({parse_text_fields(header)}, (name, index) -> index >= {ENVELOPE_FIELDS})"
    )


def parse_report_headers(lines: DataFrame) -> DataFrame:
    """Return ``(file_path, names)`` for each file that has a header."""
    return lines.filter(is_header()).select(
        "file_path", column_names("line_text").alias("names")
    )


def read_text_report(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` from every data record as strings. Columns missing from a file are null."""
    layouts = parse_report_headers(lines).selectExpr(
        "file_path",
        *(f"{_position(repr(name.upper()))} AS `{name}`" for name in columns),
    )
    records = lines.filter(is_record("D")).join(layouts, "file_path", "left")
    return with_fields(records).selectExpr(
        *(
            f"{parse_text_field(f'get(fields, `{name}`)')} AS `{name}`"
            for name in columns
        )
    )


def market_layout(columns: Sequence[str]) -> Column:
    """Build a layout struct from a header's ``names``: field count, key and column positions."""
    names_sql = ", ".join(repr(name.upper()) for name in columns)
    return F.expr(f"""struct(
            size(names) + {ENVELOPE_FIELDS} AS width,
            {_position("'SETTLEMENTDATE'")} AS time_at,
            {_position("'REGIONID'")} AS region_at,
            transform(CAST(array({names_sql}) AS ARRAY<STRING>), name -> {_position("name")})
                AS columns_at
        )""")


def parse_market_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the keys, ``columns`` and two validation flags to lines that have a ``layout`` column.

    All columns are parsed as doubles, except for the publication timestamp ``lastchanged``.
    """
    extracted_df = with_fields(lines).selectExpr(
        "*",
        f"{parse_text_field('get(fields, layout.time_at)')} AS time_text",
        f"{parse_text_field('get(fields, layout.region_at)')} AS regionid",
        "transform(layout.columns_at, place -> get(fields, place)) AS wanted",
    )
    parsed_df = extracted_df.withColumns(
        {
            "settlementdate": parse_timestamp(F.col("time_text")),
            "numbers": F.expr(
                f"transform(wanted, field -> {parse_numeric_field('field')})"
            ),
        }
    )
    value_cols = (
        (
            parse_timestamp(F.expr(parse_text_field(f"wanted[{index}]"))).alias(name)
            if name == "lastchanged"
            else F.expr(f"numbers[{index}] AS {name}")
        )
        for index, name in enumerate(columns)
    )
    return parsed_df.select(
        *lines.columns,
        *MARKET_KEYS,
        *value_cols,
        F.expr("size(fields) > layout.width AS too_long"),
        F.expr("time_text IS NOT NULL AND settlementdate IS NULL AS bad_time"),
    )


def validate_reports(lines: DataFrame, datasets: Sequence[MarketDataset]) -> DataFrame:
    """Validate every file in the datasets' directories and report its first failed check.

    ``verdict`` is one of ``not_csv``, ``no_header``, ``missing_key``, ``long_record``, ``bad_time``
    or ``accepted``. ``footer_ok`` is true if the last line declares the file's actual line count.
    """
    lines = lines.filter(is_in_folders(*(dataset.name for dataset in datasets)))
    return _build_validation_results(_parse_lines(lines, ()), datasets)


def read_market_reports(
    lines: DataFrame, dataset: MarketDataset, columns: Sequence[str]
) -> MarketReports:
    """Parse the keys and ``columns`` of a dataset, skipping entire files that fail validation.

    The text is parsed once and materialized, then reused for both validation and the records.
    """
    csv_lines = lines.filter(is_in_folders(dataset.name) & is_csv_file())
    parsed_df = materialize(_parse_lines(csv_lines, columns))
    status_df = _build_validation_results(parsed_df, [dataset])
    skipped = Lookup(
        status_df.filter("verdict != 'accepted'").select("file_path", "verdict")
    )
    valid_df = parsed_df.filter("is_data").join(
        skipped.join_side, "file_path", "left_anti"
    )
    records = valid_df.selectExpr("file_path", "line_no", *MARKET_KEYS, *columns)
    return MarketReports(records, skipped.rows)


def read_market_days(lines: DataFrame, dataset: MarketDataset) -> MarketReports:
    """Like ``read_market_reports``, but return means per day and region instead of raw records.

    Only per-file daily sums are materialized, and only header lines need a line number.
    """
    daily_sums, skipped = read_daily_sums_by_file(lines, dataset)
    return MarketReports(
        compute_daily_means(daily_sums, dataset).drop("record_count"), skipped
    )


def read_daily_sums_by_file(lines: DataFrame, dataset: MarketDataset) -> MarketReports:
    """Compute ``record_count`` and each measure's sum and count per valid file, day and region."""
    measures = dataset.daily_measures
    parsed_df = _parse_lines(
        lines.filter(is_in_folders(dataset.name) & is_csv_file()), measures
    )
    obs_date = F.when(F.col("is_data"), day_of("settlementdate")).alias("obs_date")
    daily_sums = materialize(
        parsed_df.groupBy(
            "file_path", *_VALIDATION_FLAGS, "is_data", obs_date, "regionid"
        ).agg(
            F.expr("count(*) AS record_count"),
            *(
                F.expr(f"{agg}({m}) AS {agg}_{m}")
                for m in measures
                for agg in _PARTIAL_AGGREGATES
            ),
        )
    )
    status_df = _aggregate_validation_flags(daily_sums).select(
        "file_path", _validation_status([dataset]).alias("verdict")
    )
    skipped = Lookup(status_df.filter("verdict != 'accepted'"))
    valid_df = daily_sums.dropna(subset=list(DAY_KEYS)).join(
        skipped.join_side, "file_path", "left_anti"
    )
    return MarketReports(valid_df.drop(*_VALIDATION_FLAGS, "is_data"), skipped.rows)


def compute_daily_means(daily_sums: DataFrame, dataset: MarketDataset) -> DataFrame:
    """Compute ``record_count`` and means per day and region from ``read_daily_sums_by_file``."""
    means = (
        f"try_divide(sum(sum_{m}), sum(count_{m})) AS {m}"
        for m in dataset.daily_measures
    )
    return daily_sums.groupBy(*DAY_KEYS).agg(
        *map(F.expr, ["sum(record_count) AS record_count", *means])
    )


def _position(name_sql: str) -> str:
    """Build SQL for the zero-based index of the first field named ``name_sql``, null if absent."""
    position_sql = f"CAST(array_position(names, {name_sql}) AS INT)"
    return f"IF({position_sql} > 0, {position_sql} + {ENVELOPE_FIELDS - 1}, NULL)"


def _parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each line into values and validation flags, dropping the raw text."""
    layouts = parse_report_headers(lines).select(
        "file_path", market_layout(columns).alias("layout")
    )
    flagged_df = (
        repartition_lines(lines)
        .join(Lookup(layouts).join_side, "file_path", "left")
        .withColumns(
            {
                "is_data": is_record("D"),
                "declared_lines": declared_line_count(),
                "has_header": F.expr("layout IS NOT NULL"),
                "has_keys": F.expr(
                    "layout.time_at IS NOT NULL AND layout.region_at IS NOT NULL"
                ),
            }
        )
    )
    return parse_market_records(flagged_df, columns).drop("line_text", "layout")


def _aggregate_validation_flags(parsed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return parsed_df.groupBy("file_path").agg(
        F.expr("bool_or(has_header) AS has_header"),
        F.expr("bool_or(has_keys) AS has_keys"),
        F.expr("bool_or(is_data AND too_long) AS too_long"),
        F.expr("bool_or(is_data AND bad_time) AS bad_time"),
        *extra_aggs,
    )


def _validation_status(datasets: Sequence[MarketDataset]) -> Column:
    is_strict = top_level_dir("file_path").isin(
        [ds.name for ds in datasets if ds.strict_times]
    )
    return (
        F.when(~is_csv_file(), "not_csv")
        .when(F.expr("NOT has_header"), "no_header")
        .when(F.expr("NOT has_keys"), "missing_key")
        .when(F.col("too_long"), "long_record")
        .when(is_strict & F.col("bad_time"), "bad_time")
        .otherwise("accepted")
    )


def _build_validation_results(
    parsed_df: DataFrame, datasets: Sequence[MarketDataset]
) -> DataFrame:
    file_stats = _aggregate_validation_flags(
        parsed_df,
        F.expr("count_if(is_data) AS record_count"),
        F.expr(
            "count_if(is_data AND (settlementdate IS NULL OR regionid IS NULL)) AS keyless"
        ),
        F.expr("max_by(declared_lines, line_no) <=> count(*) AS footer_ok"),
    )
    derived_cols = {
        "dataset": top_level_dir("file_path"),
        "verdict": _validation_status(datasets),
    }
    return file_stats.withColumns(derived_cols).selectExpr(
        "file_path",
        "dataset",
        "verdict",
        "record_count",
        "IF(verdict = 'accepted', keyless, NULL) AS keyless_count",
        "footer_ok",
    )

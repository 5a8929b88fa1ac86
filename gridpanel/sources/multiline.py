"""Reassemble CSV records whose quoted fields span lines, without reading files sequentially.

Whether a line starts inside quotes depends on every preceding line. However, each line, and each
block of lines, can be evaluated for both starting states. Composing the blocks' state transitions
gives the actual quote state at the start of each block, and from that the state of every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridpanel.functions.csv_fields import ends_in_quotes
from gridpanel.operators.ordered import running_max
from gridpanel.sources.landing import repartition_lines
from gridpanel.storage.scratch import Lookup, materialize

LINES_PER_BLOCK = 50_000
RECORD_LIMIT_SETTING = "spark.gridpanel.recordLimitBytes"
DEFAULT_RECORD_LIMIT_BYTES = 128 * 1024 * 1024

_BLOCK_KEYS = ["file_path", "block"]


def join_continued_lines(lines: DataFrame) -> DataFrame:
    """Return one row per record, numbered by its first line, preserving embedded newlines.

    Only small per-line metadata and the text of multiline records are grouped. An unclosed quote
    would turn the rest of its file into one record, so sizes are checked before lines are
    concatenated. A record over the limit raises an error that reports its first line.
    """
    line_keys = ["file_path", "line_no"]
    repartitioned = repartition_lines(lines)
    fragments = materialize(_find_record_fragments(repartitioned))
    fragments = running_max(
        fragments, ["file_path"], "block", "line_no", ["first_line"]
    )
    fragment_lookup = Lookup(fragments.select(*line_keys, "first_line", "size"))
    _check_record_sizes(fragment_lookup.rows)
    line_to_record = fragment_lookup.join_side.drop("size")
    sorted_lines_expr = "array_sort(collect_list(struct(line_no, line_text))).line_text"
    multiline_records = (
        lines.join(line_to_record, line_keys)
        .groupBy("file_path", "first_line")
        .agg(F.array_join(F.expr(sorted_lines_expr), "\n").alias("line_text"))
        .withColumnRenamed("first_line", "line_no")
    )
    return repartitioned.join(line_to_record, line_keys, "left_anti").unionByName(
        multiline_records
    )


def _check_record_sizes(pieces: DataFrame) -> None:
    limit = int(
        pieces.sparkSession.conf.get(
            RECORD_LIMIT_SETTING, str(DEFAULT_RECORD_LIMIT_BYTES)
        )
    )
    record_keys = ["file_path", "first_line"]
    sizes = pieces.groupBy(*record_keys).agg(F.expr("sum(size) + count(*) - 1 AS size"))
    if oversized := sizes.filter(F.col("size") > limit).orderBy(*record_keys).first():
        raise ValueError(
            f"the record on line {oversized.first_line} of {oversized.file_path} has {oversized.size} bytes; "
            f"close its quote, or raise {RECORD_LIMIT_SETTING}"
        )


def _find_record_fragments(lines: DataFrame) -> DataFrame:
    """Find the lines of multiline records, setting ``first_line`` on those that start a record."""
    line_transitions = lines.select(
        "file_path",
        "line_no",
        F.expr(f"line_no DIV {LINES_PER_BLOCK} AS block"),
        F.expr("octet_length(line_text) AS size"),
        F.expr(
            f"{ends_in_quotes('line_text', starts_in_quotes=False)} AS open_if_closed"
        ),
        F.expr(f"{ends_in_quotes('line_text', starts_in_quotes=True)} AS open_if_open"),
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    file_window = Window.partitionBy("file_path").orderBy("block")
    cumulative_transitions = _compose_transitions(line_transitions, block_window)
    block_transitions = cumulative_transitions.groupBy(*_BLOCK_KEYS).agg(
        F.expr("max_by(open_if_closed, line_no) AS open_if_closed"),
        F.expr("max_by(open_if_open, line_no) AS open_if_open"),
    )
    block_start_states = _compose_transitions(block_transitions, file_window).select(
        *_BLOCK_KEYS,
        F.lag("open_if_closed", 1, False).over(file_window).alias("enters_open"),
    )
    return (
        cumulative_transitions.join(block_start_states, _BLOCK_KEYS, "left")
        .withColumn(
            "ends_open", F.expr("IF(enters_open, open_if_open, open_if_closed)")
        )
        .withColumn(
            "starts_open",
            F.coalesce(F.lag("ends_open").over(block_window), "enters_open"),
        )
        .filter("starts_open OR ends_open")
        .selectExpr(
            *_BLOCK_KEYS,
            "line_no",
            "size",
            "IF(starts_open, NULL, line_no) AS first_line",
        )
    )


def _compose_transitions(transitions: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Compose each row's quote state transition with all preceding ones in the window.

    A transition preserves the state, toggles it, or resets it to a constant. The resulting state
    is the last reset value, or the initial state if there is none, inverted once per later toggle.
    """
    running_window = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggle_count = F.sum(F.expr("int(open_if_closed AND NOT open_if_open)")).over(
        running_window
    )
    reset_state = F.expr(
        "IF(open_if_closed = open_if_open, open_if_open != flipped, NULL)"
    )
    return (
        transitions.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn(
            "settled", F.last(reset_state, ignorenulls=True).over(running_window)
        )
        .withColumns(
            {
                "open_if_closed": F.expr("coalesce(settled, false) != flipped"),
                "open_if_open": F.expr("coalesce(settled, true) != flipped"),
            }
        )
        .drop("flipped", "settled")
    )

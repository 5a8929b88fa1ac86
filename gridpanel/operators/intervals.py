"""Interval operators: daily aggregation, merging, peak concurrency and time series lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.functions.numbers import nan_to_null
from gridpanel.functions.times import (
    day_of,
    interval_start,
    minutes_between,
    seconds_between,
)
from gridpanel.operators.ordered import running_sum
from gridpanel.operators.reshape import union_by_name
from gridpanel.storage.scratch import Lookup, materialize

# Time slot width for joins. Only affects performance; best set near the sampling interval.
_SLOT_MINUTES = 5
# Maximum intervals per key and month that one task sorts without pre-aggregation (tens of MB).
_MAX_STRETCHES_A_MONTH = 200_000


def expand_intervals(df: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each interval into one row per calendar day, splitting its duration evenly.

    Adds ``obs_date``, ``day_count`` and ``duration_minutes``. An interval ending at midnight
    includes the new day. Rows whose end is null or on an earlier date than the start are dropped.
    An end before the start on the same day gives a negative duration.
    """
    daily_df = df.filter(f"date({end}) >= date({start})").selectExpr(
        "*",
        f"explode(sequence(date({start}), date({end}))) AS obs_date",
        f"datediff(date({end}), date({start})) + 1 AS day_count",
    )
    return daily_df.withColumn(
        "duration_minutes", minutes_between(start, end) / F.col("day_count")
    )


def aggregate_day_spans(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Aggregate events into ``event_count`` and ``seconds`` per key, first day and last day.

    Events with a null or reversed date range are kept, so every key in ``df`` is preserved.
    """
    spans = df.groupBy(
        *keys, day_of(start).alias("first_day"), day_of(end).alias("last_day")
    )
    return spans.agg(
        F.expr("count(*) AS event_count"),
        F.sum(seconds_between(start, end)).alias("seconds"),
    )


def daily_totals(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute daily ``event_count`` and ``minutes`` from the output of ``aggregate_day_spans``.

    Days without events are omitted. Equivalent to summing ``expand_intervals``, but each span
    needs only two delta rows: its daily share is added on its first day and subtracted after its
    last. Shares are decimals, so they cancel exactly and totals do not depend on row order.
    """
    day_count = "datediff(last_day, first_day) + 1"
    share = f"CAST(CAST(seconds AS DECIMAL(37, 18)) / (60 * ({day_count})) AS DECIMAL(37, 18))"
    deltas_df = (
        spans.filter("last_day >= first_day")
        .withColumn("share", F.expr(share))
        .selectExpr(
            *keys,
            "stack(2, first_day, event_count, share, last_day + 1, -event_count, -share)"
            " AS (since, event_count, minutes)",
        )
        .groupBy(*keys, "since")
        .agg(
            F.expr("sum(event_count) AS event_count"), F.expr("sum(minutes) AS minutes")
        )
    )
    window = f"(PARTITION BY {', '.join(keys)} ORDER BY since)"
    running_totals_df = deltas_df.selectExpr(
        *keys,
        "since",
        f"lead(since) OVER {window} - 1 AS until",
        f"sum(event_count) OVER {window} AS event_count",
        f"sum(minutes) OVER {window} AS minutes",
    )
    return running_totals_df.filter("event_count > 0").selectExpr(
        "explode(sequence(since, until)) AS obs_date",
        *keys,
        "event_count",
        "double(minutes) AS minutes",
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the union of each key's intervals as disjoint ``(month, since, until)`` segments.

    Intervals are half-open, ``[start, end)``. They are first split at month boundaries and reduced
    to one per start time, so a window partition has at most one row per timestamp in its month.
    """
    months = f"sequence(trunc(date({start}), 'MONTH'), date({end}), INTERVAL 1 MONTH)"
    segments_df = (
        df.filter(f"{end} > {start}")
        .selectExpr(*keys, start, end, f"explode({months}) AS month")
        .selectExpr(
            *keys,
            "month",
            f"greatest({start}, CAST(month AS TIMESTAMP_NTZ)) AS since",
            f"least({end}, CAST(add_months(month, 1) AS TIMESTAMP_NTZ)) AS until",
        )
        .groupBy(*keys, "month", "since")
        .agg(F.expr("max(until) AS until"))
    )
    month_window = Window.partitionBy(*keys, "month").orderBy("since")
    prev_max_end = F.max("until").over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return segments_df.withColumn("since", F.greatest("since", prev_max_end)).filter(
        "until > since"
    )


def daily_coverage(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the ``minutes`` covered by at least one interval per key and ``obs_date``."""
    midnight = "CAST(obs_date AS TIMESTAMP_NTZ)"
    return (
        merge_intervals(df, keys, start, end)
        .selectExpr("*", "explode(sequence(date(since), date(until))) AS obs_date")
        .withColumns(
            {
                "since": F.expr(f"greatest(since, {midnight})"),
                "until": F.expr(f"least(until, {midnight} + INTERVAL 1 DAY)"),
            }
        )
        .filter("until > since")
        .groupBy(*keys, "month", "obs_date")
        .agg((F.sum(seconds_between("since", "until")) / 60).alias("minutes"))
        .drop("month")
    )


def peak_overlap(
    df: DataFrame, key: str, member: str, start: str, end: str
) -> DataFrame:
    """Return each key's distinct member count, peak concurrency and earliest peak time.

    A member is open while any of its intervals is active, and counts once even if they overlap.
    """
    segments_df = materialize(merge_intervals(df, [key, member], start, end))
    month_window = Window.partitionBy(key, "month").orderBy("instant")
    # A range frame applies all deltas at a timestamp together, so adjacent segments do not overlap.
    running_window = month_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peaks_df = (
        _open_count_deltas(segments_df, key)
        .withColumn("open", F.sum("change").over(running_window))
        .groupBy(key)
        .agg(
            F.expr("max(open) AS peak_open"),
            F.expr("min_by(instant, struct(-open, instant)) AS peak_at"),
        )
    )
    member_counts_df = segments_df.groupBy(key).agg(
        F.count_distinct(member).alias("member_count")
    )
    return member_counts_df.join(peaks_df, key)


def summarize_within(
    intervals: DataFrame,
    readings: DataFrame,
    key: str,
    start: str,
    end: str,
    time: str,
    value: str,
) -> DataFrame:
    """Add the ``value_count`` and ``value_mean`` of the key's readings in ``(start, end]``.

    Avoids a range join, which would pair each interval with all its readings, by looking up
    running totals at both endpoints. The lookup table grows with the time range rather than the
    number of intervals. ``intervals`` is read twice, so it should be materialized.
    """
    slotted_df = intervals.withColumns(
        {
            f"{bound}_slot": interval_start(bound, _SLOT_MINUTES)
            for bound in (start, end)
        }
    )
    slots_df = slotted_df.selectExpr(
        key, f"explode(array({start}_slot, {end}_slot)) AS instant"
    )
    values_df = readings.select(
        key, F.col(time).alias("instant"), nan_to_null(value).alias("value")
    )
    totals_df = Lookup(
        _totals_by_slot(union_by_name([values_df, slots_df]), key)
    ).join_side
    for bound in (start, end):
        join_condition = (
            f"{key} = {bound}_key AND {bound}_slot = {bound}_in"
            f" AND {bound} >= by_{bound}.since AND ({bound} >= by_{bound}.until) IS NOT TRUE"
        )
        renamed_df = totals_df.toDF(f"{bound}_key", f"{bound}_in", f"by_{bound}")
        slotted_df = slotted_df.join(renamed_df, F.expr(join_condition), "left")
    count = f"greatest(by_{end}.seen - by_{start}.seen, 0)"
    return slotted_df.selectExpr(
        *intervals.columns,
        f"{count} AS value_count",
        f"try_divide(double(by_{end}.total - by_{start}.total), {count}) AS value_mean",
    )


def _open_count_deltas(df: DataFrame, key: str) -> DataFrame:
    """Return the ``change`` in open intervals at each ``instant``, for a window by key and month.

    Each interval is shuffled once as a single row, then split into start and end deltas. If a key
    and month has too many for one task, deltas are pre-aggregated per timestamp instead, at the
    cost of an extra shuffle.
    """
    delta_exprs = key, "month", "stack(2, since, 1, until, -1) AS (instant, change)"
    skewed_df = (
        df.groupBy(key, "month").count().filter(F.col("count") > _MAX_STRETCHES_A_MONTH)
    )
    if skewed_df.isEmpty():
        return df.repartition(key, "month").selectExpr(*delta_exprs)
    by_timestamp = df.selectExpr(*delta_exprs).groupBy(key, "month", "instant")
    return by_timestamp.agg(F.expr("sum(change) AS change"))


def _totals_by_slot(values_df: DataFrame, key: str) -> DataFrame:
    """Return each timestamp's slot, running count and sum, and the range in which they are valid.

    Sums are decimals to avoid losing precision when two large totals are subtracted.
    """
    totals_df = (
        values_df.dropna(subset=[key, "instant"])
        .groupBy(key, "instant")
        .agg(
            F.expr("count(value) AS seen"),
            F.expr("CAST(sum(value) AS DECIMAL(38, 14)) AS total"),
        )
        .withColumn("day", day_of("instant"))
    )
    running_df = running_sum(
        materialize(totals_df), [key], "day", "instant", ["seen", "total"]
    )
    valid_to = F.lead("instant").over(Window.partitionBy(key, "day").orderBy("instant"))
    snapshot = F.struct(
        F.col("instant").alias("since"), valid_to.alias("until"), "seen", "total"
    )
    slot = interval_start("instant", _SLOT_MINUTES)
    return running_df.select(key, slot.alias("slot"), snapshot.alias("so_far"))

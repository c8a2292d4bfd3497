"""State-change logs: snapshots, next states, spans, month-end counts, funnels, shares and buckets.

A log holds one row per state change of an entity; a state holds until the
entity's next row. Everything here is computed with per-entity aggregates and
equi-joins so that an entity with a very long history is combined on the map
side. The windows over an entity (previous state, state spans, the row after
the latest anchor, time to an event) run over a log reduced to distinct
(entity, date, state) or (entity, date) rows, which bounds each window
partition by the calendar times the number of states.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.numbers import rounded_ratio
from tablecraft.operators.ranking import first_per_key, last_per_key


def state_as_of(log: DataFrame, key: str, time: str, state: str, cutoff) -> DataFrame:
    """Each entity's state at ``cutoff``: its latest row on or before it; on a tie the largest state."""
    return last_per_key(log.filter(F.col(time) <= F.lit(cutoff)), [key], [time, state]).select(key, time, state)


def next_after(log: DataFrame, anchors: DataFrame, key: str, time: str, state: str, anchor_time: str) -> DataFrame:
    """For each anchor row, the entity's first log row strictly after ``anchor_time``.

    Ties on the date go to the smallest state. Anchors without a later row get
    NULL ``next_time`` and ``next_state``.
    """
    candidates = log.select(key, time, state).join(anchors.select(key, anchor_time), on=key, how="inner").filter(
        F.col(time) > F.col(anchor_time)
    )
    later = first_per_key(candidates, [key], [time, state]).select(
        key, F.col(time).alias("next_time"), F.col(state).alias("next_state")
    )
    return anchors.join(later, on=key, how="left").select(*anchors.columns, "next_time", "next_state")


def previous_state(log: DataFrame, key: str, time: str, state: str, out_col: str = "previous_state") -> DataFrame:
    """Each row with the state of the entity's row just before it (by time, then state).

    Exact repeated rows are reduced to one first: a repeat of a state does not
    create a transition, and the reduction bounds each entity's window.
    """
    distinct_rows = log.select(key, time, state).distinct()
    window = Window.partitionBy(key).orderBy(F.col(time), F.col(state))
    return distinct_rows.withColumn(out_col, F.lag(state).over(window))


def state_spans(log: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """One row per entity and time: the state that holds from ``time`` until ``until``.

    ``until`` is the entity's next distinct time, NULL for its latest. Rows on
    the same time collapse to the largest state, the one that holds at the end
    of that time. The log is first reduced to one row per (entity, time), so
    the ordered window over an entity is bounded by the calendar.
    """
    per_time = log.groupBy(key, time).agg(F.max(state).alias(state))
    until = F.lead(time).over(Window.partitionBy(key).orderBy(time))
    return per_time.select(key, time, state, until.alias("until"))


def states_at_month_ends(spans: DataFrame, time: str, state: str, out_col: str = "entities") -> DataFrame:
    """Number of entities in each state at the end of each month, from ``state_spans`` rows.

    A span counts at every month end ``m`` with ``time <= m < until``, which
    are the month ends from ``last_day(time)`` up to, not including,
    ``last_day(until)``. Each span therefore adds +1 to its state at the first
    and -1 at the second month end; both changes come from one pass over the
    spans and are summed per (month end, state) on the map side. On that small
    table a running sum per state gives the count at each month with a change,
    which holds until the state's next change or, after its last change, up to
    the last month end seen. Only the (month end, state) table is ordered or
    expanded, so the work does not grow with how long an entity stays in a
    state. A state with no entity at a month end has no row for it.
    """
    changes = F.array(
        F.struct(F.last_day(time).alias("month_end"), F.lit(1).alias("delta")),
        F.struct(F.last_day("until").alias("month_end"), F.lit(-1).alias("delta")),
    )
    deltas = spans.select(state, F.inline(changes)).filter(F.col("month_end").isNotNull())
    net = deltas.groupBy("month_end", state).agg(F.sum("delta").alias("delta"))
    per_state = Window.partitionBy(state).orderBy("month_end")
    held = net.select(
        state,
        "month_end",
        F.sum("delta").over(per_state).alias(out_col),
        F.lead("month_end").over(per_state).alias("_next"),
        F.max("month_end").over(Window.partitionBy()).alias("_last"),
    ).filter(F.col(out_col) > 0)
    through = F.coalesce(F.add_months(F.trunc("_next", "month"), -1), F.trunc("_last", "month"))
    months = F.sequence(F.trunc("month_end", "month"), through, F.expr("INTERVAL 1 MONTH"))
    expanded = held.select(state, out_col, F.explode(months).alias("_month"))
    return expanded.select(F.last_day("_month").alias("month_end"), state, out_col)


def time_to_event(log: DataFrame, key: str, time: str, target: Column, gap, weight_col: str = "rows") -> DataFrame:
    """Per entity and time with target rows: their number and ``gap(first, time)`` from the entity's first row.

    ``gap`` combines two date columns (for example a day count). The log is
    counted per (entity, time) with a map-side partial aggregate, so each
    entity's window holds one row per distinct time, and the first time is a
    window minimum over those rows: one scan of the log and no join. Sum
    ``weight_col`` to count target rows.
    """
    counted = log.groupBy(key, time).agg(F.count_if(target).alias(weight_col))
    with_first = counted.withColumn("_first", F.min(time).over(Window.partitionBy(key)))
    targets = with_first.filter(F.col(weight_col) > 0)
    return targets.select(key, time, weight_col, gap(F.col("_first"), F.col(time)).alias("gap"))


def next_after_latest(log: DataFrame, key: str, time: str, state: str, anchor_state) -> DataFrame:
    """Per entity with a row in ``anchor_state``: its latest such time and the first row strictly after it.

    Returns ``key``, ``anchor_time``, ``next_time`` and ``next_state``; ties on
    the next time go to the smallest state, and both are NULL when nothing
    follows. The log is reduced to distinct (entity, time, state) rows, the
    anchor time is a window maximum over each entity (bounded by the calendar
    times the states), and the next row is a per-entity aggregate on the same
    partitioning: one scan of the log and no join.
    """
    rows = log.select(key, time, state).distinct()
    latest = F.max(F.when(F.col(state) == anchor_state, F.col(time))).over(Window.partitionBy(key))
    marked = rows.withColumn("anchor_time", latest).filter(F.col("anchor_time").isNotNull())
    later = F.col(time) > F.col("anchor_time")
    candidates = marked.select(
        key,
        "anchor_time",
        F.when(later, F.col(time)).alias("next_time"),
        F.when(later, F.col(state)).alias("next_state"),
    )
    return first_per_key(candidates, [key, "anchor_time"], ["next_time", "next_state"])


def with_share(df: DataFrame, count_col: str, total: Column, places: int, out_col: str = "pct") -> DataFrame:
    """Add ``count / total * 100`` rounded half up to ``places`` decimals."""
    return df.withColumn(out_col, rounded_ratio(F.col(count_col) * 100, total, places))


def share_of_rows(df: DataFrame, count_col: str, places: int, out_col: str = "pct") -> DataFrame:
    """Each row's share of the column total, for a small grouped result (one row per category)."""
    total = F.sum(count_col).over(Window.partitionBy(F.lit(0)))
    return with_share(df, count_col, total, places, out_col)


def funnel_counts(flags: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """One row: the number of entities (rows of ``flags``) and how many have each flag set."""
    aggs = [F.count(F.lit(1)).alias("entities")] + [F.count_if(F.col(c)).alias(c) for c in flag_cols]
    return flags.agg(*aggs)


def bucket_label(value: Column, width: int, last_upper: int, overflow_label: str, unit: str = "days") -> Column:
    """Label fixed-width ranges ``0-w``, ``w+1 .. 2w`` ... up to ``last_upper``; anything else overflows.

    With width 30 and last upper bound 360: 0-30 gives '0-30 days', 31-60 gives
    '31-60 days', and 361 or a negative value gives the overflow label.
    """
    index = F.greatest(F.ceil(value / F.lit(width)), F.lit(1)).cast("long")
    lower = F.when(index == 1, F.lit(0)).otherwise((index - 1) * width + 1)
    upper = index * width
    label = F.concat(lower.cast("string"), F.lit("-"), upper.cast("string"), F.lit(f" {unit}"))
    in_range = (value >= 0) & (value <= last_upper)
    return F.when(in_range, label).otherwise(F.lit(overflow_label))


def funnel(log: DataFrame, key: str, time: str, steps: Sequence[Column], days: int) -> DataFrame:
    """When each entity reached each of ``steps``, in order: (key, step_1, step_2, ...), NULL from the first one missed.

    ``steps`` are conditions on the log's rows. Step 1 is reached on the earliest date that
    meets its condition; every further one on the earliest date that meets its own, is later
    than the step before, and at most ``days`` after step 1. An entity's log is reduced to one
    row a date, so its window is bounded by the calendar, and is shuffled once for all steps.
    """
    met = log.groupBy(key, time).agg(*[F.max(step).alias(f"_met_{i}") for i, step in enumerate(steps, 1)])
    history = Window.partitionBy(key)
    for i in range(1, len(steps) + 1):
        fits = F.col(f"_met_{i}")
        if i > 1:
            fits = fits & (F.col(time) > F.col(f"step_{i - 1}")) & (F.date_diff(time, "step_1") <= days)
        met = met.withColumn(f"step_{i}", F.min(F.when(fits, F.col(time))).over(history))
    return met.groupBy(key).agg(*[F.max(f"step_{i}").alias(f"step_{i}") for i in range(1, len(steps) + 1)])

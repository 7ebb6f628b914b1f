"""Skew-resistant window operations on ordered series of any length.

A window partitioned by run processes the whole run in one task, and one run can hold a large share of all rows.
These functions split each series into consecutive *slices* and apply the window per slice. State needed across
slice boundaries, such as a neighbouring row or a running sum, comes from a one-row summary per slice or from a
short overlap. The results match those of a single window over the whole series.

Series keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from presstrace.functions.instants import (
    bin_number,
    floor_div,
    to_micros,
    micros_between,
)
from presstrace.workspace import checkpoint

SLICE_COL = "_slice"
HOME_SLICE_COL = "_home"

# A one-minute slice holds at most 6,000 bins of 10 ms, and a month-long run has 43,200 such slices.
SLICE_WIDTH = timedelta(minutes=1)
# Unbinned timestamps can be a microsecond apart, so they use narrower slices.
INSTANT_SLICE_WIDTH = timedelta(seconds=10)

OrderColumns = Sequence[Column | str]
ORDER_BY_TIME = ("time",)


def slice_window(
    keys: Sequence[str], order: OrderColumns = ORDER_BY_TIME
) -> WindowSpec:
    """Return an ordered window partitioned by series keys and slice."""
    return Window.partitionBy(*keys, SLICE_COL).orderBy(*order)


def slice_summary_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the slice summaries of each series, ordered by slice."""
    return Window.partitionBy(*keys).orderBy(SLICE_COL)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the whole partition, evaluated in the same pass as the ordered window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous_non_null(col_name: str, window: WindowSpec) -> Column:
    """Return the column's last non-null value before the current row."""
    return F.expr(f"lag(`{col_name}`) IGNORE NULLS").over(window)


def next_non_null(col_name: str, window: WindowSpec) -> Column:
    """Return the first non-null value after the current row. Runs in linear time, unlike ``first`` over a frame."""
    return F.expr(f"lead(`{col_name}`) IGNORE NULLS").over(window)


def assign_time_slices(
    df: DataFrame, width: timedelta = SLICE_WIDTH, time_col: str = "time"
) -> DataFrame:
    """Assign each row to a time slice. Slice size is bounded if a series has at most one row per bin or timestamp."""
    # A non-nullable slice column prevents joins from adding a null filter to one side, which would stop the two
    # sides from reusing the same shuffle.
    return df.withColumn(SLICE_COL, F.coalesce(bin_number(time_col, width), F.lit(0)))


def repartition_by_time_slice(
    df: DataFrame, keys: Sequence[str], width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Assign time slices and repartition by keys and slice. Input that is already sliced is returned unchanged."""
    return (
        df
        if SLICE_COL in df.columns
        else assign_time_slices(df, width).repartition(*keys, SLICE_COL)
    )


def assign_range_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: OrderColumns,
    reduce_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Range-partition rows into slices of similar size, for orderings where time does not bound slice size.

    Range boundaries are sampled and can differ between evaluations, so the result is checkpointed.
    ``reduce_fn`` optionally reduces the sliced data before the checkpoint.
    """
    sliced = df.repartitionByRange(*keys, *order).withColumn(
        SLICE_COL, F.spark_partition_id()
    )
    return checkpoint(reduce_fn(sliced) if reduce_fn else sliced)


def assign_overlapping_slices(
    df: DataFrame,
    lookback: timedelta,
    lookahead: timedelta = timedelta(0),
    width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Assign time slices, replicating into each the rows up to ``lookback`` before it and ``lookahead`` after it.

    Intended for bounded windows. Filter on :data:`HOME_SLICE_COL` afterwards to drop the replicated rows.
    """
    time_us = F.unix_micros("time")
    width_us = to_micros(width)
    slice_ids = F.sequence(
        floor_div(time_us - to_micros(lookahead), width_us),
        floor_div(time_us + to_micros(lookback), width_us),
    )
    return df.withColumn(SLICE_COL, F.explode(slice_ids)).withColumn(
        HOME_SLICE_COL, F.col(SLICE_COL) == floor_div(time_us, width_us)
    )


def with_neighbours(
    sliced: DataFrame,
    keys: Sequence[str],
    samples: Sequence[str],
    order: OrderColumns = ORDER_BY_TIME,
) -> DataFrame:
    """Add ``NAME_before`` and ``NAME_after`` for each sample column: its nearest non-null values in the series.

    A sample is a struct that begins with the order columns. The input is read twice, for the window and for the
    slice summaries; if the samples contain all measurement columns, both branches share one scan and one shuffle.
    """
    row_window = slice_window(keys, order)
    summary_window = slice_summary_window(keys)
    boundary_aggs = []
    in_slice_cols = {}
    cross_slice_cols = {}
    for name in samples:
        boundary_aggs += [
            F.min(name).alias(f"{name}_first"),
            F.max(name).alias(f"{name}_last"),
        ]
        in_slice_cols[f"{name}_before"] = previous_non_null(name, row_window)
        in_slice_cols[f"{name}_after"] = next_non_null(name, row_window)
        cross_slice_cols[f"{name}_before_slice"] = previous_non_null(
            f"{name}_last", summary_window
        )
        cross_slice_cols[f"{name}_after_slice"] = next_non_null(
            f"{name}_first", summary_window
        )
    slice_neighbours = (
        sliced.groupBy(*keys, SLICE_COL)
        .agg(*boundary_aggs)
        .withColumns(cross_slice_cols)
        .select(*keys, SLICE_COL, *cross_slice_cols)
    )
    joined = sliced.withColumns(in_slice_cols).join(
        slice_neighbours, [*keys, SLICE_COL], "left"
    )
    return joined.withColumns(
        {name: F.coalesce(name, f"{name}_slice") for name in in_slice_cols}
    ).drop(*cross_slice_cols)


def with_running_sums(
    sliced: DataFrame,
    keys: Sequence[str],
    exprs: Mapping[str, Column],
    order: OrderColumns,
) -> DataFrame:
    """Add ``NAME``, each expression's inclusive running sum, and ``NAME_total``, its sum over the series.

    The expressions must not evaluate to null.
    """
    summary_window = slice_summary_window(keys)
    subtotals = sliced.groupBy(*keys, SLICE_COL).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    slice_offsets = subtotals.select(
        *keys,
        SLICE_COL,
        *(
            F.coalesce(
                F.sum(name).over(preceding_frame(summary_window)), F.lit(0)
            ).alias(f"{name}_offset")
            for name in exprs
        ),
        *(
            F.sum(name).over(unbounded_frame(summary_window)).alias(f"{name}_total")
            for name in exprs
        ),
    )
    running_window = cumulative_frame(slice_window(keys, order))
    local_sums = sliced.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
    )
    joined = local_sums.join(slice_offsets, [*keys, SLICE_COL], "left")
    running_sums = joined.withColumns(
        {name: F.col(f"{name}_offset") + F.col(name) for name in exprs}
    )
    return running_sums.drop(*(f"{name}_offset" for name in exprs))


def with_row_numbers(
    sliced: DataFrame, keys: Sequence[str], order: OrderColumns = ORDER_BY_TIME
) -> DataFrame:
    """Add ``place``, the 1-based row number within the series, and ``place_total``, the series row count."""
    return with_running_sums(sliced, keys, {"place": F.lit(1)}, order)


def merge_adjacent_rows(
    df: DataFrame,
    group_keys: Sequence[str],
    order: OrderColumns,
    merge_condition: Callable[[WindowSpec], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each row with the previous row in its group where ``merge_condition`` holds. Group size must be bounded."""
    window = Window.partitionBy(*group_keys).orderBy(*order)
    flagged = df.withColumn("_piece", F.when(merge_condition(window), 0).otherwise(1))
    numbered = flagged.withColumn(
        "_piece", F.sum("_piece").over(cumulative_frame(window))
    )
    return numbered.groupBy(*group_keys, "_piece").agg(*aggregates).drop("_piece")


def find_consecutive_spans(
    sliced: DataFrame,
    keys: Sequence[str],
    label_col: str,
    keep: Column,
    max_gap: timedelta | None = None,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Find maximal spans of consecutive points with the same label, at most ``max_gap`` apart (gaps and islands).

    Each series must have one point per timestamp. Each span has its keys, label, ``start_time``, ``stop_time``,
    number of ``points`` and the maximum of each column in ``maxima``. Only spans matching ``keep`` are returned.

    Spans are first computed per slice. Only spans at a slice boundary can continue into another slice, so only
    these, at most two per slice, are shuffled into a single group per series.
    """

    def continues_span(window: WindowSpec) -> Column:
        same_label = F.lag(label_col).over(window) == F.col(label_col)
        if max_gap is None:
            return same_label
        return same_label & (
            micros_between(F.lag("stop_time").over(window), "start_time")
            <= to_micros(max_gap)
        )

    def continues_across_slices(window: WindowSpec) -> Column:
        return continues_span(window) & (
            F.lag(SLICE_COL).over(window) != F.col(SLICE_COL)
        )

    order_by_start = ["start_time"]
    span_aggs = [
        F.min("start_time").alias("start_time"),
        F.sum("points").alias("points"),
        *(
            F.max(name).alias(name)
            for name in ("stop_time", "_at_end", label_col, *maxima)
        ),
    ]
    row_window = slice_window(keys, order_by_start)
    is_boundary = F.col("_at_end")
    is_continuation = F.col("_goes_on")
    flags = {
        "_at_end": F.lag("time").over(row_window).isNull()
        | F.lead("time").over(row_window).isNull(),
        "_goes_on": continues_span(row_window),
        "_recurs": F.lead(label_col).over(row_window) == F.col(label_col),
    }
    points = sliced.withColumns(
        {"start_time": F.col("time"), "stop_time": F.col("time"), "points": F.lit(1)}
    )
    # Most points form single-point spans, which can be filtered before aggregation.
    candidate_points = points.withColumns(flags).filter(
        keep | is_boundary | is_continuation | F.col("_recurs")
    )
    slice_spans = merge_adjacent_rows(
        candidate_points,
        [*keys, SLICE_COL],
        order_by_start,
        lambda _: is_continuation,
        span_aggs,
    )
    candidate_spans = slice_spans.filter(keep | is_boundary).withColumn(
        "_inner", F.when(~is_boundary, F.col(SLICE_COL))
    )
    merged_spans = merge_adjacent_rows(
        candidate_spans,
        [*keys, "_inner"],
        order_by_start,
        continues_across_slices,
        span_aggs,
    )
    return merged_spans.filter(keep).select(
        *keys, "start_time", "stop_time", "points", label_col, *maxima
    )

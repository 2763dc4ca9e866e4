"""Tumbling count windows over order lines and their summaries.

A count window is a run of ``size`` consecutive lines in event_id order.
Lines are numbered by position, ``window_number = (position - 1) div size + 1``,
and each window is summarised by its totals, its busiest station and its most
frequent item (both by number of lines), and an overload flag.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.money import merged_money, money_sum, round_money
from brigade.operators.numbering import number_rows

DEFAULT_LIMIT = 500
DEFAULT_SIZE = 50
DEFAULT_THRESHOLD = 40
UNKNOWN = "Unknown"

# A recent slice up to this many lines is numbered in a single task after a
# distributed top-k; larger slices go through the bucketed numbering.
SINGLE_TASK_SLICE_MAX = 100_000


def check_size(size: int) -> None:
    if size is None or int(size) <= 0:
        raise ValueError(f"window size must be positive, got {size!r}")


def window_number(position, size: int):
    """1-based window of a 1-based position."""
    check_size(size)
    p = F.col(position) if isinstance(position, str) else position
    return (F.floor((p - F.lit(1)) / F.lit(int(size))) + F.lit(1)).cast("long")


def number_by_event_id(df: DataFrame, name: str = "position", partition_by=(), rows: int | None = None, **options) -> DataFrame:
    """Position of every line in event_id order (event_id is unique)."""
    return number_rows(
        df, [F.col("event_id")], F.col("event_id"), name=name, partition_by=tuple(partition_by), rows=rows, **options
    )


def recent_lines(df: DataFrame, limit: int = DEFAULT_LIMIT, position: str | None = None) -> DataFrame:
    """The ``limit`` lines with the highest event_id (all lines if fewer).

    With ``position`` set, also number them 1.. from the oldest.
    """
    if limit is None or int(limit) < 0:
        raise ValueError(f"limit must be non-negative, got {limit!r}")
    limit = int(limit)
    if limit <= SINGLE_TASK_SLICE_MAX:
        # Distributed top-k (each partition keeps its best ``limit`` rows),
        # then at most ``limit`` rows in one task.
        recent = df.orderBy(F.col("event_id").desc()).limit(limit)
        if position:
            recent = recent.withColumn(position, F.row_number().over(Window.orderBy("event_id")).cast("long"))
        return recent
    total = df.count()
    kept = min(limit, total)
    ranked = number_rows(df, [F.col("event_id").desc()], -F.col("event_id"), name="_rank_desc", rows=total)
    recent = ranked.where(F.col("_rank_desc") <= F.lit(kept))
    if position:
        recent = recent.withColumn(position, (F.lit(kept) - F.col("_rank_desc") + F.lit(1)).cast("long"))
    return recent.drop("_rank_desc")


def assign_windows(df: DataFrame, size: int, position: str = "position") -> DataFrame:
    return df.withColumn("window_number", window_number(position, size))


def summarize_windows(
    lines: DataFrame,
    keys=("window_number",),
    threshold: int = DEFAULT_THRESHOLD,
    with_item: bool = True,
    with_bounds: bool = False,
) -> DataFrame:
    """One row per window: totals, top station, top item and overload flag.

    Lines need event_id, kitchen_station, item_name, quantity and
    order_item_value besides the window keys.  Every line yields a station
    candidate and an item candidate; one aggregation counts the candidates
    of each window and a second picks the winners by the smallest
    (-lines, first event_id, value): most lines, then the candidate whose
    first line in the window came first.  Null stations and items are not
    candidates; a window without candidates reports 'Unknown' and 0.
    """
    keys = list(keys)
    inner_keys = [k for k in keys if k != "window_number"]
    candidates = _candidates(lines, keys, with_item)
    return _window_result(_per_window(candidates, keys, with_item), inner_keys, threshold, with_item, with_bounds)


def _candidates(lines: DataFrame, group_keys, with_item: bool) -> DataFrame:
    """Per window and candidate (kind 1 station, kind 2 item): lines, units,
    value and first and last event_id."""
    kinds = [F.struct(F.lit(1).alias("_kind"), F.col("kitchen_station").alias("_v"))]
    if with_item:
        kinds.append(F.struct(F.lit(2).alias("_kind"), F.col("item_name").alias("_v")))
    return (
        lines.select(*group_keys, "event_id", "quantity", "order_item_value", F.inline(F.array(*kinds)))
        .groupBy(*group_keys, "_kind", "_v")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("quantity").alias("_qty"),
            money_sum("order_item_value").alias("_value"),
            F.min("event_id").alias("_f"),
            F.max("event_id").alias("_l"),
        )
    )


def window_totals(lines: DataFrame, keys=("window_number",)) -> DataFrame:
    """Lines, units and value (rounded to 2 places) per window."""
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        round_money(money_sum("order_item_value")).alias("total_value"),
    )


def top_by_lines(lines: DataFrame, value: str, keys=("window_number",)) -> DataFrame:
    """Per window, the non-null ``value`` on most lines, ties to the earliest
    first line; 'Unknown' and 0 when every value is null."""
    keys = list(keys)
    counts = lines.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"), F.min("event_id").alias("_first"))
    best = counts.groupBy(*keys).agg(
        F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col("_n")).alias("neg"), F.col("_first").alias("first"), F.col(value).alias("value")))).alias("_top")
    )
    return best.select(
        *keys,
        F.coalesce(F.col("_top.value"), F.lit(UNKNOWN)).alias("top"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("long").alias("count"),
    )


def _window_result(grouped, keys, threshold, with_item, with_bounds):
    """Select the summary columns from per-window aggregates."""
    top_station_count = F.coalesce(-F.col("_top_station.neg"), F.lit(0)).cast("long")
    cols = [
        *[F.col(k) for k in keys],
        F.col("window_number"),
        F.col("order_count").cast("long").alias("order_count"),
        F.coalesce(F.col("_qty"), F.lit(0)).cast("long").alias("total_quantity"),
        round_money("_value").alias("total_value"),
        F.coalesce(F.col("_top_station.value"), F.lit(UNKNOWN)).alias("top_kitchen_station"),
        top_station_count.alias("top_station_count"),
    ]
    if with_item:
        cols += [
            F.coalesce(F.col("_top_item.value"), F.lit(UNKNOWN)).alias("top_food_item"),
            F.coalesce(-F.col("_top_item.neg"), F.lit(0)).cast("long").alias("top_item_count"),
        ]
    cols.append(F.when(top_station_count >= F.lit(int(threshold)), F.lit("YES")).otherwise(F.lit("NO")).alias("overload_alert"))
    if with_bounds:
        cols += [F.col("first_event_id"), F.col("last_event_id")]
    return grouped.select(*cols)


def _per_window(candidates, group_keys, with_item):
    """Totals and winners of each window from its candidate rows."""
    station = F.col("_kind") == F.lit(1)
    item = F.col("_kind") == F.lit(2)

    def best(cond):
        return F.min(F.when(cond & F.col("_v").isNotNull(), F.struct((-F.col("_n")).alias("neg"), F.col("_f").alias("first"), F.col("_v").alias("value"))))

    aggs = [
        F.sum(F.when(station, F.col("_n"))).alias("order_count"),
        F.sum(F.when(station, F.col("_qty"))).alias("_qty"),
        merged_money(F.when(station, F.col("_value"))).alias("_value"),
        F.min(F.when(station, F.col("_f"))).alias("first_event_id"),
        F.max(F.when(station, F.col("_l"))).alias("last_event_id"),
        best(station).alias("_top_station"),
    ]
    if with_item:
        aggs.append(best(item).alias("_top_item"))
    return candidates.groupBy(*group_keys).agg(*aggs)


def summarize_numbered_windows(
    numbered: DataFrame,
    size: int,
    keys=(),
    threshold: int = DEFAULT_THRESHOLD,
    with_item: bool = True,
    with_bounds: bool = False,
) -> DataFrame:
    """Window summaries of lines numbered with ``keep_bucket`` (columns
    ``position``, ``_bucket``, ``_first``, ``_last``).

    Every line yields a station candidate and an item candidate; candidates
    are counted per (bucket, window) where the numbering left the lines, so
    this aggregation needs no shuffle.  A window whose positions all lie in
    one bucket is then finished in place; windows that straddle a bucket
    boundary (at most one per bucket) merge their candidate counts across
    buckets, a shuffle of a few rows per bucket.
    """
    check_size(size)
    keys = list(keys)
    lines = assign_windows(numbered, size)
    local = [*keys, "_bucket", "_first", "_last", "window_number"]
    candidates = _candidates(lines, local, with_item)
    start = (F.col("window_number") - F.lit(1)) * F.lit(int(size)) + F.lit(1)
    end = F.col("window_number") * F.lit(int(size))
    inside = (start >= F.col("_first")) & (end <= F.col("_last"))

    interior = _per_window(candidates.where(inside), [*keys, "_bucket", "window_number"], with_item)
    edge_cols = [*keys, "window_number", "_kind", "_v", "_n", "_qty", "_value", "_f", "_l"]
    merged = (
        candidates.where(~inside)
        .select(*edge_cols)
        .groupBy(*keys, "window_number", "_kind", "_v")
        .agg(
            F.sum("_n").alias("_n"),
            F.sum("_qty").alias("_qty"),
            merged_money("_value").alias("_value"),
            F.min("_f").alias("_f"),
            F.max("_l").alias("_l"),
        )
    )
    edges = _per_window(merged, [*keys, "window_number"], with_item)
    return _window_result(interior, keys, threshold, with_item, with_bounds).unionByName(
        _window_result(edges, keys, threshold, with_item, with_bounds)
    )

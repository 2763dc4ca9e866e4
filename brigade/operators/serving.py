"""Serving view: history per station merged with its recent workload.

Recent workload is credited only to each count window's winning station,
which receives the window's top-station line count and the value of the
whole window.  Status is relative: a station is Overloaded at 60% or more of
the busiest station's recent count, Busy at 30% or more, else Normal.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.money import money_sum, round_half_even, round_money

OVERLOADED_RATIO = 0.60
BUSY_RATIO = 0.30

# The recent table has one row per window, at most ceil(limit / size) rows;
# below this many rows it is broadcast to the history join.
BROADCAST_WINDOWS_MAX = 100_000

HISTORY_COLUMNS = ("kitchen_station", "order_count", "total_quantity", "total_value")
WINDOW_COLUMNS = ("window_number", "top_kitchen_station", "top_station_count", "total_value")


def require_columns(df: DataFrame, required, what: str) -> None:
    """Raise ValueError naming every required column ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def recent_station_workload(windows: DataFrame) -> DataFrame:
    """Per winning station: summed top-station counts, summed whole-window
    value (2 places) and the number of windows won."""
    require_columns(windows, WINDOW_COLUMNS, "window summary")
    return windows.groupBy(F.col("top_kitchen_station").alias("kitchen_station")).agg(
        F.sum("top_station_count").cast("long").alias("recent_order_count"),
        round_money(money_sum("total_value")).alias("recent_order_value"),
        F.count("window_number").alias("windows_as_top_station"),
    )


def workload_status(recent_count, max_count, overloaded=OVERLOADED_RATIO, busy=BUSY_RATIO):
    ratio = F.try_divide(recent_count.cast("double"), max_count.cast("double"))
    return (
        F.when((recent_count == 0) | (max_count == 0) | ratio.isNull(), F.lit("Normal"))
        .when(ratio >= F.lit(overloaded), F.lit("Overloaded"))
        .when(ratio >= F.lit(busy), F.lit("Busy"))
        .otherwise(F.lit("Normal"))
    )


def merge_history_and_recent(history: DataFrame, recent: DataFrame, broadcast_recent: bool = True) -> DataFrame:
    """Left join of station history to recent workload, zero-filled."""
    right = F.broadcast(recent) if broadcast_recent else recent
    return history.join(right, on="kitchen_station", how="left").select(
        "kitchen_station",
        *[c for c in history.columns if c != "kitchen_station"],
        F.coalesce(F.col("recent_order_count"), F.lit(0)).cast("long").alias("recent_order_count"),
        F.coalesce(F.col("recent_order_value"), F.lit(0.0)).alias("recent_order_value"),
        F.coalesce(F.col("windows_as_top_station"), F.lit(0)).cast("long").alias("windows_as_top_station"),
    )


def score_stations(merged: DataFrame, overloaded=OVERLOADED_RATIO, busy=BUSY_RATIO) -> DataFrame:
    """Add share of the recent total (percent, half to even), ratio to the
    busiest station and status.

    The totals run over the station table, one row per station label, so
    the unpartitioned window sees a handful of rows.
    """
    everything = Window.partitionBy()
    n = F.col("recent_order_count")
    total = F.sum(n).over(everything)
    top = F.max(n).over(everything)
    share = F.coalesce(round_half_even(F.try_divide(n * F.lit(100.0), total.cast("double")), 2), F.lit(0.0))
    return (
        merged.withColumn("recent_workload_percentage", share)
        .withColumn("workload_ratio", F.try_divide(n.cast("double"), top.cast("double")))
        .withColumn("workload_status", workload_status(n, top, overloaded, busy))
    )


def serving_view(
    history: DataFrame,
    windows: DataFrame,
    overloaded=OVERLOADED_RATIO,
    busy=BUSY_RATIO,
    broadcast_recent: bool = True,
) -> DataFrame:
    """Serving view from a kitchen-workload history and window summaries."""
    require_columns(history, HISTORY_COLUMNS, "kitchen workload history")
    hist = history.select(
        "kitchen_station",
        F.col("order_count").cast("long").alias("historical_order_count"),
        F.col("total_quantity").cast("long").alias("historical_quantity"),
        F.col("total_value").cast("double").alias("historical_order_value"),
    )
    merged = merge_history_and_recent(hist, recent_station_workload(windows), broadcast_recent)
    return score_stations(merged, overloaded, busy).select(
        "kitchen_station",
        "historical_order_count",
        "historical_quantity",
        "historical_order_value",
        "recent_order_count",
        "recent_order_value",
        "windows_as_top_station",
        "recent_workload_percentage",
        "workload_status",
    )


def order_serving_view(view: DataFrame) -> DataFrame:
    """Recent count, then historical count, both descending."""
    return view.orderBy(
        F.col("recent_order_count").desc(), F.col("historical_order_count").desc(), F.col("kitchen_station")
    )


def status_counts(view: DataFrame) -> DataFrame:
    return view.groupBy("workload_status").agg(F.count(F.lit(1)).alias("station_count"))

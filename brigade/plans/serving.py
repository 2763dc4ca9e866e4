"""Serving layer: each station's history merged with its recent workload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.operators import serving as S
from brigade.operators import views
from brigade.operators import windows as W
from brigade.plans.speed import window_summaries
from brigade.plans.sql_fragments import serving_view as _serving_sql
from brigade.sources.raw import read_view_csv
from brigade.sources.sinks import write_view
from brigade.sources.tables import read_table


def station_view(
    items: DataFrame,
    limit: int = W.DEFAULT_LIMIT,
    size: int = W.DEFAULT_SIZE,
    overloaded: float = S.OVERLOADED_RATIO,
    busy: float = S.BUSY_RATIO,
) -> DataFrame:
    """Serving view over prepared lines: full history per station, recent
    workload from the count windows of the ``limit`` newest lines."""
    history = views.kitchen_workload(items)
    windows = window_summaries(items, limit, size)
    # One recent row per window at most: broadcast only while that bound is small.
    small = -(-int(limit) // int(size)) <= S.BROADCAST_WINDOWS_MAX
    return S.serving_view(history, windows, overloaded, busy, broadcast_recent=small)


HISTORY_VIEW_SCHEMA = "kitchen_station string, order_count long, total_quantity long, total_value double"
WINDOW_VIEW_SCHEMA = (
    "window_number long, order_count long, total_quantity long, total_value double, top_kitchen_station string, "
    "top_station_count long, top_food_item string, top_item_count long, overload_alert string"
)


def serving_from_saved_views(spark: SparkSession, workload_path: str, windows_path: str) -> DataFrame:
    """Serving view from the saved kitchen-workload view and window
    summaries (as the batch and speed layers write them)."""
    history = read_view_csv(spark, workload_path, HISTORY_VIEW_SCHEMA)
    windows = read_view_csv(spark, windows_path, WINDOW_VIEW_SCHEMA)
    return S.serving_view(history, windows)


def _items(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_items")


def serving_station_view(spark: SparkSession, tables: str) -> DataFrame:
    """History merged with recent winning-window workload and a status per station."""
    return station_view(_items(spark, tables))


def run_serving_layer(spark: SparkSession, tables: str, output: str, mode: str = "errorifexists") -> DataFrame:
    """Write the ordered serving view and return stations per status."""
    view = station_view(_items(spark, tables))
    write_view(S.order_serving_view(view), output, small=True, mode=mode)
    return S.status_counts(view)


def recent_workload_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each station's share of the recent winning-window lines, in percent."""
    return station_view(_items(spark, tables)).select("kitchen_station", "recent_order_count", "recent_workload_percentage")


def station_workload_status(spark: SparkSession, tables: str) -> DataFrame:
    """Recent lines, ratio to the busiest station and status per station."""
    items = _items(spark, tables)
    history = views.kitchen_workload(items).select("kitchen_station")
    recent = S.recent_station_workload(window_summaries(items))
    merged = S.merge_history_and_recent(history, recent)
    return S.score_stations(merged).select("kitchen_station", "recent_order_count", "workload_ratio", "workload_status")


def station_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stations per workload status."""
    return S.status_counts(station_view(_items(spark, tables)))


def busy_station_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Stations marked Overloaded or Busy, for the kitchen display."""
    view = station_view(_items(spark, tables))
    return view.where(F.col("workload_status").isin("Overloaded", "Busy")).select(
        "kitchen_station", "workload_status", "recent_order_count", "recent_workload_percentage", "historical_order_count"
    )


# DuckDB statements of what the jobs above return.

_VIEW = _serving_sql("order_items")
SERVING_STATION_VIEW_SQL = (
    "SELECT kitchen_station, historical_order_count, historical_quantity, historical_order_value, recent_order_count, "
    f"recent_order_value, windows_as_top_station, recent_workload_percentage, workload_status FROM ({_VIEW})"
)
RECENT_WORKLOAD_SHARE_SQL = f"SELECT kitchen_station, recent_order_count, recent_workload_percentage FROM ({_VIEW})"
STATION_WORKLOAD_STATUS_SQL = f"SELECT kitchen_station, recent_order_count, workload_ratio, workload_status FROM ({_VIEW})"
STATION_STATUS_COUNTS_SQL = f"SELECT workload_status, count(*) AS station_count FROM ({_VIEW}) GROUP BY workload_status"
BUSY_STATION_ALERTS_SQL = (
    "SELECT kitchen_station, workload_status, recent_order_count, recent_workload_percentage, historical_order_count "
    f"FROM ({_VIEW}) WHERE workload_status IN ('Overloaded', 'Busy')"
)

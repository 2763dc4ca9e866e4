"""Speed layer: recent lines in tumbling count windows, and the same
window summaries over the whole history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.functions.money import money_sum, round_money
from brigade.operators import windows as W
from brigade.operators.serving import recent_station_workload as _recent_station_workload
from brigade.plans import sql_fragments as _sql
from brigade.sources.sinks import write_view
from brigade.sources.tables import read_table

WINDOW_LINE_COLUMNS = ("event_id", "kitchen_station", "item_name", "quantity", "order_item_value")


def _items(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_items")


def windowed_recent(items: DataFrame, limit: int = W.DEFAULT_LIMIT, size: int = W.DEFAULT_SIZE) -> DataFrame:
    """The recent slice with window numbers from its oldest line."""
    W.check_size(size)
    return W.assign_windows(W.recent_lines(items, limit, position="position"), size)


def window_summaries(
    items: DataFrame,
    limit: int = W.DEFAULT_LIMIT,
    size: int = W.DEFAULT_SIZE,
    threshold: int = W.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Summary of each count window of the ``limit`` most recent lines."""
    recent = windowed_recent(items.select(*WINDOW_LINE_COLUMNS), limit, size)
    return W.summarize_windows(recent, threshold=threshold)


def history_windows(
    items: DataFrame,
    size: int = W.DEFAULT_SIZE,
    threshold: int = W.DEFAULT_THRESHOLD,
    with_bounds=False,
    **numbering,
) -> DataFrame:
    """Count windows over every line, numbered in bounded buckets and
    summarised inside them."""
    W.check_size(size)
    numbered = W.number_by_event_id(items.select(*WINDOW_LINE_COLUMNS), keep_bucket=True, **numbering)
    return W.summarize_numbered_windows(numbered, size, threshold=threshold, with_bounds=with_bounds)


def run_summary(windows: DataFrame) -> DataFrame:
    """One row: windows, records, summed (rounded) window value, alerts."""
    return windows.agg(
        F.count(F.lit(1)).alias("total_windows"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("total_records"),
        round_money(money_sum("total_value")).alias("total_value"),
        F.count_if(F.col("overload_alert") == "YES").cast("long").alias("alert_windows"),
    )


def recent_order_lines(spark: SparkSession, tables: str, limit: int = W.DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` newest lines by event_id, all columns."""
    return W.recent_lines(_items(spark, tables), limit)


def count_window_assignment(spark: SparkSession, tables: str, limit: int = W.DEFAULT_LIMIT, size: int = W.DEFAULT_SIZE) -> DataFrame:
    """Window number of each recent line, counted from the oldest."""
    return windowed_recent(_items(spark, tables).select("event_id"), limit, size).select("event_id", "window_number")


def window_totals(spark: SparkSession, tables: str, limit: int = W.DEFAULT_LIMIT, size: int = W.DEFAULT_SIZE) -> DataFrame:
    """Lines, units and value of each recent count window."""
    return W.window_totals(windowed_recent(_items(spark, tables).select(*WINDOW_LINE_COLUMNS), limit, size))


def window_top_station(spark: SparkSession, tables: str, limit: int = W.DEFAULT_LIMIT, size: int = W.DEFAULT_SIZE) -> DataFrame:
    """Busiest station of each recent window, by lines."""
    recent = windowed_recent(_items(spark, tables).select(*WINDOW_LINE_COLUMNS), limit, size)
    return W.top_by_lines(recent, "kitchen_station").select(
        "window_number", F.col("top").alias("top_kitchen_station"), F.col("count").alias("top_station_count")
    )


def window_top_item(spark: SparkSession, tables: str, limit: int = W.DEFAULT_LIMIT, size: int = W.DEFAULT_SIZE) -> DataFrame:
    """Most frequent item of each recent window, by lines not units."""
    recent = windowed_recent(_items(spark, tables).select(*WINDOW_LINE_COLUMNS), limit, size)
    return W.top_by_lines(recent, "item_name").select(
        "window_number", F.col("top").alias("top_food_item"), F.col("count").alias("top_item_count")
    )


def speed_window_summaries(
    spark: SparkSession,
    tables: str,
    limit: int = W.DEFAULT_LIMIT,
    size: int = W.DEFAULT_SIZE,
    threshold: int = W.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Summary of each count window of the newest lines, with overload flag."""
    return window_summaries(_items(spark, tables), limit, size, threshold)


def run_speed_layer(
    spark: SparkSession,
    tables: str,
    output: str,
    limit=W.DEFAULT_LIMIT,
    size=W.DEFAULT_SIZE,
    threshold=W.DEFAULT_THRESHOLD,
    mode: str = "errorifexists",
) -> dict:
    """Write the window summaries to ``output`` and report the run."""
    summaries = speed_window_summaries(spark, tables, limit, size, threshold)
    write_view(summaries.orderBy("window_number"), output, small=limit <= W.SINGLE_TASK_SLICE_MAX, mode=mode)
    return run_summary(summaries).first().asDict()


def speed_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One row: windows, records, summed window value and alerts of a speed run."""
    return run_summary(speed_window_summaries(spark, tables))


def recent_station_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Recent lines, whole-window value and wins per winning station."""
    return _recent_station_workload(speed_window_summaries(spark, tables))


def history_count_windows(spark: SparkSession, tables: str, size: int = W.DEFAULT_SIZE, threshold: int = W.DEFAULT_THRESHOLD) -> DataFrame:
    """Count-window summaries over the whole history."""
    return history_windows(_items(spark, tables), size, threshold)


def overload_alert_windows(spark: SparkSession, tables: str, size: int = W.DEFAULT_SIZE, threshold: int = W.DEFAULT_THRESHOLD) -> DataFrame:
    """Every window of the whole history where one station took at least
    ``threshold`` lines."""
    windows = history_windows(_items(spark, tables), size, threshold, with_bounds=True)
    return windows.where(F.col("top_station_count") >= F.lit(int(threshold))).select(
        "window_number", "first_event_id", "last_event_id", "top_kitchen_station", "top_station_count"
    )


def restaurant_count_windows(spark: SparkSession, tables: str, size: int = W.DEFAULT_SIZE, threshold: int = W.DEFAULT_THRESHOLD) -> DataFrame:
    """Count windows per restaurant over its whole history.

    Positions restart per restaurant; the numbering buckets split a hot
    restaurant into many bounded groups, and windows are summarised inside
    those groups.
    """
    W.check_size(size)
    items = _items(spark, tables).select("restaurant_id", *WINDOW_LINE_COLUMNS)
    numbered = W.number_by_event_id(items, partition_by=("restaurant_id",), keep_bucket=True)
    windows = W.summarize_numbered_windows(numbered, size, keys=("restaurant_id",), threshold=threshold, with_item=False)
    return windows.select(
        "restaurant_id", "window_number", "order_count", "total_quantity", "total_value",
        "top_kitchen_station", "top_station_count", "overload_alert",
    )


# DuckDB statements of what the jobs above return.

RECENT_ORDER_LINES_SQL = "SELECT * FROM order_items ORDER BY event_id DESC LIMIT 500"
COUNT_WINDOW_ASSIGNMENT_SQL = f"SELECT event_id, window_number FROM ({_sql.recent_windows('order_items')})"
WINDOW_TOTALS_SQL = (
    f"WITH w AS ({_sql.recent_windows('order_items')}) SELECT window_number, count(*) AS order_count, "
    f"CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, {_sql.money('order_item_value')} AS total_value "
    "FROM w GROUP BY window_number"
)
SPEED_WINDOW_SUMMARIES_SQL = f"WITH w AS ({_sql.recent_windows('order_items')}) SELECT * FROM ({_sql.window_summary('w')})"
WINDOW_TOP_STATION_SQL = (
    f"SELECT window_number, top_kitchen_station, top_station_count FROM ({SPEED_WINDOW_SUMMARIES_SQL})"
)
WINDOW_TOP_ITEM_SQL = f"SELECT window_number, top_food_item, top_item_count FROM ({SPEED_WINDOW_SUMMARIES_SQL})"
SPEED_RUN_SUMMARY_SQL = (
    "SELECT count(*) AS total_windows, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS total_records, "
    f"{_sql.money('total_value')} AS total_value, count(*) FILTER (WHERE overload_alert = 'YES') AS alert_windows "
    f"FROM ({SPEED_WINDOW_SUMMARIES_SQL})"
)
RECENT_STATION_WORKLOAD_SQL = (
    "SELECT top_kitchen_station AS kitchen_station, CAST(sum(top_station_count) AS BIGINT) AS recent_order_count, "
    f"{_sql.money('total_value')} AS recent_order_value, count(window_number) AS windows_as_top_station "
    f"FROM ({SPEED_WINDOW_SUMMARIES_SQL}) GROUP BY top_kitchen_station"
)
HISTORY_COUNT_WINDOWS_SQL = f"WITH w AS ({_sql.history_windows('order_items')}) SELECT * FROM ({_sql.window_summary('w')})"
OVERLOAD_ALERT_WINDOWS_SQL = (
    f"WITH w AS ({_sql.history_windows('order_items')}) "
    "SELECT window_number, first_event_id, last_event_id, top_kitchen_station, top_station_count "
    f"FROM ({_sql.window_summary('w', with_bounds=True)}) WHERE top_station_count >= 40"
)
RESTAURANT_COUNT_WINDOWS_SQL = (
    f"WITH w AS ({_sql.history_windows('order_items', partition='restaurant_id')}) "
    f"SELECT * FROM ({_sql.window_summary('w', keys='restaurant_id, window_number', with_item=False)})"
)

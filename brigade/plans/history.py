"""Batch layer: historical views over every prepared line."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.operators import views
from brigade.functions.money import money_sum, round_money
from brigade.plans.sql_fragments import money as _money
from brigade.sources.sinks import write_view
from brigade.sources.tables import read_table


def _items(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_items")


def orders_by_restaurant(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per restaurant (lines, not distinct orders)."""
    return views.orders_by_restaurant(_items(spark, tables))


def orders_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per hour of day; hours without lines are absent."""
    return views.orders_by_hour(_items(spark, tables))


def item_units(spark: SparkSession, tables: str) -> DataFrame:
    """Units sold per exact item name; a missing name is one row."""
    return views.item_units(_items(spark, tables))


def popular_items_top10(spark: SparkSession, tables: str) -> DataFrame:
    """The ten items with most units sold."""
    return views.popular_items(_items(spark, tables), 10)


def revenue_by_restaurant(spark: SparkSession, tables: str) -> DataFrame:
    """Order value per restaurant, summed exactly and rounded to pence."""
    return views.revenue_by_restaurant(_items(spark, tables))


def kitchen_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, units and value (pence) per kitchen station."""
    return views.kitchen_workload(_items(spark, tables))


def dataset_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, exact distinct orders and items, first and last order time."""
    return views.dataset_profile(_items(spark, tables))


def approx_dataset_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Like dataset_profile with distinct counts estimated in one pass."""
    return views.approx_dataset_profile(_items(spark, tables))


def value_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per restaurant and per kitchen station, nulls left out."""
    return views.value_frequencies(_items(spark, tables))


def restaurant_station_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Historical workload per (restaurant, kitchen station), so one busy
    restaurant's kitchen can be read on its own."""
    items = _items(spark, tables)
    return items.groupBy("restaurant_id", "kitchen_station").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        round_money(money_sum("order_item_value")).alias("total_value"),
    )


def station_hour_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, units and value per kitchen station and hour of day, to staff
    each station by hour."""
    items = _items(spark, tables)
    return items.groupBy("kitchen_station", "order_hour").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        round_money(money_sum("order_item_value")).alias("total_value"),
    )


def item_price_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Items a restaurant sold at more than one unit price, a sign of stale
    or conflicting price lists."""
    items = _items(spark, tables)
    return (
        items.groupBy("restaurant_id", "item_name")
        .agg(
            F.count_distinct("product_price").alias("price_count"),
            F.min("product_price").alias("min_price"),
            F.max("product_price").alias("max_price"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .where(F.col("price_count") >= 2)
    )


def batch_views(items: DataFrame) -> dict[str, DataFrame]:
    """The five historical views, each in its presentation order."""
    return {
        "orders_by_restaurant": views.orders_by_restaurant(items).orderBy(F.col("order_count").desc(), "restaurant_id"),
        "orders_by_hour": views.orders_by_hour(items).orderBy("order_hour"),
        "popular_items": views.popular_items(items),
        "revenue_by_restaurant": views.revenue_by_restaurant(items).orderBy(F.col("total_revenue").desc(), "restaurant_id"),
        "kitchen_workload": views.kitchen_workload(items).orderBy(F.col("order_count").desc(), "kitchen_station"),
    }


def run_batch_layer(spark: SparkSession, tables: str, output: str, mode: str = "errorifexists") -> dict:
    """Write the five views under ``output`` and return the line count.

    The prepared table is scanned once per view with only the columns that
    view needs; each view is small (one row per restaurant, hour, item or
    station) and is written as a single ordered file.
    """
    items = _items(spark, tables)
    for name, view in batch_views(items).items():
        write_view(view, posixpath.join(output, name), small=True, mode=mode)
    return {"total_lines": items.count()}


def batch_history_views(spark: SparkSession, tables: str) -> DataFrame:
    """Kitchen workload by station, the batch layer's input to serving."""
    return views.kitchen_workload(_items(spark, tables))


# DuckDB statements of what the jobs above return, over the tables
# registered as views under their names.

ORDERS_BY_RESTAURANT_SQL = "SELECT restaurant_id, count(*) AS order_count FROM order_items GROUP BY restaurant_id"
ORDERS_BY_HOUR_SQL = "SELECT order_hour, count(*) AS order_count FROM order_items GROUP BY order_hour"
ITEM_UNITS_SQL = (
    "SELECT item_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity FROM order_items GROUP BY item_name"
)
POPULAR_ITEMS_TOP10_SQL = f"SELECT * FROM ({ITEM_UNITS_SQL}) ORDER BY total_quantity DESC, item_name NULLS LAST LIMIT 10"
REVENUE_BY_RESTAURANT_SQL = (
    f"SELECT restaurant_id, {_money('order_item_value')} AS total_revenue FROM order_items GROUP BY restaurant_id"
)
KITCHEN_WORKLOAD_SQL = (
    "SELECT kitchen_station, count(*) AS order_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, "
    f"{_money('order_item_value')} AS total_value FROM order_items GROUP BY kitchen_station"
)
DATASET_PROFILE_SQL = (
    "SELECT count(*) AS total_lines, count(DISTINCT order_id) AS distinct_orders, "
    "count(DISTINCT item_name) AS distinct_items, min(event_time) AS first_event_time, "
    "max(event_time) AS last_event_time FROM order_items"
)
VALUE_FREQUENCIES_SQL = (
    "SELECT 'restaurant_id' AS dimension, restaurant_id AS value, count(*) AS line_count FROM order_items "
    "WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id UNION ALL "
    "SELECT 'kitchen_station', kitchen_station, count(*) FROM order_items "
    "WHERE kitchen_station IS NOT NULL GROUP BY kitchen_station"
)
RESTAURANT_STATION_WORKLOAD_SQL = (
    "SELECT restaurant_id, kitchen_station, count(*) AS order_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, "
    f"{_money('order_item_value')} AS total_value FROM order_items GROUP BY restaurant_id, kitchen_station"
)
STATION_HOUR_PROFILE_SQL = (
    "SELECT kitchen_station, order_hour, count(*) AS order_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, "
    f"{_money('order_item_value')} AS total_value FROM order_items GROUP BY kitchen_station, order_hour"
)
ITEM_PRICE_DRIFT_SQL = (
    "SELECT restaurant_id, item_name, count(DISTINCT product_price) AS price_count, min(product_price) AS min_price, "
    "max(product_price) AS max_price, count(*) AS line_count FROM order_items GROUP BY restaurant_id, item_name "
    "HAVING count(DISTINCT product_price) >= 2"
)

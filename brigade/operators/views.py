"""Historical views over prepared order lines.

A "line" is one row of the prepared table: counts are of lines, never of
distinct orders, and lines that repeat content under different event_ids all
count.  Every view is a single grouped aggregation with map-side partial
aggregation, so the shuffle carries one row per key and partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.money import money_sum, round_money

TOP_ITEMS = 10


def orders_by_restaurant(items: DataFrame) -> DataFrame:
    return items.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("order_count"))


def orders_by_hour(items: DataFrame) -> DataFrame:
    return items.groupBy("order_hour").agg(F.count(F.lit(1)).alias("order_count"))


def item_units(items: DataFrame) -> DataFrame:
    return items.groupBy("item_name").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"))


def popular_items(items: DataFrame, k: int = TOP_ITEMS) -> DataFrame:
    """The ``k`` items with most units; a distributed top-k."""
    return item_units(items).orderBy(F.col("total_quantity").desc(), F.col("item_name").asc_nulls_last()).limit(int(k))


def revenue_by_restaurant(items: DataFrame) -> DataFrame:
    return items.groupBy("restaurant_id").agg(round_money(money_sum("order_item_value")).alias("total_revenue"))


def kitchen_workload(items: DataFrame) -> DataFrame:
    """Lines, units and value (2 places, half away from zero) per station."""
    return items.groupBy("kitchen_station").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        round_money(money_sum("order_item_value")).alias("total_value"),
    )


def dataset_profile(items: DataFrame) -> DataFrame:
    """Exact one-row profile: lines, distinct orders and items, time span."""
    return items.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_distinct("item_name").alias("distinct_items"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def approx_dataset_profile(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One-row profile with HyperLogLog++ distinct counts: one pass, no
    shuffle of distinct values, at a relative standard deviation of ``rsd``."""
    return items.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.approx_count_distinct("order_id", rsd).cast("long").alias("approx_distinct_orders"),
        F.approx_count_distinct("item_name", rsd).cast("long").alias("approx_distinct_items"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def value_frequencies(items: DataFrame, dimensions=("restaurant_id", "kitchen_station")) -> DataFrame:
    """Lines per non-null value of each dimension, in one aggregation over
    grouping sets, so the table is read once."""
    dims = list(dimensions)
    grouped = items.groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("line_count"), F.grouping_id().alias("_gid")
    )
    n = len(dims)
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        # In the set of dimension i every other dimension is aggregated away.
        gid = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        dimension = F.when(F.col("_gid") == F.lit(gid), F.lit(d)).otherwise(dimension)
        value = F.when(F.col("_gid") == F.lit(gid), F.col(d).cast("string")).otherwise(value)
    return grouped.select(dimension.alias("dimension"), value.alias("value"), F.col("line_count")).where(
        F.col("value").isNotNull()
    )

"""Views of whole orders: their sizes, what they hold together, and when they
overload a kitchen."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brigade.functions.money import money_sum, round_money
from brigade.operators import windows as W
from brigade.operators.numbering import timestamp_micros
from brigade.plans.speed import history_windows
from brigade.sources.tables import read_table

ORDER = ("restaurant_id", "order_id")
HOUR_MICROS = 3_600_000_000


def order_size_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Orders of each restaurant by their number of lines, to tell catering orders from normal ones."""
    items = read_table(spark, tables, "order_items").where("order_id is not null")
    sizes = items.groupBy(*ORDER).agg(F.count("*").alias("line_count"))
    return sizes.groupBy("restaurant_id", "line_count").agg(F.count("*").alias("order_count"))


def alert_rate_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Share of whole-history count windows with an overload alert, by the hour of their first line."""
    items = read_table(spark, tables, "order_items")
    windows = history_windows(items, with_bounds=True).select("first_event_id", "overload_alert")
    hours = items.select("event_id", "order_hour")
    alerts = F.count_if(F.col("overload_alert") == "YES")
    return (
        windows.join(hours, F.col("first_event_id") == F.col("event_id"))
        .groupBy("order_hour")
        .agg(F.count("*").alias("window_count"), alerts.alias("alert_count"), (alerts / F.count("*")).alias("alert_rate"))
    )


def catering_orders(spark: SparkSession, tables: str, lines: int = W.DEFAULT_THRESHOLD, size: int = W.DEFAULT_SIZE) -> DataFrame:
    """Orders with ``lines`` or more lines of one item, and the count windows each overloads on its own."""
    items = read_table(spark, tables, "order_items")
    group = [*ORDER, "item_name"]
    large = (
        items.where("order_id is not null and item_name is not null")
        .groupBy(*group)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            round_money(money_sum("order_item_value")).alias("total_value"),
            F.min("event_time").alias("first_event_time"),
        )
        .where(F.col("line_count") >= lines)
    )
    numbered = W.assign_windows(W.number_by_event_id(items.select("event_id", *group)), size)
    swamped = (
        numbered.join(large.select(*group), group, "left_semi")
        .groupBy(*group, "window_number")
        .count()
        .where(F.col("count") >= lines)
        .groupBy(*group)
        .agg(F.count("*").alias("swamped_windows"))
    )
    return large.join(swamped, group, "left").withColumn("swamped_windows", F.coalesce("swamped_windows", F.lit(0).cast("long")))


def items_ordered_together(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of items found in one order, and how much more often than chance (lift)."""
    baskets = read_table(spark, tables, "order_items").where("order_id is not null and item_name is not null").select(*ORDER, "item_name").distinct()
    total = baskets.select(*ORDER).distinct().count()
    single = baskets.groupBy("item_name").agg(F.count("*").alias("orders"))
    pairs = (
        baskets.withColumnRenamed("item_name", "item_a")
        .join(baskets.withColumnRenamed("item_name", "item_b"), list(ORDER))
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("orders_together"))
    )
    return (
        pairs.join(single.select(F.col("item_name").alias("item_a"), F.col("orders").alias("orders_with_a")), "item_a")
        .join(single.select(F.col("item_name").alias("item_b"), F.col("orders").alias("orders_with_b")), "item_b")
        .withColumn("lift", F.col("orders_together").cast("double") * total / (F.col("orders_with_a").cast("double") * F.col("orders_with_b")))
        .select("item_a", "item_b", "orders_together", "orders_with_a", "orders_with_b", "lift")
    )


def kitchen_rushes(spark: SparkSession, tables: str, threshold: int = W.DEFAULT_THRESHOLD) -> DataFrame:
    """Periods in which one restaurant's station got ``threshold`` or more lines within an hour.

    Lines are counted per time first, so a busy kitchen's history has one row
    for each time and no more.
    """
    pair = ["restaurant_id", "kitchen_station"]
    times = read_table(spark, tables, "order_items").groupBy(*pair, "event_time").agg(F.count("*").alias("lines")).withColumn("at", timestamp_micros("event_time"))
    in_time = Window.partitionBy(*pair).orderBy("at")
    loaded = times.withColumn("load", F.sum("lines").over(in_time.rangeBetween(1 - HOUR_MICROS, 0))).where(F.col("load") >= threshold)
    begins = F.coalesce(F.col("at") - F.lag("at").over(in_time) > HOUR_MICROS, F.lit(True))
    return (
        loaded.withColumn("begins", begins.cast("long"))
        .withColumn("rush", F.sum("begins").over(in_time))
        .groupBy(*pair, "rush")
        .agg(F.min("event_time").alias("rush_start"), F.max("event_time").alias("rush_end"), F.max("load").alias("peak_load"))
        .drop("rush")
    )


ORDER_SIZE_DISTRIBUTION_SQL = """
SELECT restaurant_id, line_count, count(*) AS order_count
FROM (SELECT restaurant_id, order_id, count(*) AS line_count FROM order_items WHERE order_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

_WINDOWED = "SELECT *, (row_number() OVER (ORDER BY event_id) - 1) // 50 AS w FROM order_items"

ALERT_RATE_BY_HOUR_SQL = f"""
WITH lines AS ({_WINDOWED}),
stations AS (SELECT w, kitchen_station, count(*) AS n FROM lines GROUP BY ALL),
alerts AS (SELECT w, coalesce(max(n) FILTER (kitchen_station IS NOT NULL), 0) >= 40 AS alert FROM stations GROUP BY w),
firsts AS (SELECT w, arg_min(order_hour, event_id) AS order_hour FROM lines GROUP BY w)
SELECT order_hour, count(*) AS window_count, count(*) FILTER (alert) AS alert_count, count(*) FILTER (alert) / count(*) AS alert_rate
FROM firsts JOIN alerts USING (w) GROUP BY order_hour
"""

CATERING_ORDERS_SQL = f"""
WITH lines AS ({_WINDOWED}),
large AS (
    SELECT restaurant_id, order_id, item_name, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
        round(sum(order_item_value::DECIMAL(38, 6)), 2)::DOUBLE AS total_value, min(event_time) AS first_event_time
    FROM lines WHERE order_id IS NOT NULL AND item_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 40),
swamped AS (SELECT restaurant_id, order_id, item_name, w FROM lines GROUP BY ALL HAVING count(*) >= 40)
SELECT large.*, (SELECT count(*) FROM swamped s
    WHERE s.restaurant_id = large.restaurant_id AND s.order_id = large.order_id AND s.item_name = large.item_name) AS swamped_windows
FROM large
"""

ITEMS_ORDERED_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT restaurant_id, order_id, item_name FROM order_items WHERE order_id IS NOT NULL AND item_name IS NOT NULL),
single AS (SELECT item_name, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (
    SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.restaurant_id = b.restaurant_id AND a.order_id = b.order_id AND a.item_name < b.item_name GROUP BY ALL)
SELECT item_a, item_b, orders_together, x.n AS orders_with_a, y.n AS orders_with_b,
    orders_together::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT restaurant_id, order_id FROM baskets)) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN single x ON x.item_name = item_a JOIN single y ON y.item_name = item_b
"""

KITCHEN_RUSHES_SQL = """
WITH loads AS (
    SELECT DISTINCT restaurant_id, kitchen_station, event_time, count(*) OVER (
        PARTITION BY restaurant_id, kitchen_station ORDER BY event_time
        RANGE BETWEEN INTERVAL '59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW) AS load
    FROM order_items),
marked AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER pair > INTERVAL 1 HOUR, true)::INT AS begins
    FROM loads WHERE load >= 40 WINDOW pair AS (PARTITION BY restaurant_id, kitchen_station ORDER BY event_time)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY restaurant_id, kitchen_station ORDER BY event_time) AS rush FROM marked)
SELECT restaurant_id, kitchen_station, min(event_time) AS rush_start, max(event_time) AS rush_end, max(load) AS peak_load
FROM numbered GROUP BY restaurant_id, kitchen_station, rush
"""

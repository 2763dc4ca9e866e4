"""Declared schemas of the tables the jobs read and write.

Schemas are always declared, never inferred, so a malformed file cannot
silently change a column type.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_I = T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One row per line of a restaurant's order export; every field is raw text.
ORDER_LINES = _struct(
    ("restaurant_id", _S),
    ("order_number", _S),
    ("order_date", _S),
    ("item_name", _S),
    ("quantity", _S),
    ("product_price", _S),
    ("total_products", _S),
)

# One row per price-list line of a restaurant, as text.
MENU_PRICES = _struct(
    ("restaurant_id", _S),
    ("item_name", _S),
    ("product_price", _S),
)

# The prepared order-line table.
ORDER_ITEMS = _struct(
    ("event_id", _L),
    ("restaurant_id", _S),
    ("order_id", _S),
    ("original_order_id", _S),
    ("event_time", T.TimestampNTZType()),
    ("order_date", T.DateType()),
    ("order_hour", _I),
    ("day_name", _S),
    ("item_name", _S),
    ("quantity", _L),
    ("product_price", _D),
    ("total_products", _L),
    ("order_item_value", _D),
    ("kitchen_station", _S),
)

# Raw records of the keyed order-event stream.
ORDER_EVENTS = _struct(
    ("sequence_number", _L),
    ("shard_id", _S),
    ("partition_key", _S),
    ("arrival_time", T.TimestampNTZType()),
    ("data", _S),
)

# One row per timed run of an event-encoding test.
RUN_LOG = _struct(
    ("sweep_id", _L),
    ("started_at", T.TimestampNTZType()),
    ("limit_records", _L),
    ("rate_records_per_second", _L),
    ("worker_count", _L),
    ("records_processed", _L),
    ("cpu_time_seconds", _D),
)

# Fields of an order event in publishing order; event_time and order_date
# travel as text.
EVENT = _struct(
    ("event_id", _L),
    ("restaurant_id", _S),
    ("order_id", _S),
    ("event_time", _S),
    ("order_date", _S),
    ("order_hour", _I),
    ("day_name", _S),
    ("item_name", _S),
    ("quantity", _L),
    ("product_price", _D),
    ("total_products", _L),
    ("order_item_value", _D),
    ("kitchen_station", _S),
)

EVENT_FIELDS = tuple(f.name for f in EVENT.fields)

# Fields of the compact event used for throughput runs.
COMPACT_EVENT_FIELDS = (
    "event_id",
    "restaurant_id",
    "order_id",
    "event_time",
    "item_name",
    "quantity",
    "product_price",
    "order_item_value",
    "kitchen_station",
)

TABLE_SCHEMAS = {
    "order_lines": ORDER_LINES,
    "menu_prices": MENU_PRICES,
    "order_items": ORDER_ITEMS,
    "order_events": ORDER_EVENTS,
    "run_log": RUN_LOG,
}

WINDOW_SUMMARY = _struct(
    ("window_number", _L),
    ("order_count", _L),
    ("total_quantity", _L),
    ("total_value", _D),
    ("top_kitchen_station", _S),
    ("top_station_count", _L),
    ("top_food_item", _S),
    ("top_item_count", _L),
    ("overload_alert", _S),
)

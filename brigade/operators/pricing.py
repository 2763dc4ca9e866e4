"""Price lists and the price backfill of order lines.

A restaurant's price list becomes distinct (item, price) pairs.  An order
line joins its restaurant's pairs on the exact item name (null matching
null): k pairs give k rows, so an item listed at two prices multiplies its
lines (``conflicting_list_prices`` finds such items).  A line whose own price
is 0 takes a list price above 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.parsing import lenient_double

# A price lookup up to this many rows is broadcast to the order lines;
# larger lookups use a shuffle join (AQE splits skewed keys).
BROADCAST_LOOKUP_MAX_ROWS = 2_000_000


def price_lookup(prices: DataFrame, on_conflict: str = "all") -> DataFrame:
    """Distinct (restaurant_id, item_name, lookup_product_price) pairs.

    ``prices`` has normalised headers; the price text is coerced like an
    order price (junk is 0.0).  ``on_conflict="all"`` keeps every listed
    price of an item (its order lines are multiplied by the join);
    ``"max"`` keeps only the highest, one price per item.
    """
    pairs = prices.select(
        "restaurant_id", "item_name", lenient_double("lookup_product_price").alias("lookup_product_price")
    )
    if on_conflict == "all":
        return pairs.distinct()
    if on_conflict == "max":
        return pairs.groupBy("restaurant_id", "item_name").agg(F.max("lookup_product_price").alias("lookup_product_price"))
    raise ValueError(f"on_conflict must be 'all' or 'max', got {on_conflict!r}")


def conflicting_list_prices(lookup: DataFrame) -> DataFrame:
    """Items a restaurant lists at two or more distinct prices."""
    return (
        lookup.groupBy("restaurant_id", "item_name")
        .agg(
            F.count_distinct("lookup_product_price").alias("price_count"),
            F.min("lookup_product_price").alias("min_price"),
            F.max("lookup_product_price").alias("max_price"),
        )
        .where(F.col("price_count") >= 2)
    )


def lookup_fits_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_LOOKUP_MAX_ROWS) -> bool:
    """Size check before broadcasting: counts at most ``max_rows + 1`` rows."""
    return lookup.limit(max_rows + 1).count() <= max_rows


def join_price_lookup(lines: DataFrame, lookup: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Left join of lines to their restaurant's price pairs, then backfill.

    ``broadcast`` None checks the lookup's size first.
    """
    if broadcast is None:
        broadcast = lookup_fits_broadcast(lookup)
    right = lookup.select(
        F.col("restaurant_id").alias("_lk_restaurant"),
        F.col("item_name").alias("_lk_item"),
        F.col("lookup_product_price"),
    )
    if broadcast:
        right = F.broadcast(right)
    cond = (F.col("restaurant_id") == F.col("_lk_restaurant")) & F.col("item_name").eqNullSafe(F.col("_lk_item"))
    joined = lines.join(right, cond, "left")
    own = F.col("product_price")
    listed = F.col("lookup_product_price")
    backfilled = F.when((own == F.lit(0.0)) & (listed > F.lit(0.0)), listed).otherwise(own)
    return joined.withColumn("product_price", backfilled).drop("_lk_restaurant", "_lk_item", "lookup_product_price")

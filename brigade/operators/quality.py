"""Data-quality report on raw order exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.parsing import is_plain_number, is_valid_order_time

RAW_COLUMNS = ("restaurant_id", "order_number", "order_date", "item_name", "quantity", "product_price", "total_products")


def order_line_quality(lines: DataFrame) -> DataFrame:
    """Per restaurant: lines, unparsable dates, quantities and prices,
    missing items, and repeated lines.

    The lines are first grouped on all seven columns (nulls equal), which
    spreads even a hot restaurant over many keys and pre-aggregates exact
    repeats; the per-restaurant report then sums the groups, and
    ``repeated_lines`` is lines minus groups.
    """
    distinct_rows = lines.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def lines_where(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    return distinct_rows.groupBy("restaurant_id").agg(
        F.sum(n).cast("long").alias("raw_lines"),
        lines_where(~is_valid_order_time("order_date")).alias("bad_date_lines"),
        lines_where(~is_plain_number("quantity")).alias("bad_quantity_lines"),
        lines_where(~is_plain_number("product_price")).alias("bad_price_lines"),
        lines_where(F.col("item_name").isNull()).alias("null_item_lines"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_lines"),
    )


def bad_date_counts(lines: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Lines per restaurant whose order time does not parse (preparation
    drops them)."""
    return lines.groupBy("restaurant_id").agg(
        F.count_if(~is_valid_order_time(date_column)).cast("long").alias("bad_date_lines")
    )

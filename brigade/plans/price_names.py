"""Ordered item names that a price list spells differently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.sources.tables import read_table

WHITE_SPACE = r"[\s\x0B\x{85}\p{Z}]+"


def plain_name(name: Column) -> Column:
    """Lower case, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), WHITE_SPACE, " "))


def price_list_name_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The listed item behind each ordered name that the restaurant's price list lacks.

    Names match without regard to case and spacing, then once more without the
    note that begins at the first '('.  Lines and list entries are reduced to
    distinct names before they meet.
    """
    named = ["restaurant_id", "item_name"]
    ordered = read_table(spark, tables, "order_lines").where("item_name is not null").groupBy(*named).agg(F.count("*").alias("line_count"))
    listed = read_table(spark, tables, "menu_prices").where("item_name is not null").select(*named).distinct()
    by_name = listed.groupBy("restaurant_id", plain_name(F.col("item_name")).alias("name")).agg(F.min("item_name").alias("match"))
    whole = by_name.withColumnRenamed("match", "whole_match").withColumnRenamed("name", "whole_name")
    short = by_name.withColumnRenamed("match", "short_match").withColumnRenamed("name", "short_name")
    return (
        ordered.join(listed, named, "left_anti")
        .withColumn("whole_name", plain_name(F.col("item_name")))
        .withColumn("short_name", plain_name(F.substring_index("item_name", "(", 1)))
        .join(whole, ["restaurant_id", "whole_name"], "left")
        .join(short, ["restaurant_id", "short_name"], "left")
        .select(*named, F.coalesce("whole_match", "short_match").alias("listed_item_name"), "line_count")
    )


def _plain_sql(name: str) -> str:
    return rf"trim(regexp_replace(lower({name}), '[\s\x0B\x{{85}}\p{{Z}}]+', ' ', 'g'))"


PRICE_LIST_NAME_MATCHES_SQL = f"""
WITH ordered AS (SELECT restaurant_id, item_name, count(*) AS line_count FROM order_lines WHERE item_name IS NOT NULL GROUP BY ALL)
SELECT restaurant_id, item_name, coalesce(
    (SELECT min(m.item_name) FROM menu_prices m WHERE m.restaurant_id = o.restaurant_id AND {_plain_sql('m.item_name')} = {_plain_sql('o.item_name')}),
    (SELECT min(m.item_name) FROM menu_prices m WHERE m.restaurant_id = o.restaurant_id
        AND {_plain_sql('m.item_name')} = {_plain_sql("split_part(o.item_name, '(', 1)")})) AS listed_item_name, line_count
FROM ordered o
WHERE NOT EXISTS (SELECT 1 FROM menu_prices m WHERE m.restaurant_id = o.restaurant_id AND m.item_name = o.item_name)
"""

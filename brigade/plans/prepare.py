"""Preparation: raw order exports and price lists to the prepared table.

Raw lines are parsed leniently, lines with unusable order times are dropped
(and counted), zero prices are backfilled from the restaurant's price list,
calendar fields, line value and kitchen station are derived, and all lines
are numbered 1..N in time order.
"""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.functions.calendar import calendar_fields
from brigade.functions.parsing import lenient_double, lenient_long, parse_order_time
from brigade.functions.stations import kitchen_station
from brigade.operators.headers import normalize_order_headers, normalize_price_headers
from brigade.operators.numbering import in_order, number_stored
from brigade.operators.pricing import conflicting_list_prices as _conflicting
from brigade.operators.pricing import join_price_lookup
from brigade.operators.pricing import price_lookup as _lookup
from brigade.operators.quality import bad_date_counts
from brigade.operators.quality import order_line_quality as _quality
from brigade.plans import sql_fragments as _sql
from brigade.session import SMALL_SPLIT_BYTES, small_splits, work_folder
from brigade.sources.raw import read_export_folder, read_exports, read_price_folder, read_price_lists
from brigade.sources.tables import read_table, spread

log = logging.getLogger(__name__)

PREPARED_COLUMNS = (
    "restaurant_id",
    "order_id",
    "original_order_id",
    "event_time",
    "order_date",
    "order_hour",
    "day_name",
    "item_name",
    "quantity",
    "product_price",
    "total_products",
    "order_item_value",
    "kitchen_station",
)

# Time order of prepared lines; lines equal in all of these are identical.
LINE_ORDER = (
    "event_time",
    "restaurant_id",
    "original_order_id",
    "item_name",
    "quantity",
    "product_price",
    "total_products",
)


def _order_lines(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "order_lines"))


def _menu_prices(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "menu_prices")


def clean_lines(raw: DataFrame) -> DataFrame:
    """Normalise headers, parse the text fields and drop unusable times."""
    lines = normalize_order_headers(raw)
    parsed = lines.select(
        "restaurant_id",
        F.col("original_order_id").cast("string").alias("original_order_id"),
        parse_order_time("order_date_raw").alias("event_time"),
        F.col("item_name").cast("string").alias("item_name"),
        lenient_long("quantity").alias("quantity"),
        lenient_double("product_price").alias("product_price"),
        lenient_long("total_products").alias("total_products"),
    )
    return parsed.where(F.col("event_time").isNotNull())


def enrich(lines: DataFrame) -> DataFrame:
    """Order key, calendar fields, line value and station; canonical order."""
    cal = calendar_fields("event_time")
    return lines.select(
        "restaurant_id",
        F.concat(F.col("restaurant_id"), F.lit("_"), F.col("original_order_id")).alias("order_id"),
        "original_order_id",
        "event_time",
        cal["order_date"].alias("order_date"),
        cal["order_hour"].alias("order_hour"),
        cal["day_name"].alias("day_name"),
        "item_name",
        "quantity",
        "product_price",
        "total_products",
        (F.col("quantity") * F.col("product_price")).alias("order_item_value"),
        kitchen_station("item_name").alias("kitchen_station"),
    )


def prepare_lines(raw_lines: DataFrame, raw_prices: DataFrame, broadcast_prices: bool | None = None) -> DataFrame:
    """Prepared lines of any number of restaurants, not yet numbered."""
    lookup = _lookup(normalize_price_headers(raw_prices))
    priced = join_price_lookup(clean_lines(raw_lines), lookup, broadcast=broadcast_prices)
    return enrich(priced)


# Copies of one line are numbered in chunks of at most this many, so a line
# repeated very often spreads over tasks.
COPY_CHUNK = 1 << 16


def number_lines(lines: DataFrame) -> DataFrame:
    """event_id 1..N in time order (nulls last).

    Identical lines are first combined (map-side) into one row with a copy
    count, cut into chunks and sorted as such; each chunk's copies are
    generated again where the sort left it.  The numbered lines are stored in
    the shared work folder, so preparation runs once.
    """
    copies = lines.groupBy(*PREPARED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    last_chunk = F.floor((F.col("_copies") - F.lit(1)) / F.lit(COPY_CHUNK)).cast("long")
    chunks = copies.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    order = [F.col(c).asc_nulls_last() for c in (*LINE_ORDER, "_chunk")]
    size = F.least(F.col("_copies") - F.col("_chunk") * F.lit(COPY_CHUNK), F.lit(COPY_CHUNK)).cast("int")
    expanded = in_order(chunks, order).withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size)))
    folder = work_folder(lines.sparkSession, "number_lines")
    with small_splits(lines.sparkSession):
        numbered = number_stored(expanded.select(*PREPARED_COLUMNS), folder, "event_id")
    return numbered.select("event_id", *PREPARED_COLUMNS)


def prepare_from_exports(
    spark: SparkSession, order_exports: dict[str, str], price_lists: dict[str, str], multi_line: bool = True
) -> DataFrame:
    """The prepared table from raw CSV files: one order export and one price
    list per restaurant, keyed by restaurant id."""
    raw = spread(read_exports(spark, order_exports, multi_line))
    lines = enrich(join_price_lookup(clean_lines(raw), _lookup(read_price_lists(spark, price_lists))))
    return number_lines(lines)


def prepare_order_items(spark: SparkSession, tables: str) -> DataFrame:
    """The prepared order-line table built from raw exports and price lists."""
    return number_lines(prepare_lines(_order_lines(spark, tables), _menu_prices(spark, tables)))


def prepare_restaurant_export(spark: SparkSession, tables: str, restaurant_id: str = "restaurant_1") -> DataFrame:
    """One restaurant's prepared lines (no event_id), from its own export
    and price list only; the restaurant filter reaches the Parquet scan."""
    lines = spread(read_table(spark, tables, "order_lines").where(F.col("restaurant_id") == restaurant_id))
    prices = _menu_prices(spark, tables).where(F.col("restaurant_id") == restaurant_id)
    return prepare_lines(lines, prices)


def dropped_date_report(spark: SparkSession, tables: str) -> DataFrame:
    """Lines each restaurant loses to an unusable order time."""
    return bad_date_counts(_order_lines(spark, tables))


def restaurant_dropped_dates(spark: SparkSession, tables: str, restaurant_id: str) -> int:
    """Lines one restaurant's export loses to an unusable order time."""
    lines = read_table(spark, tables, "order_lines").where(F.col("restaurant_id") == restaurant_id)
    row = bad_date_counts(lines).first()
    return row["bad_date_lines"] if row else 0


def log_dropped_dates(report: DataFrame) -> None:
    """Log each restaurant's dropped-line count (one row per restaurant)."""
    for row in report.orderBy("restaurant_id").toLocalIterator():
        log.info("restaurant %s: %d lines dropped for an unusable order time", row["restaurant_id"], row["bad_date_lines"])


def write_prepared(prepared: DataFrame, output: str, mode: str = "errorifexists") -> None:
    """Write prepared lines to ``output``, partitioned by order month;
    ``mode="overwrite"`` replaces a previous prepared table there."""
    by_month = prepared.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    # Each task sorts its rows by month.
    with small_splits(prepared.sparkSession):
        by_month.write.mode(mode).partitionBy("order_month").parquet(output)


def run_prepare(spark: SparkSession, tables: str, output: str, mode: str = "errorifexists") -> DataFrame:
    """Build the prepared table and write it to ``output`` (see
    ``write_prepared``); returns (and logs) the dropped-date counts per restaurant."""
    write_prepared(prepare_order_items(spark, tables), output, mode)
    report = dropped_date_report(spark, tables)
    log_dropped_dates(report)
    return report


def run_prepare_exports(
    spark: SparkSession,
    order_exports: dict[str, str],
    price_lists: dict[str, str],
    output: str,
    mode: str = "errorifexists",
    multi_line: bool = True,
) -> DataFrame:
    """``run_prepare`` from CSV files, one order export and one price list per
    restaurant.  ``multi_line=False`` reads exports in splits; their fields must
    then hold no line breaks."""
    write_prepared(prepare_from_exports(spark, order_exports, price_lists, multi_line), output, mode)
    report = bad_date_counts(read_exports(spark, order_exports, multi_line), "order_date_raw")
    log_dropped_dates(report)
    return report


def import_exports(spark: SparkSession, orders: str, price_lists: str, output: str, mode: str = "errorifexists") -> DataFrame:
    """The prepared table from two folders of CSV files, written to ``output``.

    ``orders`` and ``price_lists`` hold a subfolder ``restaurant_id=...`` for
    each restaurant; either may be missing for some.  Lines dropped for an
    unusable order time are logged for each restaurant.  ``mode="overwrite"``
    replaces a previous table.
    """
    # The text is parsed once; preparing and counting both read what it gave.
    stored = posixpath.join(work_folder(spark, "import_exports"), "lines")
    # One task reads a whole export; small row groups let many tasks share what it stored.
    with small_splits(spark):
        read_export_folder(spark, orders).write.option("parquet.block.size", SMALL_SPLIT_BYTES).parquet(stored)
    lines = spark.read.parquet(stored)
    write_prepared(number_lines(prepare_lines(lines, read_price_folder(spark, price_lists))), output, mode)
    log_dropped_dates(bad_date_counts(lines, "order_date_raw"))
    return read_prepared(spark, output)


def read_prepared(spark: SparkSession, output: str) -> DataFrame:
    """A table that ``write_prepared`` wrote."""
    return spark.read.parquet(output).select("event_id", *PREPARED_COLUMNS)


def dense_event_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Dense 1..N renumbering of prepared lines in time order; the existing
    event_id breaks the last ties."""
    items = read_table(spark, tables, "order_items").select("event_id", *LINE_ORDER)
    order = [F.col(c).asc_nulls_last() for c in LINE_ORDER] + [F.col("event_id").asc()]
    ids = in_order(items, order).select("event_id")
    return number_stored(ids, work_folder(spark, "dense_event_ids"), "dense_id")


def normalize_export_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines and price lists under their canonical column names, one
    below the other; ``export`` tells which.  Raises naming every required
    column that the order lines lack."""
    orders = normalize_order_headers(read_table(spark, tables, "order_lines")).withColumn("export", F.lit("orders"))
    prices = normalize_price_headers(_menu_prices(spark, tables)).withColumn("export", F.lit("prices"))
    return orders.unionByName(prices, allowMissingColumns=True)


def order_time_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct raw order-time text with its parsed time (or null)."""
    texts = _order_lines(spark, tables).select(F.col("order_date").alias("raw_text")).distinct()
    return texts.select("raw_text", parse_order_time("raw_text").alias("event_time"))


def raw_number_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct (field, text) of the numeric export fields, parsed as
    preparation parses it."""
    lines = _order_lines(spark, tables)
    fields = ("quantity", "total_products", "product_price")
    pairs = lines.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_text")) for f in fields]))
    ).distinct()
    is_price = F.col("field") == F.lit("product_price")
    return pairs.select(
        "field",
        "raw_text",
        F.when(~is_price, lenient_long("raw_text")).alias("parsed_long"),
        F.when(is_price, lenient_double("raw_text")).alias("parsed_double"),
    )


def assign_kitchen_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct item name of exports and price lists with its station."""
    names = (
        _order_lines(spark, tables).select("item_name")
        .unionByName(_menu_prices(spark, tables).select("item_name"))
        .distinct()
    )
    return names.select("item_name", kitchen_station("item_name").alias("kitchen_station"))


def price_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (restaurant, item, coerced list price) pairs."""
    return _lookup(normalize_price_headers(_menu_prices(spark, tables)))


def conflicting_list_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Items a restaurant lists at more than one price."""
    return _conflicting(price_lookup(spark, tables))


def unpriced_order_items(spark: SparkSession, tables: str) -> DataFrame:
    """Prepared lines still at price 0.0 after backfill, per restaurant and
    item; numbering is not needed, so it is skipped."""
    lines = prepare_lines(_order_lines(spark, tables), _menu_prices(spark, tables))
    return (
        lines.where(F.col("product_price") == F.lit(0.0))
        .groupBy("restaurant_id", "item_name")
        .agg(F.count(F.lit(1)).alias("zero_price_lines"))
    )


def order_line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per restaurant: lines, unusable dates, quantities and prices, missing items, repeats."""
    return _quality(_order_lines(spark, tables))


# DuckDB statements of what the jobs above return.
PREPARED_LINES_SQL = f"""
WITH parsed AS (
  SELECT restaurant_id, order_number AS original_order_id, {_sql.order_time('order_date')} AS event_time, item_name,
         {_sql.lenient_long('quantity')} AS quantity, {_sql.lenient_double('product_price')} AS product_price,
         {_sql.lenient_long('total_products')} AS total_products
  FROM order_lines),
lookup AS (SELECT DISTINCT restaurant_id, item_name, {_sql.lenient_double('product_price')} AS lookup_product_price FROM menu_prices),
priced AS (
  SELECT p.restaurant_id, p.original_order_id, p.event_time, p.item_name, p.quantity,
         CASE WHEN p.product_price = 0 AND l.lookup_product_price > 0 THEN l.lookup_product_price ELSE p.product_price END AS product_price,
         p.total_products
  FROM parsed p LEFT JOIN lookup l ON p.restaurant_id = l.restaurant_id AND p.item_name IS NOT DISTINCT FROM l.item_name
  WHERE p.event_time IS NOT NULL)
SELECT restaurant_id, restaurant_id || '_' || original_order_id AS order_id, original_order_id, event_time,
       CAST(event_time AS DATE) AS order_date, CAST(hour(event_time) AS INTEGER) AS order_hour, dayname(event_time) AS day_name,
       item_name, quantity, product_price, total_products, quantity * product_price AS order_item_value,
       {_sql.station('item_name')} AS kitchen_station
FROM priced"""

PREPARE_ORDER_ITEMS_SQL = f"""
SELECT row_number() OVER (ORDER BY event_time, restaurant_id, original_order_id, item_name, quantity, product_price,
       total_products NULLS LAST) AS event_id, *
FROM ({PREPARED_LINES_SQL})"""

PREPARE_RESTAURANT_EXPORT_SQL = f"SELECT * FROM ({PREPARED_LINES_SQL}) WHERE restaurant_id = 'restaurant_1'"

NORMALIZE_EXPORT_HEADERS_SQL = """
SELECT restaurant_id, order_number AS original_order_id, order_date AS order_date_raw, item_name, quantity, product_price,
       total_products, 'orders' AS export, NULL AS lookup_product_price
FROM order_lines
UNION ALL
SELECT restaurant_id, NULL, NULL, item_name, NULL, NULL, NULL, 'prices', product_price FROM menu_prices"""

ORDER_TIME_PARSE_SQL = f"SELECT raw_text, {_sql.order_time('raw_text')} AS event_time FROM (SELECT DISTINCT order_date AS raw_text FROM order_lines)"

RAW_NUMBER_PARSE_SQL = f"""
SELECT field, raw_text,
       CASE WHEN field <> 'product_price' THEN {_sql.lenient_long('raw_text')} END AS parsed_long,
       CASE WHEN field = 'product_price' THEN {_sql.lenient_double('raw_text')} END AS parsed_double
FROM (SELECT DISTINCT 'quantity' AS field, quantity AS raw_text FROM order_lines
      UNION SELECT DISTINCT 'total_products', total_products FROM order_lines
      UNION SELECT DISTINCT 'product_price', product_price FROM order_lines)"""

ASSIGN_KITCHEN_STATIONS_SQL = f"""
SELECT item_name, {_sql.station('item_name')} AS kitchen_station
FROM (SELECT item_name FROM order_lines UNION SELECT item_name FROM menu_prices)"""

PRICE_LOOKUP_SQL = (
    f"SELECT DISTINCT restaurant_id, item_name, {_sql.lenient_double('product_price')} AS lookup_product_price FROM menu_prices"
)

CONFLICTING_LIST_PRICES_SQL = f"""
SELECT restaurant_id, item_name, count(DISTINCT lookup_product_price) AS price_count,
       min(lookup_product_price) AS min_price, max(lookup_product_price) AS max_price
FROM ({PRICE_LOOKUP_SQL}) GROUP BY restaurant_id, item_name HAVING count(DISTINCT lookup_product_price) >= 2"""

UNPRICED_ORDER_ITEMS_SQL = f"""
SELECT restaurant_id, item_name, count(*) AS zero_price_lines
FROM ({PREPARED_LINES_SQL}) WHERE product_price = 0.0 GROUP BY restaurant_id, item_name"""

ORDER_LINE_QUALITY_SQL = f"""
SELECT restaurant_id, count(*) AS raw_lines,
       count(*) FILTER (WHERE {_sql.order_time('order_date')} IS NULL) AS bad_date_lines,
       count(*) FILTER (WHERE NOT {_sql.plain_number('quantity')}) AS bad_quantity_lines,
       count(*) FILTER (WHERE NOT {_sql.plain_number('product_price')}) AS bad_price_lines,
       count(*) FILTER (WHERE item_name IS NULL) AS null_item_lines,
       count(*) - count(DISTINCT (restaurant_id, order_number, order_date, item_name, quantity, product_price, total_products))
         AS repeated_lines
FROM order_lines GROUP BY restaurant_id"""

DENSE_EVENT_IDS_SQL = """
SELECT event_id, row_number() OVER (ORDER BY event_time, restaurant_id, original_order_id, item_name, quantity,
       product_price, total_products NULLS LAST, event_id) AS dense_id
FROM order_items"""

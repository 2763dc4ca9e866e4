"""Header normalisation of raw exports.

Exports come from different tills, so the same column is spelled
differently.  A header is stripped, lower-cased and read with underscores as
spaces; the first rule whose phrase it contains names the column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Order-export header rules, first match wins: (phrases, canonical name).
ORDER_HEADER_RULES = (
    (("order number", "order id"), "original_order_id"),
    (("order date",), "order_date_raw"),
    (("item name",), "item_name"),
    (("quantity",), "quantity"),
    (("product price",), "product_price"),
    (("total products",), "total_products"),
)
ORDER_REQUIRED = tuple(name for _, name in ORDER_HEADER_RULES)

# Price-list header rules: the item name, and any header mentioning a price.
PRICE_HEADER_RULES = (
    (("item name",), "item_name"),
    (("price",), "lookup_product_price"),
)
PRICE_REQUIRED = ("item_name", "lookup_product_price")

# Columns that pass through under their own name.
PASS_THROUGH = ("restaurant_id",)


def _normalise(header: str) -> str:
    return " ".join(header.strip().lower().replace("_", " ").split())


def header_mapping(columns, rules) -> dict[str, str]:
    """Map each raw header that matches a rule to its canonical name."""
    mapping = {}
    for raw in columns:
        if raw in PASS_THROUGH:
            continue
        text = _normalise(raw)
        for phrases, name in rules:
            if any(p in text for p in phrases):
                mapping[raw] = name
                break
    targets = list(mapping.values())
    clashes = sorted({t for t in targets if targets.count(t) > 1})
    if clashes:
        raise ValueError(f"export headers collide on: {', '.join(clashes)}")
    return mapping


def missing_columns(columns, required) -> list[str]:
    present = set(columns)
    return [c for c in required if c not in present]


def normalize_order_headers(raw: DataFrame, required=ORDER_REQUIRED) -> DataFrame:
    """Rename an order export's headers; raise naming every missing column."""
    renamed = raw.withColumnsRenamed(header_mapping(raw.columns, ORDER_HEADER_RULES))
    missing = missing_columns(renamed.columns, required)
    if missing:
        raise ValueError(f"order export is missing required column(s): {', '.join(missing)}")
    return renamed


def normalize_price_headers(raw: DataFrame) -> DataFrame:
    """Rename a price list's headers.

    A list without an item or a price column cannot price anything, so it
    becomes an empty, typed list instead of an error.
    """
    renamed = raw.withColumnsRenamed(header_mapping(raw.columns, PRICE_HEADER_RULES))
    if missing_columns(renamed.columns, PRICE_REQUIRED):
        schema = T.StructType(
            [
                T.StructField("restaurant_id", T.StringType()),
                T.StructField("item_name", T.StringType()),
                T.StructField("lookup_product_price", T.StringType()),
            ]
        )
        return raw.sparkSession.createDataFrame([], schema)
    return renamed

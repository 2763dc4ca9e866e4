"""Raw restaurant exports and price lists in CSV.

Every column is read as text under a declared schema; nothing is inferred.
Quoted fields may span lines (long item notes), so by default a file is read
whole by one task; pass ``multi_line=False`` for exports without line breaks
in fields, which are then read in splits.
Only an empty field is null, so words like 'NA' or 'null' stay text and are
read by the lenient parsers later.
"""

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.operators.headers import (
    ORDER_HEADER_RULES,
    ORDER_REQUIRED,
    PRICE_HEADER_RULES,
    PRICE_REQUIRED,
    header_mapping,
    missing_columns,
    normalize_price_headers,
)

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Header names of a CSV export (a byte-order mark is dropped)."""
    first = spark.read.options(**{**CSV_OPTIONS, "header": "false"}).csv(path).limit(1).collect()
    if not first:
        return []
    return [(v or "").lstrip("\ufeff") for v in first[0]]


def read_export_csv(spark: SparkSession, path: str, restaurant_id: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read one export with all columns as text; tag its source if given."""
    headers = read_csv_header(spark, path)
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in headers])
    df = spark.read.options(**{**CSV_OPTIONS, "multiLine": str(multi_line).lower()}).schema(schema).csv(path)
    if restaurant_id is not None:
        df = df.withColumn("restaurant_id", F.lit(restaurant_id))
    return df


def read_exports(spark: SparkSession, exports: dict[str, str], multi_line: bool = True) -> DataFrame:
    """Read one CSV export per restaurant, tag each with its restaurant and
    stack them by column name (any number of sources, duplicates kept).

    Header spellings may differ between exports; each export is normalised
    before the union.  Raises naming every export that lacks a required column,
    and the columns; columns that only some exports have are null in the others.
    """
    frames, lacking = [], []
    for restaurant_id, path in exports.items():
        df = read_export_csv(spark, path, restaurant_id, multi_line)
        df = df.withColumnsRenamed(header_mapping(df.columns, ORDER_HEADER_RULES))
        if missing := missing_columns(df.columns, ORDER_REQUIRED):
            lacking.append(f"{restaurant_id} ({', '.join(missing)})")
        frames.append(df)
    if lacking:
        raise ValueError(f"order exports lack required columns: {'; '.join(lacking)}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_price_lists(spark: SparkSession, price_lists: dict[str, str]) -> DataFrame:
    """Read one CSV price list per restaurant, normalised and stacked."""
    frames = [normalize_price_headers(read_export_csv(spark, path, rid)) for rid, path in price_lists.items()]
    frames = [f.select("restaurant_id", "item_name", "lookup_product_price") for f in frames]
    return reduce(lambda a, b: a.unionByName(b), frames)


def _header_forms(spark: SparkSession, folder: str) -> DataFrame:
    """``file, restaurant_id, header`` of every CSV file in the folder, found in one scan."""
    lines = spark.read.schema("value string, restaurant_id string").text(folder)
    begun = lines.where("_metadata.file_block_start = 0").select(F.col("_metadata.file_path").alias("file"), "restaurant_id", F.monotonically_increasing_id().alias("row"), "value")
    files = begun.groupBy("file", "restaurant_id").agg(F.min(F.struct("row", "value"))["value"].alias("header"))
    return files.withColumn("header", F.regexp_replace("header", "^\ufeff|\r$", ""))


def read_folder(spark: SparkSession, folder: str, rules, required, strict: bool) -> DataFrame:
    """Every CSV file below ``folder``, as text under canonical column names.

    Files lie in one subfolder ``restaurant_id=...`` for each restaurant.  All
    are read in one scan: the columns are read by place, and each file's header
    says which place holds what.  So the number of jobs depends neither on the
    number of files nor on how their headers are spelled.  With ``strict``, a
    missing column is an error that names every restaurant and column; without
    it, such files count as empty.  An empty field is null.  Headers must stand
    on the first line.
    """
    files = _header_forms(spark, folder).persist()
    # One row for each spelling of the header, not for each file.
    forms, lacking, width = {}, {}, 1
    for row in files.select("header").distinct().collect():
        names = next(csv.reader([row["header"]]), [])
        mapping = header_mapping(names, rules)
        if missing := missing_columns(mapping.values(), required):
            lacking[row["header"]] = ", ".join(missing)
            continue
        forms[row["header"]] = [names.index(next(raw for raw, name in mapping.items() if name == c)) for c in required]
        width = max(width, len(names))
    if lacking and strict:
        named = files.where(F.col("header").isin(list(lacking))).select("restaurant_id", "header").distinct().orderBy("restaurant_id").collect()
        raise ValueError("order exports lack required columns: " + "; ".join(f"{r['restaurant_id']} ({lacking[r['header']]})" for r in named))
    places = spark.createDataFrame(list(forms.items()), "header string, places array<int>")
    # One short row for each file; a join by shuffle would sort a whole file's lines in one task.
    known = files.join(F.broadcast(places), "header").select("file", "places")
    fields = [f"c{k}" for k in range(width)]
    rows = spark.read.options(**CSV_OPTIONS).schema(", ".join(f"{c} string" for c in [*fields, "restaurant_id"])).csv(folder)
    by_place = rows.select("restaurant_id", F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("file")).join(F.broadcast(known), "file")
    return by_place.select("restaurant_id", *(F.nullif(F.get("fields", F.get("places", F.lit(k))), F.lit("")).alias(c) for k, c in enumerate(required)))


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All order exports in a folder, see ``read_folder``."""
    return read_folder(spark, folder, ORDER_HEADER_RULES, ORDER_REQUIRED, strict=True)


def read_price_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All price lists in a folder, see ``read_folder``; those without an item or a price column are empty."""
    return read_folder(spark, folder, PRICE_HEADER_RULES, PRICE_REQUIRED, strict=False)


def read_view_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reload a saved result view with its declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)

"""Preparation from raw CSV exports: byte-order marks, per-till header
spellings, source tagging and the union of restaurants."""

import os

import pandas as pd
import pytest

from brigade.plans import prepare
from brigade.plans.serving import serving_from_saved_views, station_view
from brigade.plans.history import run_batch_layer
from brigade.plans.speed import run_speed_layer
from brigade.sources.raw import read_exports
from brigade.sources.tables import read_table
from tests.frames import assert_same_rows

ORDER_HEADERS = {
    "restaurant_1": ["Order Number", "Order Date", "Item Name", "Quantity", "Product Price", "Total products"],
    "restaurant_100": [" ORDER id ", "order date", "ITEM NAME", "quantity", "Product price", "total products"],
}


def test_prepare_from_csv_exports_equals_table_path(spark, odd, scratch_dir):
    lines = pd.read_parquet(os.path.join(odd, "order_lines.parquet"))
    prices = pd.read_parquet(os.path.join(odd, "menu_prices.parquet"))
    # An empty field and a missing one read alike from CSV.
    lines = lines.replace("", None)
    prices = prices.replace("", None)
    exports, price_lists, subsets = {}, {}, []
    for rid, headers in ORDER_HEADERS.items():
        part = lines[lines.restaurant_id == rid].drop(columns="restaurant_id")
        path = os.path.join(scratch_dir, f"{rid}_orders.csv")
        part.set_axis(headers, axis=1).to_csv(path, index=False, encoding="utf-8-sig")
        exports[rid] = path
        plist = prices[prices.restaurant_id == rid].drop(columns="restaurant_id")
        ppath = os.path.join(scratch_dir, f"{rid}_prices.csv")
        plist.set_axis(["Item Name", "Product Price"], axis=1).to_csv(ppath, index=False)
        price_lists[rid] = ppath
        subsets.append(lines[lines.restaurant_id == rid])
    from_csv = prepare.prepare_from_exports(spark, exports, price_lists)

    raw = spark.createDataFrame(pd.concat(subsets), schema=read_table(spark, odd, "order_lines").schema)
    table_prices = spark.createDataFrame(prices[prices.restaurant_id.isin(list(ORDER_HEADERS))], schema=read_table(spark, odd, "menu_prices").schema)
    expected = prepare.number_lines(prepare.prepare_lines(raw, table_prices))
    assert from_csv.count() > 0
    assert_same_rows(from_csv, expected.toPandas())


def test_serving_view_from_saved_layer_outputs(spark, sf0001, scratch_dir):
    run_batch_layer(spark, sf0001, os.path.join(scratch_dir, "batch"))
    run_speed_layer(spark, sf0001, os.path.join(scratch_dir, "speed"))
    got = serving_from_saved_views(spark, os.path.join(scratch_dir, "batch", "kitchen_workload"), os.path.join(scratch_dir, "speed"))
    assert_same_rows(got, station_view(read_table(spark, sf0001, "order_items")).toPandas())


def test_exports_without_a_required_column_are_named(spark, scratch_dir):
    path = os.path.join(scratch_dir, "orders.csv")
    pd.DataFrame({"Order Number": ["1"], "Order Date": ["01/02/2025"], "Item Name": ["Naan"], "Product Price": ["2"], "Total products": ["1"]}).to_csv(path, index=False)
    with pytest.raises(ValueError, match=r"restaurant_9 \(quantity\)"):
        read_exports(spark, {"restaurant_9": path})

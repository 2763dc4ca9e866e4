"""Folders of CSV exports, one subfolder for each restaurant, with texts made up here."""

import os

import pytest
from pyspark.sql import functions as F

from brigade import session
from brigade.plans import prepare


def write(folder, restaurant, text, encoding="utf-8"):
    path = os.path.join(folder, f"restaurant_id={restaurant}")
    os.makedirs(path)
    with open(os.path.join(path, "export.csv"), "w", encoding=encoding, newline="") as file:
        file.write(text)


def test_exports_of_any_header_form_are_read_together(spark, scratch_dir):
    orders, prices = f"{scratch_dir}/orders", f"{scratch_dir}/prices"
    write(orders, "a", 'Order Number,Order Date,Item Name,Quantity,Product Price,Total products\r\n1,01/02/2025 10:00,"Naan, ""big""\nplain",2,0,1\r\n2,bad,x,1,1,1\r\n', "utf-8-sig")
    write(orders, "b", 'note,"order id",item_name,QUANTITY,product price,total products,order date\nhi,7, null ,1,3.5,1,02/02/2025\n,8,,1,NaN,1,03/02/2025\n')
    write(orders, "007", "order number,order date,item name,quantity,product price,total products\n")
    write(prices, "a", 'Product Price,Item Name\n4.5,"Naan, ""big""\nplain"\n')
    write(prices, "b", "Item Name,Cost\nx,1\n")  # no price column: an empty list
    rows = prepare.import_exports(spark, orders, prices, f"{scratch_dir}/out").orderBy("event_id").collect()
    got = [(r["event_id"], r["order_id"], r["item_name"], r["quantity"], r["product_price"]) for r in rows]
    assert got == [(1, "a_1", 'Naan, "big"\nplain', 2, 4.5), (2, "b_7", " null ", 1, 3.5), (3, "b_8", None, 1, 0.0)]
    again = prepare.import_exports(spark, orders, prices, f"{scratch_dir}/out", mode="overwrite")
    assert again.agg(F.max("event_id")).first()[0] == 3


def test_tasks_share_the_lines_of_one_large_export(spark, scratch_dir, monkeypatch):
    for module in (session, prepare):
        monkeypatch.setattr(module, "SMALL_SPLIT_BYTES", 1 << 14)
    seen = []

    def number_stored(ordered, folder, name, number=prepare.number_stored):
        parts = imported[0].groupBy(F.spark_partition_id()).count().collect()
        seen.append([r["count"] for r in parts])
        return number(ordered, folder, name)

    def prepare_lines(lines, prices, prepared=prepare.prepare_lines):
        imported.append(lines)
        return prepared(lines, prices)

    imported = []
    monkeypatch.setattr(prepare, "number_stored", number_stored)
    monkeypatch.setattr(prepare, "prepare_lines", prepare_lines)
    orders, prices = f"{scratch_dir}/orders", f"{scratch_dir}/prices"
    lines = "".join(f"{k * 7919 % 100003},01/02/2025 10:00,Naan {k},1,{k},1\n" for k in range(20_000))
    write(orders, "a", "order number,order date,item name,quantity,product price,total products\n" + lines)
    write(prices, "a", "Item Name,Product Price\nx,1\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert prepare.import_exports(spark, orders, prices, f"{scratch_dir}/out").count() == 20_000
    assert sum(seen[0]) == 20_000 and max(seen[0]) < 5_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_every_missing_column_of_every_export_is_named(spark, scratch_dir):
    write(scratch_dir, "a", "order number,order date,item name,quantity,product price,total products\n")
    write(scratch_dir, "b", "order number,order date,item name\n1,2,3\n")
    write(scratch_dir, "c", "order number,order date,item name\n1,2,3\n")
    with pytest.raises(ValueError, match=r"b \(quantity, product_price, total_products\); c \(quantity, product_price, total_products\)"):
        prepare.import_exports(spark, scratch_dir, scratch_dir, f"{scratch_dir}/out")

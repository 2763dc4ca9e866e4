"""Edge cases of the column expressions."""

import datetime

import pytest
from pyspark.sql import functions as F

from brigade.functions.events import compact_event_json, decode_payloads, order_event_json
from brigade.functions.money import merged_money, money_sum, round_money
from brigade.functions.parsing import is_plain_number, lenient_double, lenient_long, parse_order_time
from brigade.functions.stations import kitchen_station


def _one_column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_lenient_long_truncates_toward_zero(spark):
    df = _one_column(spark, ["2.9", "-2.9", "1e2", "x", "", None, " 2 ", "1e1", "NaN", "2.0", "-1"])
    got = [r[0] for r in df.select(lenient_long("s")).collect()]
    assert got == [2, -2, 100, 0, 0, 0, 2, 10, 0, 2, -1]


def test_lenient_double_defaults_to_zero(spark):
    df = _one_column(spark, ["4.05", "free", "NaN", "", None, "£4.05", "4.0500", "-3.15", "0"])
    got = [r[0] for r in df.select(lenient_double("s")).collect()]
    assert got == [4.05, 0.0, 0.0, 0.0, 0.0, 0.0, 4.05, -3.15, 0.0]


def test_plain_number_rule(spark):
    df = _one_column(spark, ["1", " 2 ", "2.5", "1e1", "NaN", "x", "", None, "£1"])
    assert [r[0] for r in df.select(is_plain_number("s")).collect()] == [True, True, True, True, False, False, False, False, False]


def test_order_time_forms(spark):
    texts = [
        "03/08/2019 20:25", "31/02/2019 10:00", "3/3/2025", "3/3/2025 9:05", "03/03/2025 20:15:59",
        "03-03-2025 20.15", "unknown", "", None, "1/1/2025 24:00", "1/1/2025 23:60", " 1/1/2025", "29/02/2024 00:00",
    ]
    got = [r[0] for r in _one_column(spark, texts).select(parse_order_time("s")).collect()]
    assert got == [
        datetime.datetime(2019, 8, 3, 20, 25),
        None,
        datetime.datetime(2025, 3, 3),
        datetime.datetime(2025, 3, 3, 9, 5),
        datetime.datetime(2025, 3, 3, 20, 15, 59),
        None, None, None, None, None, None, None,
        datetime.datetime(2024, 2, 29),
    ]


def test_parse_order_time_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        # 01:30 on the day the clocks go forward does not exist in London.
        got = _one_column(spark, ["30/03/2025 01:30"]).select(parse_order_time("s")).first()[0]
        assert got == datetime.datetime(2025, 3, 30, 1, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_station_rules_first_match_wins(spark):
    names = ["Tandoori Roti", "Fried Rice", "Curry Sauce", "Half Price Coke", None, "Tikka Masala", "Prawn Puree",
             "Onion Bhaji", "CHICKEN TIKKA", "Diet Coke", "Mango Chutney", "Vegetable Samosa"]
    got = [r[0] for r in _one_column(spark, names).select(kitchen_station("s")).collect()]
    assert got == ["Bread Station", "Rice Station", "Hot Kitchen", "Rice Station", "General Kitchen", "Hot Kitchen",
                   "Bread Station", "General Kitchen", "Grill Station", "Drinks", "Condiments", "Fryer"]


def test_event_json_round_trip(spark, sf0001):
    items = spark.read.parquet(f"{sf0001}/order_items.parquet")
    encoded = items.select("event_id", order_event_json().alias("data"))
    decoded = decode_payloads(encoded, "data", keep=[])
    assert decoded.where("raw_data IS NOT NULL").count() == 0
    expected = items.select(
        "event_id", "restaurant_id", "order_id",
        F.date_format("event_time", "yyyy-MM-dd HH:mm:ss").alias("event_time"),
        F.date_format("order_date", "yyyy-MM-dd").alias("order_date"),
        "order_hour", "day_name", F.coalesce("item_name", F.lit("nan")).alias("item_name"),
        "quantity", "product_price", "total_products", "order_item_value", "kitchen_station",
    )
    assert decoded.drop("raw_data").exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded.drop("raw_data")).count() == 0


def test_compact_event_has_nine_fields_and_json_nulls(spark):
    import json

    row = spark.createDataFrame(
        [(7, "r1", None, datetime.datetime(2025, 3, 3, 20, 15), None, 2, 1.5, 3.0, "Drinks")],
        "event_id long, restaurant_id string, order_id string, event_time timestamp_ntz, item_name string, "
        "quantity long, product_price double, order_item_value double, kitchen_station string",
    ).select(compact_event_json().alias("v")).first()[0]
    parsed = json.loads(row)
    assert list(parsed) == ["event_id", "restaurant_id", "order_id", "event_time", "item_name", "quantity",
                            "product_price", "order_item_value", "kitchen_station"]
    assert parsed["order_id"] is None and parsed["item_name"] is None
    assert parsed["event_time"] == "2025-03-03 20:15:00"


def test_decode_rejects_bad_payloads(spark):
    # Payloads made up for the test: broken, non-object and wrongly typed records.
    payloads = [
        "", "{}", "oops", "[]", '{"even', "42", "null",
        '{"event_id": 1, "quantity": "two"}',
        '{"event_id": 2, "restaurant_id": 5}',
        '{"event_id": 3, "quantity": 2.5}',
        '{"event_id": 4, "item_name": "nan", "extra": {"quantity": "a"}}',
        '{"event_id":5,"product_price":3}',
    ]
    df = _one_column(spark, payloads, "data string")
    rows = decode_payloads(df, "data", keep=["data"]).collect()
    raw = {r["data"]: r["raw_data"] for r in rows}
    ids = {r["data"]: r["event_id"] for r in rows}
    for bad in payloads[:1] + payloads[2:10]:
        assert raw[bad] == bad and ids[bad] is None, bad
    assert raw["{}"] is None and ids["{}"] is None
    assert raw[payloads[10]] is None and ids[payloads[10]] == 4
    good = [r for r in rows if r["data"] == payloads[10]][0]
    assert good["item_name"] == "nan"
    assert [r for r in rows if r["data"] == payloads[11]][0]["product_price"] == 3.0


def test_events_from_tables_missing_columns(spark):
    import json

    from brigade.plans.events import compact_events, keyed_events

    lines = spark.createDataFrame(
        [(1, "r1", None, datetime.datetime(2025, 3, 3, 20, 15))],
        "event_id long, restaurant_id string, item_name string, event_time timestamp_ntz",
    )
    full = json.loads(keyed_events(lines).first().value)
    assert full["total_products"] == 0 and full["product_price"] == 0.0 and full["day_name"] == ""
    assert full["item_name"] == "nan"
    compact = json.loads(compact_events(lines).first().value)
    assert compact["quantity"] is None and compact["kitchen_station"] is None
    assert compact["event_time"] == "2025-03-03 20:15:00"


def test_money_sum_keeps_very_large_amounts(spark):
    # Amounts made up for the test: far beyond any order, but valid numbers.
    rows = spark.createDataFrame([(1e23,), (5.0,), (None,), (float("nan"),)], "value double")
    assert rows.agg(round_money(money_sum("value"))).first()[0] == 1e23
    many = spark.range(200).select(F.lit(1e30).alias("value")).unionByName(rows.where("value = 5"))
    assert many.agg(round_money(money_sum("value"))).first()[0] == pytest.approx(2e32)
    assert spark.createDataFrame([(1e40,), (0.125,)], "value double").agg(round_money(money_sum("value"))).first()[0] == 1e40


def test_money_sums_can_be_merged(spark):
    rows = spark.createDataFrame([(1, 0.105), (1, 0.1), (2, 1e30), (2, None), (3, None)], "part int, value double")
    parts = rows.groupBy("part").agg(money_sum("value").alias("value"))
    assert parts.where("part <> 2").agg(round_money(merged_money("value"))).first()[0] == 0.21
    assert parts.agg(round_money(merged_money("value"))).first()[0] == 1e30


def test_numbers_and_times_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("9007199254740993", "01/02/2025"), ("2\n", "01/02/2025\n")], "number string, time string")
    got = rows.select(lenient_long("number"), parse_order_time("time").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(9007199254740993, True), (0, False)]


def test_decode_takes_one_whole_object(spark):
    # Payloads made up for the test, some deliberately broken.
    good = ['{"event_id": 1}', '\n\t{"event_id": 1}', '{"event_id": 1, "item_name": "a]b"}\n']
    bad = ['{"event_id": 1} x', '{"event_id": 1}{"event_id": 2}', '{"event_id": 1},{"event_id": 2}', '{"event_id": 1}] x', '{"event_id": 1}, "w": {}', "[]", "1", ""]
    rows = decode_payloads(spark.createDataFrame([(t, t) for t in good + bad], "payload string, data string")).collect()
    assert {r["payload"] for r in rows if r["raw_data"] is None and r["event_id"] == 1} == set(good)
    assert all(r["raw_data"] == r["payload"] for r in rows if r["payload"] in bad)

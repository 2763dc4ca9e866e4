"""Station queues, the demand forecast and price-list names, on rows made up here."""

import datetime
import random

from brigade.plans import kitchens, price_names

START = datetime.datetime(2025, 3, 3, 22, 0)


def write_items(spark, folder, rows):
    """``rows``: restaurant, station, order, minutes after the start."""
    items = [(k, r, o, START + datetime.timedelta(minutes=m), (START + datetime.timedelta(minutes=m)).date(), s) for k, (r, s, o, m) in enumerate(rows)]
    schema = "event_id long, restaurant_id string, order_id string, event_time timestamp_ntz, order_date date, kitchen_station string"
    spark.createDataFrame(items, schema).write.parquet(f"{folder}/order_items.parquet")


def test_orders_are_ready_when_their_last_station_is(spark, scratch_dir):
    dice = random.Random(3)
    # Bursts before midnight keep some stations busy for days; equal times are common.
    rows = [(dice.choice("ab"), dice.choice(["Grill", "Fry", "Bar"]), dice.choice([None, *"123456789"]), dice.choice([0, 60, 118, 119, 1500, 4000, dice.randrange(6000)])) for _ in range(3000)]
    write_items(spark, scratch_dir, rows)
    free, orders = {}, {}
    for restaurant, station, order, minute in sorted(rows, key=lambda r: r[3]):
        begin = START + datetime.timedelta(minutes=minute)
        ready = max(begin, free.get((restaurant, station), begin)) + datetime.timedelta(seconds=90)
        free[restaurant, station] = ready
        if order:
            first, last, slowest = orders.get((restaurant, order), (begin, ready, station))
            orders[restaurant, order] = (min(first, begin), *((ready, station) if ready > last else (last, min(slowest, station) if ready == last else slowest)))
    found = {(r["restaurant_id"], r["order_id"]): (r["ordered_at"], r["ready_at"], r["slowest_station"]) for r in kitchens.order_ready_times(spark, scratch_dir).collect()}
    assert found == orders


def squared_errors(spark, items, folder):
    """Of the forecast and of a flat average, for the last seven days of ``items``."""
    last = items.agg({"order_date": "max"}).first()[0]
    known = items.where(items.order_date <= last - datetime.timedelta(days=7))
    known.write.parquet(f"{folder}/order_items.parquet")
    pairs = ["restaurant_id", "kitchen_station"]
    actual = {tuple(r)[:3]: r["count"] for r in items.groupBy(*pairs, "order_date").count().collect()}
    first, end = known.selectExpr("min(order_date)", "max(order_date)").first()
    average = {tuple(r)[:2]: r["count"] / ((end - first).days + 1) for r in known.groupBy(*pairs).count().collect()}
    forecast = kitchens.station_demand_forecast(spark, folder).collect()
    assert len(forecast) == 7 * len(average)
    error = sum((r["expected_lines"] - actual.get(tuple(r)[:3], 0)) ** 2 for r in forecast)
    return error, sum((average[tuple(r)[:2]] - actual.get(tuple(r)[:3], 0)) ** 2 for r in forecast)


def test_forecast_follows_each_stations_week(spark, scratch_dir):
    dice = random.Random(5)
    days = [(START.date() + datetime.timedelta(d)) for d in range(84)]
    # All are busier on Saturdays, and the grill of "a" also on Mondays.
    busy = lambda r, s, day: 5 + 10 * (day.weekday() == 5) + 20 * (day.weekday() == 0 and (r, s) == ("a", "Grill"))
    rows = [(k, r, s, day) for day in days for r in "abc" for s in ("Grill", "Fry") for k in range(busy(r, s, day) + dice.randrange(3))]
    error, flat = squared_errors(spark, spark.createDataFrame(rows, "event_id long, restaurant_id string, kitchen_station string, order_date date"), scratch_dir)
    assert error < 0.1 * flat


def test_forecast_does_not_follow_chance(spark, data_root, scratch_dir):
    error, flat = squared_errors(spark, spark.read.parquet(f"{data_root}/sf0.1/order_items.parquet"), scratch_dir)
    assert error < 1.03 * flat


def test_empty_history_gives_no_rows(spark, scratch_dir):
    write_items(spark, scratch_dir, [])
    assert kitchens.station_demand_forecast(spark, scratch_dir).collect() == []
    assert kitchens.order_ready_times(spark, scratch_dir).collect() == []


def test_names_match_without_case_spacing_and_notes(spark, scratch_dir):
    ordered = ["Naan", "naan", " NAAN  ", "Naan (no butter)", "Nan", "Rice  (Large)", "rice (large) (hot)", None, "(note)", "naan"]
    spark.createDataFrame([("a", n) for n in ordered] + [("b", "naan")], "restaurant_id string, item_name string").write.parquet(f"{scratch_dir}/order_lines.parquet")
    menu = [("a", "Naan"), ("a", "NAAN"), ("a", "Rice"), ("a", "Rice (large)"), ("a", "Rice"), ("a", None)]
    spark.createDataFrame(menu, "restaurant_id string, item_name string").write.parquet(f"{scratch_dir}/menu_prices.parquet")
    found = {(r[0], r[1]): (r[2], r[3]) for r in price_names.price_list_name_matches(spark, scratch_dir).collect()}
    assert found == {
        ("a", "naan"): ("NAAN", 2),
        ("a", " NAAN  "): ("NAAN", 1),
        ("a", "Naan (no butter)"): ("NAAN", 1),
        ("a", "Nan"): (None, 1),
        ("a", "Rice  (Large)"): ("Rice (large)", 1),
        ("a", "rice (large) (hot)"): ("Rice", 1),
        ("a", "(note)"): (None, 1),
        ("b", "naan"): (None, 1),
    }

"""Operator edge cases on small hand-built tables."""

import datetime
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brigade.operators import serving as S
from brigade.operators import windows as W
from brigade.operators.headers import normalize_order_headers, normalize_price_headers
from brigade.operators.numbering import number_rows
from brigade.operators.pricing import join_price_lookup, price_lookup
from brigade.plans.speed import window_summaries

LINE = "event_id long, kitchen_station string, item_name string, quantity long, order_item_value double"


def test_headers_normalised_and_missing_reported(spark):
    df = spark.createDataFrame([("1", "x")], "` ORDER id ` string, `Item Name` string")
    with pytest.raises(ValueError) as err:
        normalize_order_headers(df)
    for name in ("order_date_raw", "quantity", "product_price", "total_products"):
        assert name in str(err.value)
    full = spark.createDataFrame(
        [("1", "d", "i", "q", "p", "t")],
        "` ORDER id ` string, `Order Date` string, `Item Name` string, Quantity string, `Product Price` string, `Total products` string",
    )
    assert normalize_order_headers(full).columns == [
        "original_order_id", "order_date_raw", "item_name", "quantity", "product_price", "total_products"]


def test_price_list_without_price_column_leaves_orders_unchanged(spark):
    prices = normalize_price_headers(spark.createDataFrame([("r", "Naan")], "restaurant_id string, `Item Name` string"))
    lines = spark.createDataFrame([("r", "Naan", 0.0)], "restaurant_id string, item_name string, product_price double")
    out = join_price_lookup(lines, price_lookup(prices), broadcast=True).collect()
    assert [(r.item_name, r.product_price) for r in out] == [("Naan", 0.0)]


def test_backfill_rules(spark):
    lines = spark.createDataFrame(
        [("r", "a", 0.0), ("r", "b", 2.0), ("r", "c", 0.0), ("r", "d", -1.0), ("r", "e", 0.0)],
        "restaurant_id string, item_name string, product_price double",
    )
    prices = spark.createDataFrame(
        [("r", "a", "3"), ("r", "b", "3"), ("r", "d", "3"), ("r", "e", "-3")],
        "restaurant_id string, item_name string, lookup_product_price string",
    )
    out = {r.item_name: r.product_price for r in join_price_lookup(lines, price_lookup(prices), broadcast=False).collect()}
    assert out == {"a": 3.0, "b": 2.0, "c": 0.0, "d": -1.0, "e": 0.0}


def test_repeated_and_conflicting_list_prices(spark):
    lines = spark.createDataFrame(
        [("r", "Naan", 0.0), ("r", "Rice", 0.0), ("r", None, 0.0)], "restaurant_id string, item_name string, product_price double"
    )
    prices = spark.createDataFrame(
        [("r", "Naan", "2.5"), ("r", "Naan", "2.50"), ("r", "Rice", "3"), ("r", "Rice", "3.5"), ("r", None, "1"), ("s", "Naan", "9")],
        "restaurant_id string, item_name string, lookup_product_price string",
    )
    out = sorted((r.item_name or "", r.product_price) for r in join_price_lookup(lines, price_lookup(prices)).collect())
    assert out == [("", 1.0), ("Naan", 2.5), ("Rice", 3.0), ("Rice", 3.5)]


def _lines(spark, n):
    return spark.createDataFrame(
        [(i, "Hot Kitchen", f"item{i % 3}", 1, 1.0) for i in range(1, n + 1)], LINE
    )


def test_recent_slice_windows_keep_short_last_window(spark):
    df = _lines(spark, 120)
    sizes = [r.order_count for r in window_summaries(df, 500, 50).orderBy("window_number").collect()]
    assert sizes == [50, 50, 20]
    recent = W.assign_windows(W.recent_lines(df, 70, position="position"), 50)
    ids = {r.window_number: (r.lo, r.hi) for r in recent.groupBy("window_number").agg(F.min("event_id").alias("lo"), F.max("event_id").alias("hi")).collect()}
    assert ids == {1: (51, 100), 2: (101, 120)}


def test_large_recent_slice_uses_bucketed_numbering(spark, monkeypatch):
    monkeypatch.setattr(W, "SINGLE_TASK_SLICE_MAX", 10)
    df = _lines(spark, 120)
    recent = W.recent_lines(df, 70, position="position")
    got = sorted((r.event_id, r.position) for r in recent.collect())
    assert got == [(50 + p, p) for p in range(1, 71)]


def test_top_item_counts_lines_not_units(spark):
    df = spark.createDataFrame(
        [(1, "Bread Station", "Naan", 10, 10.0), (2, "Rice Station", "Rice", 1, 1.0), (3, "Rice Station", "Rice", 1, 1.0)], LINE
    )
    row = window_summaries(df, 500, 50).first()
    assert (row.top_food_item, row.top_item_count) == ("Rice", 2)
    nulls = spark.createDataFrame([(1, None, None, 1, 1.0), (2, None, None, 1, 1.0)], LINE)
    row = window_summaries(nulls, 500, 50).first()
    assert (row.top_food_item, row.top_item_count, row.top_kitchen_station, row.top_station_count) == ("Unknown", 0, "Unknown", 0)


def test_ties_go_to_earliest_first_line(spark):
    df = spark.createDataFrame(
        [(1, "Fryer", "b", 1, 1.0), (2, "Drinks", "a", 1, 1.0), (3, "Drinks", "a", 1, 1.0), (4, "Fryer", "b", 1, 1.0)], LINE
    )
    row = window_summaries(df, 500, 50).first()
    assert (row.top_kitchen_station, row.top_station_count, row.top_food_item) == ("Fryer", 2, "b")


def test_overload_threshold_inclusive(spark):
    rows = [(i, "Hot Kitchen", "x", 1, 1.0) for i in range(1, 40)] + [(i, "Fryer", "y", 1, 1.0) for i in range(40, 51)]
    rows += [(i, "Hot Kitchen", "x", 1, 1.0) for i in range(51, 91)] + [(i, "Fryer", "y", 1, 1.0) for i in range(91, 101)]
    out = {r.window_number: (r.top_station_count, r.overload_alert) for r in window_summaries(spark.createDataFrame(rows, LINE), 500, 50).collect()}
    assert out == {1: (39, "NO"), 2: (40, "YES")}


def test_rejects_non_positive_window_size(spark):
    with pytest.raises(ValueError):
        window_summaries(_lines(spark, 5), 500, 0)


def test_empty_input_gives_empty_typed_summary(spark):
    empty = spark.createDataFrame([], LINE)
    out = window_summaries(empty, 500, 50)
    assert out.count() == 0
    assert out.columns[:2] == ["window_number", "order_count"]


def test_status_thresholds(spark):
    history = spark.createDataFrame(
        [(s, 1, 1, 1.0) for s in "ABCDEF"], "kitchen_station string, order_count long, total_quantity long, total_value double"
    )
    counts = {"A": 100, "B": 60, "C": 59, "D": 30, "E": 29, "F": 0}
    windows = spark.createDataFrame(
        [(i, s, n, 1.0) for i, (s, n) in enumerate(counts.items(), 1) if n], "window_number long, top_kitchen_station string, top_station_count long, total_value double"
    )
    out = {r.kitchen_station: r.workload_status for r in S.serving_view(history, windows).collect()}
    assert out == {"A": "Overloaded", "B": "Overloaded", "C": "Busy", "D": "Busy", "E": "Normal", "F": "Normal"}


def test_share_rounds_half_to_even_and_zero_when_no_history_winner(spark):
    history = spark.createDataFrame([("A", 1, 1, 1.0), ("B", 1, 1, 1.0)], "kitchen_station string, order_count long, total_quantity long, total_value double")
    windows = spark.createDataFrame([(1, "A", 1, 1.0), (2, "B", 31, 1.0)], "window_number long, top_kitchen_station string, top_station_count long, total_value double")
    out = {r.kitchen_station: r.recent_workload_percentage for r in S.serving_view(history, windows).collect()}
    assert out == {"A": 3.12, "B": 96.88}
    absent = spark.createDataFrame([(1, "Z", 10, 1.0)], "window_number long, top_kitchen_station string, top_station_count long, total_value double")
    out = {(r.kitchen_station, r.recent_workload_percentage, r.workload_status) for r in S.serving_view(history, absent).collect()}
    assert out == {("A", 0.0, "Normal"), ("B", 0.0, "Normal")}


def test_serving_view_matches_published_golden(spark):
    history = spark.createDataFrame(
        [
            ("Hot Kitchen", 41840, 45206, 373452.70), ("General Kitchen", 40230, 43010, 287503.45),
            ("Bread Station", 32151, 40896, 114199.45), ("Condiments", 27338, 50170, 37215.45),
            ("Rice Station", 34476, 42922, 185494.90), ("Grill Station", 11984, 12896, 108044.20),
            ("Fryer", 3847, 4375, 18346.25), ("Drinks", 2135, 2410, 9359.90),
        ],
        "kitchen_station string, order_count long, total_quantity long, total_value double",
    )
    windows = spark.createDataFrame(
        [
            (1, "Bread Station", 13, 324.60), (2, "Hot Kitchen", 15, 266.35), (3, "Bread Station", 14, 304.45),
            (4, "General Kitchen", 15, 293.80), (5, "Hot Kitchen", 15, 277.60), (6, "General Kitchen", 12, 273.80),
            (7, "Condiments", 13, 238.00), (8, "General Kitchen", 10, 284.25), (9, "Hot Kitchen", 15, 270.95),
            (10, "Bread Station", 10, 245.05),
        ],
        "window_number long, top_kitchen_station string, top_station_count long, total_value double",
    )
    got = [tuple(r) for r in S.order_serving_view(S.serving_view(history, windows)).collect()]
    assert got == [
        ("Hot Kitchen", 41840, 45206, 373452.70, 45, 814.90, 3, 34.09, "Overloaded"),
        ("General Kitchen", 40230, 43010, 287503.45, 37, 851.85, 3, 28.03, "Overloaded"),
        ("Bread Station", 32151, 40896, 114199.45, 37, 874.10, 3, 28.03, "Overloaded"),
        ("Condiments", 27338, 50170, 37215.45, 13, 238.00, 1, 9.85, "Normal"),
        ("Rice Station", 34476, 42922, 185494.90, 0, 0.0, 0, 0.0, "Normal"),
        ("Grill Station", 11984, 12896, 108044.20, 0, 0.0, 0, 0.0, "Normal"),
        ("Fryer", 3847, 4375, 18346.25, 0, 0.0, 0, 0.0, "Normal"),
        ("Drinks", 2135, 2410, 9359.90, 0, 0.0, 0, 0.0, "Normal"),
    ]


@pytest.mark.parametrize("partitioned", [False, True])
def test_bucketed_numbering_equals_global_row_number(spark, partitioned):
    rng = random.Random(7)
    ids = rng.sample(range(1, 10_000_000), 3000)
    rows = [(i, f"g{rng.randint(0, 3)}", rng.choice([None, 1, 2])) for i in ids]
    df = spark.createDataFrame(rows, "id long, grp string, k long")
    parts = ("grp",) if partitioned else ()
    order = [F.col("k").asc_nulls_last(), F.col("id")]
    got = number_rows(df, order, F.col("k"), name="n", partition_by=parts, target_rows=50, max_buckets=1000)
    window = Window.partitionBy(*parts).orderBy(*order) if parts else Window.orderBy(*order)
    expected = df.withColumn("n", F.row_number().over(window).cast("long"))
    assert got.select("id", "n").exceptAll(expected.select("id", "n")).count() == 0
    assert got.count() == len(rows)


def test_numbering_with_outliers_and_wrong_row_estimate(spark):
    keys = [5, 1, 100, 42, -7, 10**15, 3, 3, None]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k long")
    order = [F.col("k").asc_nulls_last(), F.col("id")]
    got = number_rows(df, order, F.col("k"), name="n", rows=10**6, target_rows=2)
    assert [r.k for r in got.orderBy("n").collect()] == [-7, 1, 3, 3, 5, 42, 100, 10**15, None]
    assert sorted(r.n for r in got.collect()) == list(range(1, 10))


def test_quantile_buckets_split_skewed_keys(spark):
    from brigade.operators.numbering import quantile_splits

    # Nearly every key sits in a narrow range, one sits far away.
    df = spark.createDataFrame([(i,) for i in range(1000)] + [(10**12,)], "k long")
    splits = quantile_splits(df, F.col("k"), 10)
    assert len(splits) >= 9
    assert splits[-2] < 1000


def test_event_golden_derived_fields(spark):
    from brigade.plans.prepare import enrich

    lines = spark.createDataFrame(
        [
            ("restaurant_1", "630", datetime.datetime(2015, 9, 1, 14, 42), "Onion Bhaji", 1, 3.95, 1),
            ("restaurant_1", "1212", datetime.datetime(2015, 9, 29, 15, 20), "Chicken Tikka", 3, 3.95, 1),
            ("restaurant_1", "1216", datetime.datetime(2015, 9, 29, 15, 36), "Vegetable Samosa", 2, 4.95, 1),
            ("restaurant_1", "1221", datetime.datetime(2015, 9, 30, 15, 38), "Prawn Puree", 1, 4.95, 1),
        ],
        "restaurant_id string, original_order_id string, event_time timestamp_ntz, item_name string, quantity long, "
        "product_price double, total_products long",
    )
    out = enrich(lines).collect()
    assert [r.order_id for r in out] == ["restaurant_1_630", "restaurant_1_1212", "restaurant_1_1216", "restaurant_1_1221"]
    assert [r.day_name for r in out] == ["Tuesday", "Tuesday", "Tuesday", "Wednesday"]
    assert [r.kitchen_station for r in out] == ["General Kitchen", "Grill Station", "Fryer", "Bread Station"]
    assert [round(r.order_item_value, 9) for r in out] == [3.95, 11.85, 9.9, 4.95]


@pytest.mark.parametrize("target_rows", [37, 100, 5000])
def test_windows_summarised_inside_buckets_equal_global_path(spark, sf0001, target_rows):
    from brigade.plans.speed import WINDOW_LINE_COLUMNS, history_windows
    from brigade.sources.tables import read_table
    from tests.frames import assert_same_rows

    items = read_table(spark, sf0001, "order_items")
    got = history_windows(items, with_bounds=True, target_rows=target_rows)
    numbered = W.number_by_event_id(items.select(*WINDOW_LINE_COLUMNS))
    expected = W.summarize_windows(W.assign_windows(numbered, 50), with_bounds=True)
    assert_same_rows(got, expected.toPandas())


def test_restaurant_windows_inside_buckets_equal_global_path(spark, sf0001):
    from brigade.plans.speed import WINDOW_LINE_COLUMNS
    from brigade.sources.tables import read_table
    from tests.frames import assert_same_rows

    items = read_table(spark, sf0001, "order_items").select("restaurant_id", *WINDOW_LINE_COLUMNS)
    numbered = W.number_by_event_id(items, partition_by=("restaurant_id",), keep_bucket=True, target_rows=40)
    got = W.summarize_numbered_windows(numbered, 50, keys=("restaurant_id",), with_item=False)
    plain = W.number_by_event_id(items, partition_by=("restaurant_id",))
    expected = W.summarize_windows(W.assign_windows(plain, 50), keys=("restaurant_id", "window_number"), with_item=False)
    assert_same_rows(got, expected.toPandas())


def test_sampled_quantile_splits_keep_buckets_even(spark):
    from brigade.operators.numbering import quantile_splits

    df = spark.range(200_000).select((F.col("id") * F.col("id") % 1_000_003).alias("k"))
    splits = quantile_splits(df, F.col("k"), 20, rows=200_000)
    assert len(splits) == 21
    counts = [df.where((F.col("k") >= lo) & (F.col("k") < hi)).count() for lo, hi in zip(splits, splits[1:])]
    assert max(counts) < 2 * 200_000 / 20


def test_one_price_per_item_option(spark):
    lines = spark.createDataFrame([("r", "Rice", 0.0)], "restaurant_id string, item_name string, product_price double")
    prices = spark.createDataFrame(
        [("r", "Rice", "3"), ("r", "Rice", "3.5")], "restaurant_id string, item_name string, lookup_product_price string"
    )
    out = [r.product_price for r in join_price_lookup(lines, price_lookup(prices, on_conflict="max")).collect()]
    assert out == [3.5]
    with pytest.raises(ValueError):
        price_lookup(prices, on_conflict="first")

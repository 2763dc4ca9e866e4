"""Job-level behaviour that has no single SQL statement: writers, manifests,
approximate counts and reports."""

import json
import os

from pyspark.sql import functions as F

from brigade.plans import events, history, layout, prepare, runs, serving, speed
from brigade.sources.tables import read_table


def test_approx_profile_within_five_percent(spark, sf001):
    exact = history.dataset_profile(spark, sf001).first()
    approx = history.approx_dataset_profile(spark, sf001).first()
    assert approx.total_lines == exact.total_lines
    assert abs(approx.approx_distinct_orders - exact.distinct_orders) <= 0.05 * exact.distinct_orders
    assert abs(approx.approx_distinct_items - exact.distinct_items) <= 0.05 * exact.distinct_items
    assert (approx.first_event_time, approx.last_event_time) == (exact.first_event_time, exact.last_event_time)


def test_prepare_writes_month_partitions_and_reports_dropped_dates(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "prepared")
    report = prepare.run_prepare(spark, odd, out)
    months = sorted(d for d in os.listdir(out) if d.startswith("order_month="))
    assert months and all(len(m) == len("order_month=2025-03") for m in months)
    written = spark.read.parquet(out).count()
    assert written == prepare.prepare_order_items(spark, odd).count()
    bad = {r.restaurant_id: r.bad_date_lines for r in report.collect()}
    quality = {r.restaurant_id: r.bad_date_lines for r in prepare.order_line_quality(spark, odd).collect()}
    assert bad == quality
    # A second run refuses to replace the table unless asked, then replaces it.
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        prepare.run_prepare(spark, odd, out)
    prepare.run_prepare(spark, odd, out, mode="overwrite")
    assert spark.read.parquet(out).count() == written


def test_prepared_ids_are_dense_and_lines_only_lose_bad_dates(spark, odd):
    prepared = prepare.prepare_order_items(spark, odd)
    stats = prepared.agg(F.min("event_id"), F.max("event_id"), F.count_distinct("event_id"), F.count(F.lit(1))).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    restaurant = prepare.prepare_restaurant_export(spark, odd, "restaurant_1")
    assert restaurant.exceptAll(prepared.where("restaurant_id = 'restaurant_1'").drop("event_id")).count() == 0
    assert prepare.prepare_restaurant_export(spark, odd, "no_such_restaurant").count() == 0


def test_batch_layer_writes_five_ordered_views(spark, sf0001, scratch_dir):
    report = history.run_batch_layer(spark, sf0001, scratch_dir)
    assert report["total_lines"] == read_table(spark, sf0001, "order_items").count()
    assert sorted(os.listdir(scratch_dir)) == sorted(
        ["orders_by_restaurant", "orders_by_hour", "popular_items", "revenue_by_restaurant", "kitchen_workload"]
    )
    workload = spark.read.option("header", "true").csv(os.path.join(scratch_dir, "kitchen_workload")).collect()
    counts = [int(r.order_count) for r in workload]
    assert counts == sorted(counts, reverse=True)


def test_speed_and_serving_layers_write_and_report(spark, sf0001, scratch_dir):
    summary = speed.run_speed_layer(spark, sf0001, os.path.join(scratch_dir, "speed"))
    assert summary["total_records"] == min(500, read_table(spark, sf0001, "order_items").count())
    statuses = serving.run_serving_layer(spark, sf0001, os.path.join(scratch_dir, "serving"))
    assert sum(r.station_count for r in statuses.collect()) == 8
    view = spark.read.option("header", "true").csv(os.path.join(scratch_dir, "serving")).collect()
    keys = [(int(r.recent_order_count), int(r.historical_order_count)) for r in view]
    assert keys == sorted(keys, reverse=True)


def test_publish_writes_one_folder_per_key_and_counts(spark, sf0001, scratch_dir):
    evts = events.publish_order_events(spark, sf0001)
    out = os.path.join(scratch_dir, "events")
    result = events.publish_events(evts, path=out)
    assert result == {"published": evts.count(), "failed": 0}
    keys = {d.split("=", 1)[1] for d in os.listdir(out) if d.startswith("key=")}
    assert keys == {r.restaurant_id for r in read_table(spark, sf0001, "order_items").select("restaurant_id").distinct().collect()}
    first = spark.read.text(out).first()
    assert set(json.loads(first.value)) >= {"event_id", "restaurant_id", "kitchen_station"}


def test_sample_and_preview_take_the_oldest(spark, sf0001, scratch_dir):
    sample = events.sample_first_events(spark, sf0001)
    assert sorted(r.event_id for r in sample.collect()) == sorted(
        r.event_id for r in read_table(spark, sf0001, "order_items").orderBy("event_id").limit(50).collect()
    )
    written = events.write_preview(spark, sf0001, os.path.join(scratch_dir, "preview"))
    assert written == 20
    seq = [r.sequence_number for r in events.preview_event_stream(spark, sf0001).collect()]
    assert sorted(seq) == list(range(1, 21))


def test_stage_layout_manifest(spark, sf0001, scratch_dir):
    manifest = layout.write_stage_outputs(spark, sf0001, scratch_dir).collect()
    assert {r.stage for r in manifest} == {"processed", "batch-results", "speed-results", "serving-results", "performance", "raw"}
    assert all(r.status == "written" for r in manifest)
    for r in manifest:
        assert os.path.isdir(r.path)
    missing = os.path.join(scratch_dir, "only-items")
    os.makedirs(missing)
    os.symlink(os.path.join(sf0001, "order_items.parquet"), os.path.join(missing, "order_items.parquet"))
    partial = layout.write_stage_outputs(spark, missing, os.path.join(scratch_dir, "partial")).collect()
    absent = {(r.stage, r.output) for r in partial if r.status == "absent"}
    assert absent == {("processed", "order_items"), ("performance", "run_metrics"), ("raw", "order_events")}


def test_run_metrics_writer(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "metrics")
    runs.write_run_metrics(spark, sf0001, out)
    assert spark.read.option("header", "true").csv(out).count() == read_table(spark, sf0001, "run_log").count()


def test_restaurant_dropped_dates_and_log(spark, odd, caplog):
    import logging

    expected = {r.restaurant_id: r.bad_date_lines for r in prepare.order_line_quality(spark, odd).collect()}
    assert prepare.restaurant_dropped_dates(spark, odd, "restaurant_1") == expected["restaurant_1"]
    assert prepare.restaurant_dropped_dates(spark, odd, "no_such_restaurant") == 0
    with caplog.at_level(logging.INFO, logger="brigade.plans.prepare"):
        prepare.log_dropped_dates(prepare.dropped_date_report(spark, odd))
    assert len([r for r in caplog.records if "dropped" in r.getMessage()]) == len(expected)


def test_results_do_not_depend_on_partitioning(spark, odd):
    from tests.frames import assert_same_rows

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = prepare.prepare_order_items(spark, odd).toPandas()
        windows_few = speed.history_count_windows(spark, odd).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        assert_same_rows(prepare.prepare_order_items(spark, odd), few)
        assert_same_rows(speed.history_count_windows(spark, odd), windows_few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_large_groups_of_repeated_lines_are_numbered_in_chunks(spark, monkeypatch):
    import datetime

    from pyspark.sql import functions as F

    monkeypatch.setattr(prepare, "COPY_CHUNK", 7)
    # Lines made up for the test: one line repeated 40 times among others.
    base = [("r1", "o1", datetime.datetime(2025, 3, 3, 12, 0), "Naan", 1, 2.0, 1)] * 40
    others = [("r1", f"o{i}", datetime.datetime(2025, 3, 3, 12, i % 60), "Rice", 2, 3.0, 1) for i in range(2, 30)]
    lines = spark.createDataFrame(
        base + others,
        "restaurant_id string, original_order_id string, event_time timestamp_ntz, item_name string, quantity long, "
        "product_price double, total_products long",
    )
    got = prepare.number_lines(prepare.enrich(lines))
    assert sorted(r.event_id for r in got.collect()) == list(range(1, 69))
    repeats = got.where(F.col("original_order_id") == "o1").agg(F.min("event_id"), F.max("event_id")).first()
    assert repeats[1] - repeats[0] == 39


def test_lines_of_one_instant_are_numbered_by_many_tasks(spark):
    from brigade.operators.numbering import in_order

    # Rows made up for the test: half of them share one time.
    rows = spark.range(20_000).selectExpr("IF(id % 2 = 0, 0, id) AS at", "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = in_order(rows, [F.col("at"), F.col("id")]).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) == 8 and max(r["count"] for r in tasks) <= 2 * 20_000 / 8

"""Streams equal their batch counterparts, across micro-batches and restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from brigade.plans import speed
from brigade.plans.serving import station_view
from brigade.sources.tables import read_table, stream_table
from brigade.streaming.serving import LiveServingView, start_live_serving_view
from brigade.streaming.windows import start_count_windows
from tests.frames import assert_same_rows


def _split_table(src_folder, name, dest_folder, key, parts):
    """Write table ``name`` as ``parts`` files cut on ``key`` ranges; returns
    a function that writes file i into ``dest_folder/name.parquet/``."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    table = table.sort_by(key)
    target = os.path.join(dest_folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // parts)

    def write(i):
        pq.write_table(table.slice(i * step, step), os.path.join(target, f"part-{i:03d}.parquet"))

    return write


def test_count_window_stream_resumes_and_equals_batch(spark, sf0001, scratch_dir):
    write = _split_table(sf0001, "order_items", os.path.join(scratch_dir, "tables"), "event_id", 3)
    write(0)
    write(1)
    tables = os.path.join(scratch_dir, "tables")
    folder = os.path.join(scratch_dir, "windows")
    processor, _ = start_count_windows(spark, stream_table(spark, tables, "order_items", 1), folder)
    first_run = processor.emitted().count()
    write(2)
    processor, _ = start_count_windows(spark, stream_table(spark, tables, "order_items", 1), folder)
    emitted = processor.emitted()
    assert emitted.count() > first_run
    assert emitted.groupBy("window_number").count().where("count > 1").count() == 0
    final = emitted.unionByName(processor.pending_window())
    expected = speed.history_windows(read_table(spark, sf0001, "order_items"), with_bounds=True)
    assert_same_rows(final, expected.toPandas())


def test_live_serving_view_equals_batch(spark, sf0001, scratch_dir):
    write = _split_table(sf0001, "order_items", os.path.join(scratch_dir, "tables"), "event_id", 3)
    for i in range(3):
        write(i)
    tables = os.path.join(scratch_dir, "tables")
    processor, query = start_live_serving_view(
        spark, stream_table(spark, tables, "order_items", 1), os.path.join(scratch_dir, "serving")
    )
    assert len(query.recentProgress) >= 3
    expected = station_view(read_table(spark, sf0001, "order_items"))
    assert_same_rows(processor.stored_view(), expected.toPandas())


def test_readers_find_a_whole_view_after_a_failed_write(spark, sf0001, scratch_dir, monkeypatch):
    items = read_table(spark, sf0001, "order_items")
    middle = items.approxQuantile("event_id", [0.5], 0.01)[0]
    older, newer = items.where(items.event_id <= middle), items.where(items.event_id > middle)
    live, reader = (LiveServingView(spark, scratch_dir) for _ in range(2))
    live.initialise()
    assert reader.stored_view().count() == 0
    live(older, 0)
    with monkeypatch.context() as broken:
        broken.setattr(live.state, "write_meta", lambda row: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            live(newer, 1)
    assert_same_rows(reader.stored_view(), station_view(older).toPandas())
    live(newer, 1)
    files = reader.stored_view().inputFiles()
    live(newer, 1)  # the stream repeats a batch whose end it did not record
    assert reader.stored_view().inputFiles() == files
    assert_same_rows(reader.stored_view(), station_view(items).toPandas())


def test_count_window_stream_counts_late_lines(spark, sf0001, scratch_dir):
    table = pq.read_table(os.path.join(sf0001, "order_items.parquet")).sort_by("event_id")
    target = os.path.join(scratch_dir, "tables", "order_items.parquet")
    os.makedirs(target)
    tables = os.path.join(scratch_dir, "tables")
    folder = os.path.join(scratch_dir, "windows")
    # The newest lines arrive first, one file in each micro-batch.
    step = -(-table.num_rows // 3)
    for i in (2, 1, 0):
        pq.write_table(table.slice(i * step, step), os.path.join(target, f"part-{i}.parquet"))
        processor, _ = start_count_windows(spark, stream_table(spark, tables, "order_items", 1), folder)
    expected = speed.history_windows(read_table(spark, sf0001, "order_items"), with_bounds=True)
    assert_same_rows(processor.windows(), expected.toPandas())


def test_late_lines_leave_earlier_windows_alone(spark, scratch_dir):
    target = os.path.join(scratch_dir, "tables", "order_items.parquet")
    folder = os.path.join(scratch_dir, "windows")
    # Lines made up for the test: ids 1 to 9 without 5, which comes last, and an empty file between.
    lines = spark.range(1, 10).selectExpr(
        "id AS event_id", "'Grill' AS kitchen_station", "'Naan' AS item_name", "1L AS quantity", "2.0D AS order_item_value"
    )
    for part in ("event_id <> 5", "event_id > 9", "event_id = 5"):
        lines.where(part).coalesce(1).write.mode("append").parquet(target)
        stream = spark.readStream.schema(lines.schema).parquet(target)
        processor, _ = start_count_windows(spark, stream, folder, size=3)
    got = processor.windows().orderBy("window_number").select("window_number", "first_event_id", "last_event_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 3), (2, 4, 6), (3, 7, 9)]
    newest = spark.read.parquet(os.path.join(folder, "windows")).where("epoch > 0 AND order_count > 0")
    assert newest.where("window_number = 1").count() == 0


def test_message_records_mapping(spark):
    import datetime

    from brigade.streaming.sources import message_records

    # Messages made up for the test, shaped like a key/value bus source.
    messages = spark.createDataFrame(
        [(b"restaurant_1", b'{"event_id": 1}', 2, 17, datetime.datetime(2025, 3, 3, 12, 0)), (b"restaurant_2", None, 0, 3, datetime.datetime(2025, 3, 3, 12, 1))],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    rows = message_records(messages).orderBy("sequence_number").collect()
    assert [(r.sequence_number, r.shard_id, r.partition_key, r.data) for r in rows] == [
        (3, "partition-0", "restaurant_2", ""),
        (17, "partition-2", "restaurant_1", '{"event_id": 1}'),
    ]


def test_live_serving_view_resumes_from_stored_state(spark, sf0001, scratch_dir):
    write = _split_table(sf0001, "order_items", os.path.join(scratch_dir, "tables"), "event_id", 3)
    tables = os.path.join(scratch_dir, "tables")
    folder = os.path.join(scratch_dir, "serving")
    write(0)
    write(1)
    start_live_serving_view(spark, stream_table(spark, tables, "order_items", 1), folder)
    write(2)
    processor, query = start_live_serving_view(spark, stream_table(spark, tables, "order_items", 1), folder)
    assert len(query.recentProgress) == 1
    expected = station_view(read_table(spark, sf0001, "order_items"))
    assert_same_rows(processor.stored_view(), expected.toPandas())

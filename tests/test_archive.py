"""The prepared table rebuilt from published events, and the audit of what got lost."""

import pytest
from pyspark.sql import functions as F

from brigade.plans import archive, history
from brigade.plans.events import keyed_events
from brigade.sources.tables import read_table


def records_of(items):
    """The stream records that publishing the lines gives."""
    return keyed_events(items).select(
        F.col("event_id").alias("sequence_number"), F.lit("shard-0").alias("shard_id"), F.col("key").alias("partition_key"), F.lit("2025-09-02").cast("timestamp_ntz").alias("arrival_time"), F.col("value").alias("data")
    )


@pytest.fixture(scope="module")
def items(spark, sf0001):
    return read_table(spark, sf0001, "order_items")


def test_a_published_table_comes_back(spark, items):
    restored = archive.restored_lines(records_of(items))
    assert restored.dtypes == items.dtypes
    assert restored.count() == items.count()
    assert restored.exceptAll(items).count() == 0
    assert archive.differences(items, restored).count() == 0


def test_lost_added_and_changed_lines_are_listed(spark, items):
    first = [r[0] for r in items.select("event_id").orderBy("event_id").limit(3).collect()]
    other = F.when(F.col("event_id") == first[1], F.lit("Other")).otherwise(F.col("item_name"))
    sent = items.where(F.col("event_id") != first[0]).withColumn("item_name", other)
    records = records_of(sent.unionByName(items.limit(1).withColumn("event_id", F.lit(-5).cast("long"))))
    rows = {r["event_id"]: (r["status"], r["changed_columns"]) for r in archive.differences(items, archive.restored_lines(records)).collect()}
    assert rows == {first[0]: ("missing", []), first[1]: ("changed", ["item_name"]), -5: ("unexpected", [])}


def test_odd_payloads(spark):
    # Payloads made up for this test, some deliberately broken.
    payloads = [
        '{"event_id": 1, "restaurant_id": "r_1", "order_id": "r_1_7", "event_time": "2025-02-30 10:00:00", "order_date": "2025-3-1", "item_name": "nan"}',
        '{"event_id": 1, "restaurant_id": "later copy"}',
        '{"event_id": 2, "restaurant_id": "r", "order_id": "x_7", "event_time": "2025-03-01 10:00:00", "order_date": "2025-03-01"}',
        '{"event_id": 3, "restaurant_id": "nan", "order_id": "nan_7"}',
        '{"restaurant_id": "r"}', "oops", "",
    ]
    rows = spark.createDataFrame([(k, "s", "r", None, p) for k, p in enumerate(payloads)], "sequence_number long, shard_id string, partition_key string, arrival_time timestamp_ntz, data string")
    found = {r["event_id"]: r for r in archive.restored_lines(rows).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1]["original_order_id"], found[1]["event_time"], found[1]["order_date"], found[1]["item_name"]) == ("7", None, None, None)
    assert found[2]["original_order_id"] is None and str(found[2]["event_time"]) == "2025-03-01 10:00:00" and str(found[2]["order_date"]) == "2025-03-01"
    assert found[3]["restaurant_id"] is None and found[3]["original_order_id"] is None and found[3]["quantity"] is None


def test_jobs_read_the_restored_table(spark, sf0001, scratch_dir):
    restored = archive.restore_table(spark, sf0001, f"{scratch_dir}/tables")
    assert history.orders_by_restaurant(spark, f"{scratch_dir}/tables").agg(F.sum("order_count")).first()[0] == restored.count() > 0

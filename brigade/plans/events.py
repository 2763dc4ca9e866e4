"""Order events: encoding prepared lines, decoding the event stream, and
the views that read the decoded archive instead of the prepared table."""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from brigade.functions.events import compact_event_json, decode_payloads, order_event_json, with_event_columns
from brigade.operators import serving as S
from brigade.operators import views
from brigade.operators import windows as W
from brigade.plans import sql_fragments as _sql
from brigade.plans.speed import WINDOW_LINE_COLUMNS
from brigade.schemas import EVENT_FIELDS
from brigade.sources.sinks import write_json_lines, write_text_lines
from brigade.sources.tables import read_table, spread

DEFAULT_SAMPLE = 50
DEFAULT_PREVIEW = 20


def keyed_events(items: DataFrame) -> DataFrame:
    """(event_id, key, value): the JSON event of every line, keyed by restaurant.

    Event fields the input lacks take their defaults (0, 0.0 or '')."""
    full = with_event_columns(items)
    return full.select("event_id", F.col("restaurant_id").alias("key"), order_event_json().alias("value"))


def compact_events(items: DataFrame) -> DataFrame:
    """(event_id, value): the compact event of every line; fields the input
    lacks are JSON null."""
    return with_event_columns(items, compact=True).select("event_id", compact_event_json().alias("value"))


def decode_records(records: DataFrame) -> DataFrame:
    """Decode stream records; undecodable payloads are kept in raw_data."""
    return decode_payloads(records, "data", keep=["sequence_number", "shard_id", "partition_key", "arrival_time"])


def undecodable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("raw_data").isNotNull()).select(
        "sequence_number", "shard_id", "partition_key", "arrival_time", "raw_data"
    )


def _items(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_items")


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "order_events"))


def sample_first_events(spark: SparkSession, tables: str, n: int = DEFAULT_SAMPLE) -> DataFrame:
    """The first ``n`` lines by event_id as keyed events (a distributed top-k)."""
    first = _items(spark, tables).orderBy("event_id").limit(int(n))
    return keyed_events(first)


def compact_event_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Every line as the nine-field compact JSON event."""
    return compact_events(_items(spark, tables))


def publish_order_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every line as a JSON order event keyed by restaurant."""
    return keyed_events(_items(spark, tables))


def publish_events(
    events: DataFrame, path: str | None = None, fmt: str | None = None, options: dict | None = None, mode: str = "errorifexists"
) -> dict:
    """Publish keyed events and count published and failed records.

    With ``path`` the events are written as JSON lines, one folder per key.
    With ``fmt`` (a message-bus sink such as Kafka) the (key, value) pairs
    are written to it with the restaurant as the message key.  Records that
    cannot be encoded (a null key or value) are counted as failed and not
    sent.  The counts are taken while the events are written.
    """
    if not (path or fmt):
        raise ValueError("name a path or a format to publish to")
    counts = Observation()
    ok = F.col("key").isNotNull() & F.col("value").isNotNull()
    checked = events.observe(counts, F.count_if(ok).alias("published"), F.count_if(~ok).alias("failed"))
    good = checked.where(ok)
    if path:
        # Bring each key's events together, and split those of busy keys, so
        # that tasks don't each write a small file for every key.
        write_text_lines(good.hint("rebalance", F.col("key")), "value", path, partition_by=["key"], mode=mode)
    if fmt:
        good.select("key", "value").write.format(fmt).options(**(options or {})).save()
    return counts.get


def decode_order_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every stream record decoded; undecodable payloads kept in raw_data."""
    return decode_records(_records(spark, tables))


def quarantine_bad_events(spark: SparkSession, tables: str) -> DataFrame:
    """Stream records whose payload does not decode, with shard and arrival."""
    return undecodable(decode_records(_records(spark, tables)))


def preview_event_stream(spark: SparkSession, tables: str, max_records: int = DEFAULT_PREVIEW) -> DataFrame:
    """The oldest ``max_records`` records over all shards, decoded."""
    oldest = read_table(spark, tables, "order_events").orderBy("sequence_number").limit(int(max_records))
    return decode_records(oldest)


def write_preview(spark: SparkSession, tables: str, path: str, max_records: int = DEFAULT_PREVIEW, mode: str = "errorifexists") -> int:
    """Write the decoded preview as JSON lines; returns records written."""
    preview = preview_event_stream(spark, tables, max_records)
    write_json_lines(preview.coalesce(1), path, mode=mode)
    return spark.read.json(path).count()


def archive_lines(decoded: DataFrame) -> DataFrame:
    """One line per event_id from decoded records: the record with the
    lowest sequence_number wins, so resent copies count once.

    The first-row filter over a window keyed by event_id is planned with a
    partial per-partition limit before the shuffle; groups are one line and
    its resent copies.
    """
    first = Window.partitionBy("event_id").orderBy("sequence_number")
    return (
        decoded.where(F.col("event_id").isNotNull())
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .select("event_id", *[c for c in EVENT_FIELDS if c != "event_id"], "sequence_number")
    )


LATE_AFTER_MINUTES = 60


def late_event_arrivals(spark: SparkSession, tables: str, late_after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Decoded records that reached the stream more than ``late_after_minutes``
    after their order time, per shard and restaurant: how many, and the
    longest delay in seconds.  This sizes the lateness a stream must allow."""
    decoded = decode_records(_records(spark, tables))
    event_time = F.col("event_time").try_cast("timestamp_ntz")
    delay = F.timestamp_diff("SECOND", event_time, F.col("arrival_time"))
    late = decoded.where(event_time.isNotNull() & (delay > F.lit(int(late_after_minutes) * 60)))
    return late.groupBy("shard_id", "restaurant_id").agg(
        F.count(F.lit(1)).alias("late_records"),
        F.max(delay).alias("max_delay_seconds"),
    )


def resent_event_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Per shard: decoded records, and how many repeat an event_id already
    sent with a lower sequence number (resent copies).

    Only aggregations with map-side combining are used, so an event resent
    very many times is never gathered in one task: a shard's copies are its
    records minus the events whose first record it holds.
    """
    decoded = decode_records(_records(spark, tables)).where(F.col("event_id").isNotNull())
    records = decoded.groupBy("shard_id").agg(F.count(F.lit(1)).alias("decoded_records"))
    first_shard = decoded.groupBy("event_id").agg(
        F.min(F.struct("sequence_number", "shard_id"))["shard_id"].alias("shard_id")
    )
    firsts = first_shard.groupBy("shard_id").agg(F.count(F.lit(1)).alias("_firsts"))
    return records.join(firsts, on="shard_id", how="left").select(
        "shard_id",
        "decoded_records",
        (F.col("decoded_records") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("resent_records"),
    )


def archive_kitchen_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Kitchen workload from decoded events, each event_id counted once."""
    lines = archive_lines(decode_records(_records(spark, tables)))
    return views.kitchen_workload(lines)


def serving_view_from_archive(spark: SparkSession, tables: str, limit: int = W.DEFAULT_LIMIT, size: int = W.DEFAULT_SIZE) -> DataFrame:
    """Serving view whose lines come from the decoded event archive."""
    lines = archive_lines(decode_records(_records(spark, tables)))
    lines = lines.withColumns(
        {"quantity": F.coalesce("quantity", F.lit(0)), "order_item_value": F.coalesce("order_item_value", F.lit(0.0))}
    )
    history = views.kitchen_workload(lines)
    recent = W.assign_windows(W.recent_lines(lines.select(*WINDOW_LINE_COLUMNS), limit, position="position"), size)
    windows = W.summarize_windows(recent)
    return S.serving_view(history, windows)


# DuckDB statements of what the jobs above return.
DECODE_ORDER_EVENTS_SQL = _sql.decoded_events("order_events")
QUARANTINE_BAD_EVENTS_SQL = (
    f"SELECT sequence_number, shard_id, partition_key, arrival_time, raw_data FROM ({DECODE_ORDER_EVENTS_SQL}) "
    "WHERE raw_data IS NOT NULL"
)
PREVIEW_EVENT_STREAM_SQL = _sql.decoded_events("(SELECT * FROM order_events ORDER BY sequence_number LIMIT 20)")
ARCHIVE_KITCHEN_WORKLOAD_SQL = f"""
SELECT kitchen_station, count(*) AS order_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       {_sql.money('order_item_value')} AS total_value
FROM ({_sql.archive_lines()}) GROUP BY kitchen_station"""
_ARCHIVE_LINES = (
    "(SELECT event_id, kitchen_station, item_name, coalesce(quantity, 0) AS quantity, "
    f"coalesce(order_item_value, 0.0) AS order_item_value FROM ({_sql.archive_lines()}))"
)
SERVING_VIEW_FROM_ARCHIVE_SQL = (
    "SELECT kitchen_station, historical_order_count, historical_quantity, historical_order_value, recent_order_count, "
    f"recent_order_value, windows_as_top_station, recent_workload_percentage, workload_status FROM ({_sql.serving_view(_ARCHIVE_LINES)})"
)
LATE_EVENT_ARRIVALS_SQL = f"""
SELECT shard_id, restaurant_id, count(*) AS late_records,
       max(date_diff('second', TRY_CAST(event_time AS TIMESTAMP), arrival_time)) AS max_delay_seconds
FROM ({DECODE_ORDER_EVENTS_SQL})
WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
  AND date_diff('second', TRY_CAST(event_time AS TIMESTAMP), arrival_time) > 3600
GROUP BY shard_id, restaurant_id"""
RESENT_EVENT_COPIES_SQL = f"""
SELECT shard_id, count(*) AS decoded_records, count(*) FILTER (WHERE rk > 1) AS resent_records
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY sequence_number) AS rk
      FROM ({DECODE_ORDER_EVENTS_SQL}) WHERE event_id IS NOT NULL)
GROUP BY shard_id"""

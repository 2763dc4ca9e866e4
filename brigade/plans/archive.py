"""The prepared order table rebuilt from what the event stream received, and
what the stream lost, added or changed on the way."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.functions.events import MISSING_TEXT
from brigade.plans.events import archive_lines, decode_records
from brigade.plans.prepare import PREPARED_COLUMNS
from brigade.session import work_folder
from brigade.sources.tables import read_table, spread, table_path

TEXT_COLUMNS = ("restaurant_id", "order_id", "original_order_id", "day_name", "item_name", "kitchen_station")


def _text(column: str) -> Column:
    """A published text; the one that stands for a missing text is null again."""
    return F.when(F.col(column) != MISSING_TEXT, F.col(column))


def _moment(column: str, pattern: str, kind: str) -> Column:
    """A time or date in exactly the published form; null for anything else."""
    return F.when(F.col(column).rlike(pattern), F.col(column)).try_cast(kind)


def restored_lines(records: DataFrame) -> DataFrame:
    """Prepared lines from stream records, one for each event_id.

    Of resent copies the first one sent counts.  Undecodable records and those
    without an event_id are left out; fields that were not sent are null.
    """
    lines = archive_lines(decode_records(records)).withColumns({c: _text(c) for c in TEXT_COLUMNS if c != "original_order_id"})
    prefix = F.concat("restaurant_id", F.lit("_"))
    lines = lines.withColumns(
        {
            "original_order_id": F.when(F.startswith("order_id", prefix), F.substr("order_id", F.length(prefix) + 1)),
            "event_time": _moment("event_time", r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z", "timestamp_ntz"),
            "order_date": _moment("order_date", r"\A\d{4}-\d\d-\d\d\z", "date"),
        }
    )
    return lines.select("event_id", *PREPARED_COLUMNS)


def restore_table(spark: SparkSession, tables: str, output: str, mode: str = "errorifexists") -> DataFrame:
    """Rebuild ``order_items`` from the event stream and write it to the tables
    folder ``output``, where every job that reads prepared lines finds it."""
    restored_lines(spread(read_table(spark, tables, "order_events"))).write.mode(mode).parquet(table_path(output, "order_items"))
    return read_table(spark, output, "order_items")


def restore_orders_from_archive(spark: SparkSession, tables: str) -> DataFrame:
    """The prepared table rebuilt from the event stream, stored as a tables folder of its own."""
    return restore_table(spark, tables, posixpath.join(work_folder(spark, "restored_orders"), "tables"))


def differences(items: DataFrame, restored: DataFrame) -> DataFrame:
    """``event_id, status, changed_columns`` of every line on which the two tables disagree.

    ``status`` is missing (only in ``items``), unexpected (only restored) or
    changed.  What events can't carry is not compared: fractions of a second,
    the order number apart from the order's key, and a text that reads like a
    missing one.
    """
    compared = [c for c in PREPARED_COLUMNS if c != "original_order_id"]
    sent = items.withColumns({c: _text(c) for c in TEXT_COLUMNS} | {"event_time": F.date_trunc("second", "event_time").cast("timestamp_ntz")})
    own = sent.select("event_id", F.struct(*compared).alias("own"))
    both = own.join(restored.select("event_id", F.struct(*compared).alias("back")), "event_id", "full_outer")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"own.{c}").eqNullSafe(F.col(f"back.{c}")), F.lit(c)) for c in compared)))
    status = F.when(F.col("back").isNull(), "missing").when(F.col("own").isNull(), "unexpected").otherwise("changed")
    return both.select("event_id", status.alias("status"), F.when(status == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns")).where(
        "status <> 'changed' or size(changed_columns) > 0"
    )


def audit_event_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Every prepared line that was lost, added or changed on its way through the event stream."""
    return differences(read_table(spark, tables, "order_items"), restored_lines(spread(read_table(spark, tables, "order_events"))))

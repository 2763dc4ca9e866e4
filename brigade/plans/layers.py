"""Whole runs of each layer: the outputs are written, the run is reported in the
log, and the layer's main result is returned.

Outputs go to a new folder below the session's shared work folder.  To choose
the place, call the ``run_*`` and ``write_*`` functions of the other modules.
"""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession

from brigade.plans import events, history, prepare, runs, serving, speed
from brigade.session import work_folder

log = logging.getLogger(__name__)


def prepared_table(spark: SparkSession, tables: str) -> DataFrame:
    """The prepared order lines, written by month; dropped lines are logged for each restaurant."""
    output = posixpath.join(work_folder(spark, "prepared_table"), "order_items")
    prepare.run_prepare(spark, tables, output, mode="overwrite")
    return prepare.read_prepared(spark, output)


def restaurant_export(spark: SparkSession, tables: str, restaurant_id: str = "restaurant_1") -> DataFrame:
    """One restaurant's prepared lines; how many were dropped is logged."""
    log.info("restaurant %s: %d lines dropped for an unusable order time", restaurant_id, prepare.restaurant_dropped_dates(spark, tables, restaurant_id))
    return prepare.prepare_restaurant_export(spark, tables, restaurant_id)


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality report on raw lines, stored; dropped lines are logged for each restaurant."""
    output = posixpath.join(work_folder(spark, "line_quality"), "report")
    prepare.order_line_quality(spark, tables).write.parquet(output)
    report = spark.read.parquet(output)
    prepare.log_dropped_dates(report)
    return report


def batch_layer(spark: SparkSession, tables: str) -> DataFrame:
    """Five historical views are written; returns the kitchen workload."""
    report = history.run_batch_layer(spark, tables, work_folder(spark, "batch_layer"))
    log.info("batch layer: %d lines", report["total_lines"])
    return history.batch_history_views(spark, tables)


def speed_layer(spark: SparkSession, tables: str) -> DataFrame:
    """Summaries of the recent count windows, written and returned."""
    report = speed.run_speed_layer(spark, tables, posixpath.join(work_folder(spark, "speed_layer"), "window_summaries"))
    log.info("speed layer: %(total_windows)d windows, %(total_records)d lines worth %(total_value).2f, %(alert_windows)d alerts", report)
    return speed.speed_window_summaries(spark, tables)


def serving_layer(spark: SparkSession, tables: str) -> DataFrame:
    """The serving view, written in display order and returned."""
    statuses = serving.run_serving_layer(spark, tables, posixpath.join(work_folder(spark, "serving_layer"), "serving_view"))
    for row in statuses.collect():  # three statuses at most
        log.info("serving layer: %s", row.asDict())
    return serving.serving_station_view(spark, tables)


def published_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every prepared line as an event, published to files by restaurant and to a folder that streams can read."""
    folder = work_folder(spark, "published_events")
    encoded = events.publish_order_events(spark, tables)
    counts = events.publish_events(encoded, posixpath.join(folder, "json"), "parquet", {"path": posixpath.join(folder, "stream")})
    log.info("events: %(published)d published, %(failed)d failed", counts)
    return encoded


def stream_preview(spark: SparkSession, tables: str) -> DataFrame:
    """The oldest records of the event stream, decoded, written as JSON lines and returned."""
    written = events.write_preview(spark, tables, posixpath.join(work_folder(spark, "stream_preview"), "records"))
    log.info("preview: %d records", written)
    return events.preview_event_stream(spark, tables)


def run_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """All metrics of the timed runs, written and returned."""
    runs.write_run_metrics(spark, tables, posixpath.join(work_folder(spark, "run_metrics"), "runs"))
    return runs.run_metrics_report(spark, tables)

"""Stage layout: every stage's outputs under one storage root.

Outputs go to fixed stage folders (``processed``, ``batch-results``,
``speed-results``, ``serving-results``, ``performance`` and the event
archive under ``raw``) on any Hadoop-compatible URI.  An output whose input
table is missing is skipped and reported as absent.
"""

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.operators import serving as S
from brigade.plans import events, history, prepare, runs
from brigade.plans.serving import station_view
from brigade.plans.speed import window_summaries
from brigade.session import work_folder
from brigade.sources.sinks import write_json_lines, write_view
from brigade.sources.tables import read_table

MANIFEST = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def _available(spark: SparkSession, tables: str, name: str) -> bool:
    try:
        read_table(spark, tables, name).schema
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def write_stage_outputs(spark: SparkSession, tables: str, root: str) -> DataFrame:
    """Write all stage outputs under ``root``; return a manifest of
    (stage, output, path, status) with status 'written' or 'absent'."""
    have = {n: _available(spark, tables, n) for n in ("order_lines", "menu_prices", "order_items", "order_events", "run_log")}
    manifest = []

    def emit(stage, name, needs, write):
        path = posixpath.join(root, stage, name)
        if all(have[n] for n in needs):
            write(path)
            manifest.append((stage, name, path, "written"))
        else:
            manifest.append((stage, name, path, "absent"))

    emit(
        "processed", "order_items", ("order_lines", "menu_prices"),
        lambda p: prepare.run_prepare(spark, tables, p),
    )
    items = read_table(spark, tables, "order_items") if have["order_items"] else None
    if items is not None:
        views = history.batch_views(items)
    for name in ("orders_by_restaurant", "orders_by_hour", "popular_items", "revenue_by_restaurant", "kitchen_workload"):
        emit("batch-results", name, ("order_items",), lambda p, n=name: write_view(views[n], p, small=True))
    emit(
        "speed-results", "window_summaries", ("order_items",),
        lambda p: write_view(window_summaries(items).orderBy("window_number"), p, small=True),
    )
    emit(
        "serving-results", "serving_view", ("order_items",),
        lambda p: write_view(S.order_serving_view(station_view(items)), p, small=True),
    )
    emit(
        "performance", "run_metrics", ("run_log",),
        lambda p: write_view(runs.run_metrics_report(spark, tables), p),
    )
    emit(
        "raw", "order_events", ("order_events",),
        lambda p: write_json_lines(
            events.decode_order_events(spark, tables).withColumn("ingest_date", F.to_date("arrival_time")),
            p,
            partition_by=["ingest_date"],
            options={"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
        ),
    )
    return spark.createDataFrame(manifest, MANIFEST)


def stage_output_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Write every stage's outputs under a fresh root in the shared folder
    and return the manifest."""
    return write_stage_outputs(spark, tables, work_folder(spark, "stage_outputs"))

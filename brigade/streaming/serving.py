"""Live serving view over a stream of prepared lines.

After every micro-batch a new version of the view is computed from two
small state tables: running per-station totals of every line so far,
and the ``limit`` lines with the highest event_id so far.  Neither depends
on arrival order, so the final view equals the batch serving view over the
same lines.

Each version has a folder of its own, and readers turn to it once it is
complete, so they find a whole view at any moment, also while one is written
and after a failure.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.functions.money import merged_money, money_sum, round_money
from brigade.operators import serving as S
from brigade.operators import windows as W
from brigade.plans.speed import WINDOW_LINE_COLUMNS, window_summaries
from brigade.session import work_folder
from brigade.sources.tables import stream_table
from brigade.streaming.runner import EpochState, run

TOTALS = T.StructType(
    [
        T.StructField("kitchen_station", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("value", T.StructType([T.StructField("exact", T.DecimalType(38, 6)), T.StructField("far", T.DoubleType())])),
    ]
)
RECENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("kitchen_station", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("order_item_value", T.DoubleType()),
    ]
)


def _station_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("kitchen_station").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        money_sum("order_item_value").alias("value"),
    )


class LiveServingView:
    """foreachBatch processor that refreshes the stored serving view."""

    def __init__(self, spark: SparkSession, folder: str, limit: int = W.DEFAULT_LIMIT, size: int = W.DEFAULT_SIZE):
        W.check_size(size)
        self.spark = spark
        self.folder = folder
        self.limit = int(limit)
        self.size = int(size)
        self.state = EpochState(spark, posixpath.join(folder, "state"))

    def initialise(self) -> None:
        if self.state.exists():
            return
        self.state.write("totals", self.spark.createDataFrame([], TOTALS), -1)
        self.state.write("recent", self.spark.createDataFrame([], RECENT), -1)
        self._publish(-1)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        if self.state.latest_meta()["epoch"] == epoch:
            return  # published before the stream failed: readers use these files
        prev = self.state.latest_meta(before_epoch=epoch)["epoch"]
        lines = batch.select(*WINDOW_LINE_COLUMNS)
        totals = (
            self.state.read("totals", prev, TOTALS)
            .unionByName(_station_totals(lines))
            .groupBy("kitchen_station")
            .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"), merged_money("value").alias("value"))
        )
        recent = (
            self.state.read("recent", prev, RECENT)
            .unionByName(lines)
            .orderBy(F.col("event_id").desc())
            .limit(self.limit)
        )
        self.state.write("totals", totals, epoch)
        self.state.write("recent", recent, epoch)
        self._publish(epoch)

    def _publish(self, epoch: int) -> None:
        self.state.write("view", self.view(epoch), epoch)
        self.state.write_meta(self.spark.createDataFrame([(epoch, True)], "epoch int, committed boolean"))

    def view(self, epoch: int) -> DataFrame:
        totals = self.state.read("totals", epoch, TOTALS)
        history = totals.select(
            "kitchen_station",
            F.col("lines").alias("order_count"),
            F.col("units").alias("total_quantity"),
            round_money("value").alias("total_value"),
        )
        recent = self.state.read("recent", epoch, RECENT)
        return S.serving_view(history, window_summaries(recent, self.limit, self.size))

    def stored_view(self) -> DataFrame:
        """The newest complete version; any session may read it while the stream runs."""
        return self.spark.read.parquet(self.state.path("view", self.state.latest_meta()["epoch"]))


def start_live_serving_view(spark: SparkSession, lines: DataFrame, folder: str, limit=W.DEFAULT_LIMIT, size=W.DEFAULT_SIZE, available_now=True):
    processor = LiveServingView(spark, folder, limit, size)
    processor.initialise()
    writer = lines.writeStream.foreachBatch(processor).option("checkpointLocation", posixpath.join(folder, "checkpoint"))
    return processor, run(writer, available_now)


def live_serving_view(spark: SparkSession, tables: str, limit: int = W.DEFAULT_LIMIT, size: int = W.DEFAULT_SIZE) -> DataFrame:
    """The stored serving view after the prepared-line stream is drained."""
    folder = work_folder(spark, "live_serving_view")
    processor, _ = start_live_serving_view(spark, stream_table(spark, tables, "order_items"), folder, limit, size)
    return processor.stored_view()

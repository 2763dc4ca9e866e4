"""Count windows over a stream of prepared lines.

Every micro-batch stores its lines and summarises the windows from the first
one that its lines fall into.  Lines in event_id order extend the last, short
window and open new ones.  A late line moves every later line one place on, so
all windows from its own onward are summarised again and replace the earlier
rows.  After each batch the windows are those of all lines so far, whatever
the order of arrival; event_id is unique.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.operators import windows as W
from brigade.plans.speed import WINDOW_LINE_COLUMNS, history_windows
from brigade.session import work_folder
from brigade.sources.tables import stream_table
from brigade.streaming.runner import run

SUMMARY_COLUMNS = (
    "window_number", "order_count", "total_quantity", "total_value", "top_kitchen_station",
    "top_station_count", "top_food_item", "top_item_count", "overload_alert",
)
ALERT_COLUMNS = ("window_number", "first_event_id", "last_event_id", "top_kitchen_station", "top_station_count")


class CountWindowStream:
    """foreachBatch processor that keeps count windows up to date.

    Each batch writes three folders named after its epoch, and a replayed batch
    its own again: ``lines``, ``windows`` (those it summarised) and ``full`` (one
    row: the number of full windows and the last event_id in them).
    """

    def __init__(self, spark: SparkSession, folder: str, size: int = W.DEFAULT_SIZE, threshold: int = W.DEFAULT_THRESHOLD):
        W.check_size(size)
        self.spark = spark
        self.folder = folder
        self.size = int(size)
        self.threshold = int(threshold)

    def _path(self, name: str, epoch: int) -> str:
        return posixpath.join(self.folder, name, f"epoch={epoch}")

    def initialise(self, lines: DataFrame) -> None:
        """Write the empty state before the first batch; a restarted stream keeps its state."""
        empty = self.spark.createDataFrame([], lines.select(*WINDOW_LINE_COLUMNS).schema)
        empty.write.mode("ignore").parquet(self._path("lines", -1))
        history_windows(empty, self.size, with_bounds=True, rows=0).write.mode("ignore").parquet(self._path("windows", -1))
        self._full(0, None).write.mode("ignore").parquet(self._path("full", -1))

    def _full(self, windows: int, last_event_id: int | None) -> DataFrame:
        return self.spark.createDataFrame([(windows, last_event_id)], "windows long, last_event_id long")

    def _last_full(self, windows: DataFrame):
        """Number and last event_id of the last full window (nulls if there is none)."""
        return windows.where(F.col("order_count") == self.size).agg(F.max("window_number"), F.max("last_event_id")).first()

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        batch.select(*WINDOW_LINE_COLUMNS).write.mode("overwrite").parquet(self._path("lines", epoch))
        first_id = self.spark.read.parquet(self._path("lines", epoch)).agg(F.min("event_id")).first()[0]
        done, last_id = self.spark.read.parquet(self._path("full", epoch - 1)).first()
        if first_id is not None:
            if last_id is not None and first_id < last_id:
                done, last_id = self._last_full(self.windows(epoch).where(F.col("last_event_id") < first_id))
                done = done or 0
            lines = self.spark.read.parquet(posixpath.join(self.folder, "lines")).where(F.col("epoch") <= epoch)
            if last_id is not None:
                lines = lines.where(F.col("event_id") > last_id)
            fresh = history_windows(lines, self.size, self.threshold, with_bounds=True)
            fresh = fresh.withColumn("window_number", F.col("window_number") + F.lit(done))
            fresh.write.mode("overwrite").parquet(self._path("windows", epoch))
            newest = self._last_full(self.spark.read.parquet(self._path("windows", epoch)))
            if newest[0] is not None:
                done, last_id = newest
        self._full(done, last_id).write.mode("overwrite").parquet(self._path("full", epoch))

    def windows(self, before_epoch: int | None = None) -> DataFrame:
        """Every window once, as last summarised; the last one may be short."""
        rows = self.spark.read.parquet(posixpath.join(self.folder, "windows"))
        if before_epoch is not None:
            rows = rows.where(F.col("epoch") < before_epoch)
        summary = F.struct(*[c for c in rows.columns if c not in ("window_number", "epoch")])
        return rows.groupBy("window_number").agg(F.max_by(summary, "epoch").alias("_w")).select("window_number", "_w.*")

    def emitted(self) -> DataFrame:
        """The full windows."""
        return self.windows().where(F.col("order_count") == self.size)

    def pending_window(self) -> DataFrame:
        """The last window while it is short."""
        return self.windows().where(F.col("order_count") < self.size)


def start_count_windows(
    spark: SparkSession,
    lines: DataFrame,
    folder: str,
    size: int = W.DEFAULT_SIZE,
    threshold: int = W.DEFAULT_THRESHOLD,
    available_now: bool = True,
):
    """Run the count-window stream over a streaming DataFrame of lines."""
    processor = CountWindowStream(spark, folder, size, threshold)
    processor.initialise(lines)
    writer = lines.writeStream.foreachBatch(processor).option("checkpointLocation", posixpath.join(folder, "checkpoint"))
    return processor, run(writer, available_now)


def _drained_windows(spark: SparkSession, tables: str, size: int, threshold: int) -> DataFrame:
    folder = work_folder(spark, "count_windows")
    processor, _ = start_count_windows(spark, stream_table(spark, tables, "order_items"), folder, size, threshold)
    return processor.windows()


def stream_window_summaries(spark: SparkSession, tables: str, size: int = W.DEFAULT_SIZE, threshold: int = W.DEFAULT_THRESHOLD) -> DataFrame:
    """Window summaries of the prepared-line stream once it has been drained,
    the last, short window included."""
    return _drained_windows(spark, tables, size, threshold).select(*SUMMARY_COLUMNS)


def stream_overload_alerts(spark: SparkSession, tables: str, size: int = W.DEFAULT_SIZE, threshold: int = W.DEFAULT_THRESHOLD) -> DataFrame:
    """Alerting windows of the drained prepared-line stream."""
    windows = _drained_windows(spark, tables, size, threshold)
    return windows.where(F.col("top_station_count") >= F.lit(int(threshold))).select(*ALERT_COLUMNS)

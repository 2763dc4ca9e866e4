"""Analytics over logs of timed encoding runs.

Each run has a record count n, a wall-clock time t and a target rate r.
Metrics are rounded half to even on the double result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.money import round_half_even

RUN_KEYS = ("sweep_id", "limit_records", "rate_records_per_second", "worker_count")
SERIES_COLUMNS = ("sweep_id", "series", "x", "y")


def _latency_ms():
    n = F.col("records_processed")
    t = F.col("cpu_time_seconds")
    return F.when(n == 0, F.lit(0.0)).otherwise(F.try_divide(F.lit(1000.0) * t, n.cast("double")))


def per_run_metrics(runs: DataFrame) -> DataFrame:
    """Throughput n/t (2 places), latency 1000t/n, stream time n/r and total
    latency 1000/r + latency (4 places); zero t or n gives 0.0."""
    n = F.col("records_processed").cast("double")
    t = F.col("cpu_time_seconds")
    r = F.col("rate_records_per_second").cast("double")
    latency = _latency_ms()
    return runs.withColumns(
        {
            "cpu_throughput_records_per_second": F.when(t == 0, F.lit(0.0)).otherwise(round_half_even(F.try_divide(n, t), 2)),
            "avg_processing_latency_ms": round_half_even(latency, 4),
            "estimated_stream_time_seconds": round_half_even(F.try_divide(n, r), 4),
            "estimated_total_latency_ms": round_half_even(F.try_divide(F.lit(1000.0), r) + latency, 4),
        }
    )


def run_speedups(runs: DataFrame) -> DataFrame:
    """Speedup against the one-worker run of the same sweep, limit and rate.

    The one-worker time is found with a window partitioned by those three
    keys, so each group holds only the runs of one grid cell.
    """
    cell = Window.partitionBy("sweep_id", "limit_records", "rate_records_per_second")
    t = F.col("cpu_time_seconds")
    baseline = F.max(F.when(F.col("worker_count") == 1, t)).over(cell)
    speedup = (
        F.when(F.col("worker_count") == 1, F.lit(1.0))
        .when(baseline.isNull(), F.lit(None).cast("double"))
        .when(t == 0, F.lit(0.0))
        .otherwise(round_half_even(F.try_divide(baseline, t), 4))
    )
    return runs.withColumn("speedup_vs_one_worker", speedup)


def run_metrics_report(runs: DataFrame) -> DataFrame:
    return run_speedups(per_run_metrics(runs))


def mean_speedup_by_workers(speedups: DataFrame) -> DataFrame:
    s = F.col("speedup_vs_one_worker")
    return speedups.groupBy("worker_count").agg(F.avg(s).alias("mean_speedup"), F.count(s).alias("runs"))


def metric_series(runs: DataFrame, where, series: str, x: str, y: str) -> DataFrame:
    """Rows of one series plot: fix one dimension, split by a second."""
    return runs.where(where).select(
        "sweep_id",
        F.col(series).alias("series"),
        F.col(x).alias("x"),
        F.col(y).cast("double").alias("y"),
    )


def latency_vs_rate_series(runs: DataFrame) -> DataFrame:
    return metric_series(
        per_run_metrics(runs), F.col("worker_count") == 1, "limit_records", "rate_records_per_second", "estimated_total_latency_ms"
    )


def throughput_vs_rate_series(runs: DataFrame) -> DataFrame:
    return metric_series(
        per_run_metrics(runs), F.col("worker_count") == 1, "limit_records", "rate_records_per_second", "cpu_throughput_records_per_second"
    )


def time_vs_records_series(runs: DataFrame, rate: int = 50) -> DataFrame:
    return metric_series(runs, F.col("rate_records_per_second") == rate, "worker_count", "limit_records", "cpu_time_seconds")

"""Run-log analytics: metrics, speedups and plot series of timed runs."""

from pyspark.sql import DataFrame, SparkSession

from brigade.operators import runlog as R
from brigade.sources.sinks import write_view
from brigade.sources.tables import read_table


def _runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "run_log")


def per_run_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Throughput, latency, estimated stream time and total latency per run."""
    return R.per_run_metrics(_runs(spark, tables)).select(
        *R.RUN_KEYS,
        "cpu_throughput_records_per_second",
        "avg_processing_latency_ms",
        "estimated_stream_time_seconds",
        "estimated_total_latency_ms",
    )


def run_speedups(spark: SparkSession, tables: str) -> DataFrame:
    """Speedup of each run against the one-worker run of its sweep, limit and rate."""
    return R.run_speedups(_runs(spark, tables)).select(*R.RUN_KEYS, "speedup_vs_one_worker")


def run_metrics_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every run with all metrics and its speedup."""
    return R.run_metrics_report(_runs(spark, tables))


def write_run_metrics(spark: SparkSession, tables: str, output: str, mode: str = "errorifexists") -> None:
    write_view(run_metrics_report(spark, tables), output, mode=mode)


def mean_speedup_by_workers(spark: SparkSession, tables: str) -> DataFrame:
    """Mean speedup per worker count."""
    return R.mean_speedup_by_workers(R.run_speedups(_runs(spark, tables)))


def latency_vs_rate_series(spark: SparkSession, tables: str) -> DataFrame:
    """One-worker estimated total latency against rate, one series per limit."""
    return R.latency_vs_rate_series(_runs(spark, tables))


def throughput_vs_rate_series(spark: SparkSession, tables: str) -> DataFrame:
    """One-worker throughput against rate, one series per limit."""
    return R.throughput_vs_rate_series(_runs(spark, tables))


def time_vs_records_series(spark: SparkSession, tables: str) -> DataFrame:
    """Time against record limit at rate 50, one series per worker count."""
    return R.time_vs_records_series(_runs(spark, tables))


# DuckDB statements of what the jobs above return.
_METRICS = """
SELECT *,
  CASE WHEN cpu_time_seconds = 0 THEN 0.0 ELSE round_even(records_processed / cpu_time_seconds, 2) END
    AS cpu_throughput_records_per_second,
  round_even(CASE WHEN records_processed = 0 THEN 0.0 ELSE 1000.0 * cpu_time_seconds / records_processed END, 4)
    AS avg_processing_latency_ms,
  round_even(records_processed / rate_records_per_second, 4) AS estimated_stream_time_seconds,
  round_even(1000.0 / rate_records_per_second
    + CASE WHEN records_processed = 0 THEN 0.0 ELSE 1000.0 * cpu_time_seconds / records_processed END, 4)
    AS estimated_total_latency_ms
FROM run_log"""
_SPEEDUPS = """
SELECT r.*,
  CASE WHEN r.worker_count = 1 THEN 1.0
       WHEN b.cpu_time_seconds IS NULL THEN NULL
       WHEN r.cpu_time_seconds = 0 THEN 0.0
       ELSE round_even(b.cpu_time_seconds / r.cpu_time_seconds, 4) END AS speedup_vs_one_worker
FROM run_log r LEFT JOIN (SELECT DISTINCT sweep_id, limit_records, rate_records_per_second, cpu_time_seconds
                          FROM run_log WHERE worker_count = 1) b
  USING (sweep_id, limit_records, rate_records_per_second)"""
PER_RUN_METRICS_SQL = f"""
SELECT sweep_id, limit_records, rate_records_per_second, worker_count, cpu_throughput_records_per_second,
       avg_processing_latency_ms, estimated_stream_time_seconds, estimated_total_latency_ms FROM ({_METRICS})"""
RUN_SPEEDUPS_SQL = f"""
SELECT sweep_id, limit_records, rate_records_per_second, worker_count, speedup_vs_one_worker FROM ({_SPEEDUPS})"""
RUN_METRICS_REPORT_SQL = f"""
SELECT m.*, s.speedup_vs_one_worker FROM ({_METRICS}) m
JOIN ({_SPEEDUPS}) s USING (sweep_id, limit_records, rate_records_per_second, worker_count)"""
MEAN_SPEEDUP_BY_WORKERS_SQL = f"""
SELECT worker_count, avg(speedup_vs_one_worker) AS mean_speedup, count(speedup_vs_one_worker) AS runs
FROM ({_SPEEDUPS}) GROUP BY worker_count"""
LATENCY_VS_RATE_SERIES_SQL = f"""
SELECT sweep_id, limit_records AS series, rate_records_per_second AS x, estimated_total_latency_ms AS y
FROM ({_METRICS}) WHERE worker_count = 1"""
THROUGHPUT_VS_RATE_SERIES_SQL = f"""
SELECT sweep_id, limit_records AS series, rate_records_per_second AS x, cpu_throughput_records_per_second AS y
FROM ({_METRICS}) WHERE worker_count = 1"""
TIME_VS_RECORDS_SERIES_SQL = """
SELECT sweep_id, worker_count AS series, limit_records AS x, cpu_time_seconds AS y
FROM run_log WHERE rate_records_per_second = 50"""

"""Every job against its DuckDB statement over the same tables."""

import pytest

from brigade.plans import events, history, kitchens, orders, prepare, price_names, runs, serving, speed
from tests.frames import assert_same_rows, duckdb_connection

CASES = [
    ("orders_by_restaurant", history.orders_by_restaurant, history.ORDERS_BY_RESTAURANT_SQL),
    ("orders_by_hour", history.orders_by_hour, history.ORDERS_BY_HOUR_SQL),
    ("item_units", history.item_units, history.ITEM_UNITS_SQL),
    ("popular_items_top10", history.popular_items_top10, history.POPULAR_ITEMS_TOP10_SQL),
    ("revenue_by_restaurant", history.revenue_by_restaurant, history.REVENUE_BY_RESTAURANT_SQL),
    ("kitchen_workload", history.kitchen_workload, history.KITCHEN_WORKLOAD_SQL),
    ("dataset_profile", history.dataset_profile, history.DATASET_PROFILE_SQL),
    ("value_frequencies", history.value_frequencies, history.VALUE_FREQUENCIES_SQL),
    ("batch_history_views", history.batch_history_views, history.KITCHEN_WORKLOAD_SQL),
    ("history_count_windows", speed.history_count_windows, speed.HISTORY_COUNT_WINDOWS_SQL),
    ("recent_order_lines", speed.recent_order_lines, speed.RECENT_ORDER_LINES_SQL),
    ("count_window_assignment", speed.count_window_assignment, speed.COUNT_WINDOW_ASSIGNMENT_SQL),
    ("window_totals", speed.window_totals, speed.WINDOW_TOTALS_SQL),
    ("window_top_station", speed.window_top_station, speed.WINDOW_TOP_STATION_SQL),
    ("window_top_item", speed.window_top_item, speed.WINDOW_TOP_ITEM_SQL),
    ("speed_window_summaries", speed.speed_window_summaries, speed.SPEED_WINDOW_SUMMARIES_SQL),
    ("speed_run_summary", speed.speed_run_summary, speed.SPEED_RUN_SUMMARY_SQL),
    ("recent_station_workload", speed.recent_station_workload, speed.RECENT_STATION_WORKLOAD_SQL),
    ("overload_alert_windows", speed.overload_alert_windows, speed.OVERLOAD_ALERT_WINDOWS_SQL),
    ("restaurant_count_windows", speed.restaurant_count_windows, speed.RESTAURANT_COUNT_WINDOWS_SQL),
    ("serving_station_view", serving.serving_station_view, serving.SERVING_STATION_VIEW_SQL),
    ("recent_workload_share", serving.recent_workload_share, serving.RECENT_WORKLOAD_SHARE_SQL),
    ("station_workload_status", serving.station_workload_status, serving.STATION_WORKLOAD_STATUS_SQL),
    ("station_status_counts", serving.station_status_counts, serving.STATION_STATUS_COUNTS_SQL),
    ("busy_station_alerts", serving.busy_station_alerts, serving.BUSY_STATION_ALERTS_SQL),
    ("prepare_order_items", prepare.prepare_order_items, prepare.PREPARE_ORDER_ITEMS_SQL),
    ("prepare_restaurant_export", prepare.prepare_restaurant_export, prepare.PREPARE_RESTAURANT_EXPORT_SQL),
    ("normalize_export_headers", prepare.normalize_export_headers, prepare.NORMALIZE_EXPORT_HEADERS_SQL),
    ("order_time_parse", prepare.order_time_parse, prepare.ORDER_TIME_PARSE_SQL),
    ("raw_number_parse", prepare.raw_number_parse, prepare.RAW_NUMBER_PARSE_SQL),
    ("assign_kitchen_stations", prepare.assign_kitchen_stations, prepare.ASSIGN_KITCHEN_STATIONS_SQL),
    ("price_lookup", prepare.price_lookup, prepare.PRICE_LOOKUP_SQL),
    ("conflicting_list_prices", prepare.conflicting_list_prices, prepare.CONFLICTING_LIST_PRICES_SQL),
    ("unpriced_order_items", prepare.unpriced_order_items, prepare.UNPRICED_ORDER_ITEMS_SQL),
    ("order_line_quality", prepare.order_line_quality, prepare.ORDER_LINE_QUALITY_SQL),
    ("dense_event_ids", prepare.dense_event_ids, prepare.DENSE_EVENT_IDS_SQL),
    ("decode_order_events", events.decode_order_events, events.DECODE_ORDER_EVENTS_SQL),
    ("quarantine_bad_events", events.quarantine_bad_events, events.QUARANTINE_BAD_EVENTS_SQL),
    ("preview_event_stream", events.preview_event_stream, events.PREVIEW_EVENT_STREAM_SQL),
    ("archive_kitchen_workload", events.archive_kitchen_workload, events.ARCHIVE_KITCHEN_WORKLOAD_SQL),
    ("serving_view_from_archive", events.serving_view_from_archive, events.SERVING_VIEW_FROM_ARCHIVE_SQL),
    ("restaurant_station_workload", history.restaurant_station_workload, history.RESTAURANT_STATION_WORKLOAD_SQL),
    ("station_hour_profile", history.station_hour_profile, history.STATION_HOUR_PROFILE_SQL),
    ("item_price_drift", history.item_price_drift, history.ITEM_PRICE_DRIFT_SQL),
    ("late_event_arrivals", events.late_event_arrivals, events.LATE_EVENT_ARRIVALS_SQL),
    ("resent_event_copies", events.resent_event_copies, events.RESENT_EVENT_COPIES_SQL),
    ("order_size_distribution", orders.order_size_distribution, orders.ORDER_SIZE_DISTRIBUTION_SQL),
    ("alert_rate_by_hour", orders.alert_rate_by_hour, orders.ALERT_RATE_BY_HOUR_SQL),
    ("catering_orders", orders.catering_orders, orders.CATERING_ORDERS_SQL),
    ("items_ordered_together", orders.items_ordered_together, orders.ITEMS_ORDERED_TOGETHER_SQL),
    ("kitchen_rushes", orders.kitchen_rushes, orders.KITCHEN_RUSHES_SQL),
    ("order_ready_times", kitchens.order_ready_times, kitchens.ORDER_READY_TIMES_SQL),
    ("station_demand_forecast", kitchens.station_demand_forecast, kitchens.STATION_DEMAND_FORECAST_SQL),
    ("price_list_name_matches", price_names.price_list_name_matches, price_names.PRICE_LIST_NAME_MATCHES_SQL),
    ("per_run_metrics", runs.per_run_metrics, runs.PER_RUN_METRICS_SQL),
    ("run_speedups", runs.run_speedups, runs.RUN_SPEEDUPS_SQL),
    ("run_metrics_report", runs.run_metrics_report, runs.RUN_METRICS_REPORT_SQL),
    ("mean_speedup_by_workers", runs.mean_speedup_by_workers, runs.MEAN_SPEEDUP_BY_WORKERS_SQL),
    ("latency_vs_rate_series", runs.latency_vs_rate_series, runs.LATENCY_VS_RATE_SERIES_SQL),
    ("throughput_vs_rate_series", runs.throughput_vs_rate_series, runs.THROUGHPUT_VS_RATE_SERIES_SQL),
    ("time_vs_records_series", runs.time_vs_records_series, runs.TIME_VS_RECORDS_SERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    tables = f"{data_root}/{folder}"
    result = job(spark, tables)
    expected = duckdb_connection(tables).execute(sql).df()
    assert_same_rows(result, expected)

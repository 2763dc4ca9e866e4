"""Every job by name, each ``job(spark, tables_folder) -> DataFrame``."""

from brigade.plans import archive, events, history, kitchens, layout, orders, prepare, price_names, runs, serving, speed
from brigade.streaming import events as stream_events
from brigade.streaming import serving as stream_serving
from brigade.streaming import windows as stream_windows

JOBS = {
    # Batch layer
    "orders_by_restaurant": history.orders_by_restaurant,
    "orders_by_hour": history.orders_by_hour,
    "item_units": history.item_units,
    "popular_items_top10": history.popular_items_top10,
    "revenue_by_restaurant": history.revenue_by_restaurant,
    "kitchen_workload": history.kitchen_workload,
    "batch_history_views": history.batch_history_views,
    "dataset_profile": history.dataset_profile,
    "approx_dataset_profile": history.approx_dataset_profile,
    "value_frequencies": history.value_frequencies,
    "restaurant_station_workload": history.restaurant_station_workload,
    "station_hour_profile": history.station_hour_profile,
    "item_price_drift": history.item_price_drift,
    # Whole orders
    "order_size_distribution": orders.order_size_distribution,
    "alert_rate_by_hour": orders.alert_rate_by_hour,
    "catering_orders": orders.catering_orders,
    "items_ordered_together": orders.items_ordered_together,
    "kitchen_rushes": orders.kitchen_rushes,
    "order_ready_times": kitchens.order_ready_times,
    "station_demand_forecast": kitchens.station_demand_forecast,
    # Speed layer and count windows
    "recent_order_lines": speed.recent_order_lines,
    "count_window_assignment": speed.count_window_assignment,
    "window_totals": speed.window_totals,
    "window_top_station": speed.window_top_station,
    "window_top_item": speed.window_top_item,
    "speed_window_summaries": speed.speed_window_summaries,
    "speed_run_summary": speed.speed_run_summary,
    "recent_station_workload": speed.recent_station_workload,
    "history_count_windows": speed.history_count_windows,
    "overload_alert_windows": speed.overload_alert_windows,
    "restaurant_count_windows": speed.restaurant_count_windows,
    # Serving layer
    "serving_station_view": serving.serving_station_view,
    "recent_workload_share": serving.recent_workload_share,
    "station_workload_status": serving.station_workload_status,
    "station_status_counts": serving.station_status_counts,
    "busy_station_alerts": serving.busy_station_alerts,
    # Preparation
    "prepare_order_items": prepare.prepare_order_items,
    "prepare_restaurant_export": prepare.prepare_restaurant_export,
    "normalize_export_headers": prepare.normalize_export_headers,
    "order_time_parse": prepare.order_time_parse,
    "raw_number_parse": prepare.raw_number_parse,
    "assign_kitchen_stations": prepare.assign_kitchen_stations,
    "price_lookup": prepare.price_lookup,
    "conflicting_list_prices": prepare.conflicting_list_prices,
    "price_list_name_matches": price_names.price_list_name_matches,
    "unpriced_order_items": prepare.unpriced_order_items,
    "order_line_quality": prepare.order_line_quality,
    "dense_event_ids": prepare.dense_event_ids,
    # Events
    "sample_first_events": events.sample_first_events,
    "compact_event_encoding": events.compact_event_encoding,
    "publish_order_events": events.publish_order_events,
    "decode_order_events": events.decode_order_events,
    "quarantine_bad_events": events.quarantine_bad_events,
    "preview_event_stream": events.preview_event_stream,
    "archive_kitchen_workload": events.archive_kitchen_workload,
    "serving_view_from_archive": events.serving_view_from_archive,
    "late_event_arrivals": events.late_event_arrivals,
    "resent_event_copies": events.resent_event_copies,
    "restore_orders_from_archive": archive.restore_orders_from_archive,
    "audit_event_archive": archive.audit_event_archive,
    # Streams (run until the available input is processed)
    "archive_event_stream": stream_events.archive_event_stream,
    "stream_kitchen_workload": stream_events.stream_kitchen_workload,
    "stream_flow_counters": stream_events.stream_flow_counters,
    "stream_window_summaries": stream_windows.stream_window_summaries,
    "stream_overload_alerts": stream_windows.stream_overload_alerts,
    "live_serving_view": stream_serving.live_serving_view,
    # Run logs and storage layout
    "per_run_metrics": runs.per_run_metrics,
    "run_speedups": runs.run_speedups,
    "run_metrics_report": runs.run_metrics_report,
    "mean_speedup_by_workers": runs.mean_speedup_by_workers,
    "latency_vs_rate_series": runs.latency_vs_rate_series,
    "throughput_vs_rate_series": runs.throughput_vs_rate_series,
    "time_vs_records_series": runs.time_vs_records_series,
    "stage_output_layout": layout.stage_output_layout,
}

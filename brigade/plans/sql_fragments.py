"""Building blocks of the DuckDB SQL that states what each job returns.

The statements are written against the tables registered as views under
their own names; the test suite runs them in DuckDB and compares the
results with the Spark jobs.
"""

from brigade.functions.parsing import PLAIN_NUMBER
from brigade.functions.stations import DEFAULT_STATION, STATION_RULES

ORDER_TIME_PATTERN = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"


def lenient_long(c: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_matches(trim({c}), '{PLAIN_NUMBER}') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS BIGINT) END, 0)"
    )


def lenient_double(c: str) -> str:
    return f"coalesce(CASE WHEN regexp_matches(trim({c}), '{PLAIN_NUMBER}') THEN TRY_CAST(trim({c}) AS DOUBLE) END, 0.0)"


def plain_number(c: str) -> str:
    return f"coalesce(regexp_matches(trim({c}), '{PLAIN_NUMBER}'), false)"


def order_time(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{ORDER_TIME_PATTERN}') THEN coalesce("
        f"try_strptime({c}, '%d/%m/%Y %H:%M:%S'), try_strptime({c}, '%d/%m/%Y %H:%M'), "
        f"try_strptime({c}, '%d/%m/%Y')) END"
    )


def station(c: str) -> str:
    name = f"lower(coalesce({c}, 'none'))"
    branches = " ".join(
        "WHEN " + " OR ".join(f"contains({name}, '{k}')" for k in keywords) + f" THEN '{label}'"
        for label, keywords in STATION_RULES
    )
    return f"CASE {branches} ELSE '{DEFAULT_STATION}' END"


def money(c: str) -> str:
    return f"coalesce(CAST(round(sum(CAST({c} AS DECIMAL(28,6))), 2) AS DOUBLE), 0.0)"


def recent_windows(source: str, limit: int = 500, size: int = 50) -> str:
    """CTE body: the ``limit`` newest lines with window numbers."""
    return (
        f"SELECT *, (row_number() OVER (ORDER BY event_id) - 1) // {size} + 1 AS window_number "
        f"FROM (SELECT * FROM {source} ORDER BY event_id DESC LIMIT {limit})"
    )


def history_windows(source: str, size: int = 50, partition: str = "") -> str:
    over = f"PARTITION BY {partition} " if partition else ""
    return f"SELECT *, (row_number() OVER ({over}ORDER BY event_id) - 1) // {size} + 1 AS window_number FROM {source}"


def window_summary(windows: str, keys: str = "window_number", threshold: int = 40, with_item: bool = True, with_bounds: bool = False) -> str:
    """SELECT over a CTE named ``windows`` with per-window summaries."""
    item_ctes = (
        f", it AS (SELECT {keys}, item_name, count(*) AS n, min(event_id) AS f FROM {windows} "
        f"WHERE item_name IS NOT NULL GROUP BY ALL), "
        f"it1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, f) AS rk FROM it) WHERE rk = 1)"
        if with_item
        else ""
    )
    item_cols = (
        ", coalesce(it1.item_name, 'Unknown') AS top_food_item, CAST(coalesce(it1.n, 0) AS BIGINT) AS top_item_count"
        if with_item
        else ""
    )
    item_join = f" LEFT JOIN it1 USING ({keys})" if with_item else ""
    bounds = ", t.first_event_id, t.last_event_id" if with_bounds else ""
    key_cols = ", ".join(f"t.{k.strip()}" for k in keys.split(","))
    return (
        f"WITH t AS (SELECT {keys}, count(*) AS order_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, "
        f"{money('order_item_value')} AS total_value, min(event_id) AS first_event_id, max(event_id) AS last_event_id "
        f"FROM {windows} GROUP BY {keys}), "
        f"st AS (SELECT {keys}, kitchen_station, count(*) AS n, min(event_id) AS f FROM {windows} "
        f"WHERE kitchen_station IS NOT NULL GROUP BY ALL), "
        f"st1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, f) AS rk FROM st) WHERE rk = 1)"
        f"{item_ctes} "
        f"SELECT {key_cols}, t.order_count, t.total_quantity, t.total_value, "
        f"coalesce(st1.kitchen_station, 'Unknown') AS top_kitchen_station, CAST(coalesce(st1.n, 0) AS BIGINT) AS top_station_count"
        f"{item_cols}, CASE WHEN coalesce(st1.n, 0) >= {threshold} THEN 'YES' ELSE 'NO' END AS overload_alert{bounds} "
        f"FROM t LEFT JOIN st1 USING ({keys}){item_join}"
    )


def serving_view(items: str, limit: int = 500, size: int = 50) -> str:
    """Serving view over a relation of prepared lines."""
    return f"""
WITH w AS ({recent_windows(items, limit, size)}),
win AS ({window_summary('w')}),
hist AS (
  SELECT kitchen_station, count(*) AS historical_order_count,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS historical_quantity,
         {money('order_item_value')} AS historical_order_value
  FROM {items} GROUP BY kitchen_station),
rec AS (
  SELECT top_kitchen_station AS kitchen_station, CAST(sum(top_station_count) AS BIGINT) AS roc,
         {money('total_value')} AS rov, count(window_number) AS wins
  FROM win GROUP BY top_kitchen_station),
m AS (
  SELECT h.*, CAST(coalesce(r.roc, 0) AS BIGINT) AS recent_order_count,
         coalesce(r.rov, 0.0) AS recent_order_value, CAST(coalesce(r.wins, 0) AS BIGINT) AS windows_as_top_station
  FROM hist h LEFT JOIN rec r USING (kitchen_station)),
s AS (SELECT *, sum(recent_order_count) OVER () AS tot, max(recent_order_count) OVER () AS mx FROM m)
SELECT kitchen_station, historical_order_count, historical_quantity, historical_order_value,
       recent_order_count, recent_order_value, windows_as_top_station,
       CASE WHEN tot = 0 THEN 0.0 ELSE round_even(CAST(100 * recent_order_count AS DOUBLE) / tot, 2) END AS recent_workload_percentage,
       CASE WHEN recent_order_count = 0 OR mx = 0 THEN 'Normal'
            WHEN recent_order_count / mx >= 0.6 THEN 'Overloaded'
            WHEN recent_order_count / mx >= 0.3 THEN 'Busy' ELSE 'Normal' END AS workload_status,
       CASE WHEN mx = 0 THEN NULL ELSE recent_order_count / mx END AS workload_ratio
FROM s"""


INTEGER_JSON = "('NULL', 'UBIGINT', 'BIGINT')"
NUMBER_JSON = "('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')"
TEXT_JSON = "('NULL', 'VARCHAR')"
_INTEGER_FIELDS = ("event_id", "order_hour", "quantity", "total_products")
_NUMBER_FIELDS = ("product_price", "order_item_value")
_TEXT_FIELDS = ("restaurant_id", "order_id", "event_time", "order_date", "day_name", "item_name", "kitchen_station")
_TYPES = {"event_id": "BIGINT", "order_hour": "INTEGER", "quantity": "BIGINT", "total_products": "BIGINT", "product_price": "DOUBLE", "order_item_value": "DOUBLE"}
EVENT_ORDER = (
    "event_id", "restaurant_id", "order_id", "event_time", "order_date", "order_hour", "day_name",
    "item_name", "quantity", "product_price", "total_products", "order_item_value", "kitchen_station",
)


def _field_check(f: str) -> str:
    allowed = INTEGER_JSON if f in _INTEGER_FIELDS else NUMBER_JSON if f in _NUMBER_FIELDS else TEXT_JSON
    return f"coalesce(json_type(data, '$.{f}'), 'NULL') IN {allowed}"


def _field_value(f: str) -> str:
    if f in _TEXT_FIELDS:
        return f"CASE WHEN ok THEN json_extract_string(data, '$.{f}') END AS {f}"
    return f"CASE WHEN ok THEN CAST(json_extract(data, '$.{f}') AS {_TYPES[f]}) END AS {f}"


def decoded_events(records: str = "order_events") -> str:
    """Decoded stream records: typed fields, or raw_data for bad payloads."""
    checks = " AND ".join(_field_check(f) for f in EVENT_ORDER)
    fields = ",\n  ".join(_field_value(f) for f in EVENT_ORDER)
    return f"""
SELECT sequence_number, shard_id, partition_key, arrival_time,
  {fields},
  CASE WHEN ok THEN NULL ELSE data END AS raw_data
FROM (
  SELECT *, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN ({checks}) ELSE false END AS ok
  FROM {records})"""


def archive_lines(records: str = "order_events") -> str:
    """One decoded line per event_id, the lowest sequence_number kept."""
    return f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY sequence_number) AS rk
  FROM ({decoded_events(records)}) WHERE event_id IS NOT NULL) WHERE rk = 1"""

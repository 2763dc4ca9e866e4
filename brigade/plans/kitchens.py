"""The queue at each kitchen station, and the lines it can expect next week."""

import datetime
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brigade.operators.numbering import timestamp_micros
from brigade.session import work_folder
from brigade.sources.tables import read_table

PAIR = ("restaurant_id", "kitchen_station")
LINE_SECONDS = 90  # 40 lines, the overload threshold, fill an hour
DAYS_AHEAD = 7


def line_ready_times(items: DataFrame, line_seconds: int = LINE_SECONDS) -> DataFrame:
    """``items`` with ``ready``, when each line is done (microseconds since 1970).

    A station of a restaurant cooks one line at a time, by event_time, then
    event_id.  The k-th line of a day is done k line times after the latest of
    two moments: when the station became free of earlier days' lines, and when
    the queue last began anew, which is the largest of ``event_time - lines
    before it * line time`` so far.  So the lines are sorted within days only,
    and days are linked through one row each.
    """
    step = line_seconds * 1_000_000
    day = [*PAIR, "day"]
    lines = items.withColumn("at", timestamp_micros("event_time")).withColumn("day", F.to_date("event_time"))

    # Only the first line of a time can begin a queue, so counts per time tell a day's effect.
    times = lines.groupBy(*day, "at").agg(F.count("*").alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy(*day).orderBy("at")) - F.col("lines")
    days = times.withColumn("begun", F.col("at") - earlier * step).groupBy(*day).agg(F.sum("lines").alias("lines"), F.max("begun").alias("begun"))
    by_day = Window.partitionBy(*PAIR).orderBy("day")
    before = F.sum("lines").over(by_day) - F.col("lines")
    free = F.max(F.col("begun") - F.col("before") * step).over(by_day.rowsBetween(Window.unboundedPreceding, -1)) + F.col("before") * step
    free_from = days.withColumn("before", before).select(*day, free.alias("free_from"))

    in_day = Window.partitionBy(*day).orderBy("at", "event_id")
    return (
        lines.join(free_from, day)
        .withColumn("place", F.row_number().over(in_day).cast("long"))
        .withColumn("begun", F.max(F.col("at") - (F.col("place") - 1) * step).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("ready", F.greatest("free_from", "begun") + F.col("place") * step)
        .select(*items.columns, "ready")
    )


def order_ready_times(spark: SparkSession, tables: str) -> DataFrame:
    """When each order was ready, and the station that finished last (the first by name if several did)."""
    items = read_table(spark, tables, "order_items").select(*PAIR, "order_id", "event_time", "event_id")
    last = F.min(F.struct((-F.col("ready")).alias("sooner"), "kitchen_station"))
    seconds = (-F.col("last.sooner") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return (
        line_ready_times(items)
        .where("order_id is not null")
        .groupBy("restaurant_id", "order_id")
        .agg(F.min("event_time").alias("ordered_at"), last.alias("last"))
        .select(
            "restaurant_id",
            "order_id",
            "ordered_at",
            (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).alias("ready_at"),
            F.col("last.kitchen_station").alias("slowest_station"),
        )
    )


def station_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Lines to expect at each restaurant's stations on each of the seven days after the last order.

    The usual week is a station's average day times how busy that weekday is
    over all restaurants.  Stations differ from it by habit and by chance; what
    share is habit is estimated over all of them, and that share of a station's
    own difference is added.  History is read once, into one row per station.
    """
    daily = read_table(spark, tables, "order_items").groupBy(*PAIR, "order_date").agg(F.count("*").alias("n"))
    path = posixpath.join(work_folder(spark, "station_demand_forecast"), "stations")
    daily.groupBy(*PAIR).agg(
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.sum("n").alias("lines"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"),
        *(F.coalesce(F.sum(F.when(F.weekday("order_date") == d, F.col("n"))), F.lit(0)).alias(f"weekday_{d}") for d in range(7)),
    ).write.parquet(path)
    stations = spark.read.parquet(path)
    history = stations.agg(F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(c).alias(c) for c in ("lines", *(f"weekday_{d}" for d in range(7))))).first()
    if history["first"] is None:
        return stations.select(*PAIR, F.col("last").alias("order_date"), F.lit(0.0).alias("expected_lines"))
    span = (history["last"] - history["first"]).days + 1
    dates = [0] * 7
    for d in range(span):
        dates[(history["first"].weekday() + d) % 7] += 1

    def usual(d: int) -> Column:
        factor = history[f"weekday_{d}"] / history["lines"] * span / dates[d] if dates[d] else 1.0
        return F.col("lines") / F.lit(float(span)) * F.lit(factor)

    def difference(d: int) -> Column:
        return F.col(f"weekday_{d}") / F.lit(float(dates[d])) - usual(d) if dates[d] else F.lit(0.0)

    variance = (F.col("squares") - F.col("lines") * F.col("lines") / F.lit(float(span))) / F.lit(float(max(span - 1, 1)))
    by_chance = F.sum(variance * F.lit(sum(1 / n for n in dates if n)))
    spread = stations.agg(F.sum(sum(difference(d) * difference(d) for d in range(7))).alias("all"), by_chance.alias("by_chance")).first()
    habit = max(0.0, 1 - spread["by_chance"] / spread["all"]) if spread["all"] else 0.0

    coming = [history["last"] + datetime.timedelta(d + 1) for d in range(DAYS_AHEAD)]
    expected = [F.greatest(F.lit(0.0), usual(date.weekday()) + difference(date.weekday()) * F.lit(habit)) for date in coming]
    days = F.array(*(F.struct(F.lit(date).alias("order_date"), lines.alias("expected_lines")) for date, lines in zip(coming, expected, strict=True)))
    return stations.select(*PAIR, F.inline(days))


ORDER_READY_TIMES_SQL = """
WITH placed AS (
    SELECT *, epoch_us(event_time) AS micros, row_number() OVER queue AS place FROM order_items
    WINDOW queue AS (PARTITION BY restaurant_id, kitchen_station ORDER BY event_time, event_id)),
done AS (
    SELECT *, max(micros - (place - 1) * 90000000) OVER (
        PARTITION BY restaurant_id, kitchen_station ORDER BY place) + place * 90000000 AS ready
    FROM placed),
ends AS (
    SELECT restaurant_id, order_id, min(event_time) AS ordered_at, max(ready) AS ready
    FROM done WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT e.restaurant_id, e.order_id, ordered_at, make_timestamp(e.ready) AS ready_at, min(kitchen_station) AS slowest_station
FROM ends e JOIN done d ON d.restaurant_id = e.restaurant_id AND d.order_id = e.order_id AND d.ready = e.ready GROUP BY ALL
"""

STATION_DEMAND_FORECAST_SQL = """
WITH ends AS (SELECT min(order_date) AS first, max(order_date) AS last, count(*) AS total FROM order_items),
dates AS (SELECT unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS date FROM ends),
span AS (SELECT count(*) AS days FROM dates),
weeks AS (
    SELECT weekday, times, (SELECT count(*) FROM order_items WHERE dayofweek(order_date) = weekday) AS busy
    FROM (SELECT dayofweek(date) AS weekday, count(*) AS times FROM dates GROUP BY ALL)),
daily AS (SELECT restaurant_id, kitchen_station, order_date, count(*) AS n FROM order_items GROUP BY ALL),
pairs AS (
    SELECT restaurant_id, kitchen_station, sum(n) AS lines, (sum(n * n) - sum(n) ^ 2 / any_value(days)) / greatest(any_value(days) - 1, 1) AS variance
    FROM daily CROSS JOIN span GROUP BY ALL),
usual AS (
    SELECT p.*, w.*, (p.lines / days) * (busy / total) * days / times AS usual,
        coalesce((SELECT sum(n) FROM daily d WHERE d.restaurant_id = p.restaurant_id AND d.kitchen_station = p.kitchen_station
            AND dayofweek(order_date) = weekday), 0) / times AS own
    FROM pairs p CROSS JOIN weeks w CROSS JOIN ends CROSS JOIN span),
habit AS (SELECT coalesce(greatest(0, 1 - sum(variance / times) / nullif(sum((own - usual) ^ 2), 0)), 0) AS habit FROM usual),
coming AS (SELECT unnest(generate_series(last + 1, last + 7, INTERVAL 1 DAY))::DATE AS date FROM ends)
SELECT restaurant_id, kitchen_station, date AS order_date, usual + (own - usual) * habit AS expected_lines
FROM usual JOIN coming ON dayofweek(date) = weekday CROSS JOIN habit
"""

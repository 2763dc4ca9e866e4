"""Calendar fields derived from a zone-less order time."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_fields(event_time) -> dict[str, Column]:
    """order_date, order_hour and the full English weekday name."""
    ts = F.col(event_time) if isinstance(event_time, str) else event_time
    return {
        "order_date": ts.cast("date"),
        "order_hour": F.hour(ts),
        "day_name": F.date_format(ts, "EEEE"),
    }

"""Rows in one global order, cut into buckets of about equal size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_bounds(df: DataFrame, key: str, buckets: int) -> list[int]:
    """Ascending values that cut ``key`` (a long) into about ``buckets`` equal parts."""
    shares = [k / buckets for k in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(key, shares, 10 * buckets).alias("cuts")).first()["cuts"] if shares else []
    return sorted(set(cuts or []))


def bucket_of(key: Column, bounds: list[int]) -> Column:
    """How many of the bounds lie below the key, by halving; null keys come first."""

    def halve(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key > bounds[middle], halve(middle + 1, high)).otherwise(halve(low, middle))

    return halve(0, len(bounds))


def default_buckets(df: DataFrame) -> int:
    """Twice the session's shuffle partitions, so that tasks stay even when buckets share one."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

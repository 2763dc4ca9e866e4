"""Consecutive row numbers over a total order, computed without a global sort
in one task.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single partition.  Here the ordering key is cut into contiguous ranges
(buckets) holding about the same number of rows: boundaries are approximate
quantiles of the key, so skew or far outliers in the key do not pile rows
into one bucket.  Rows are counted per bucket, the counts (one small row per
bucket, a bounded table) become starting offsets through a running sum, and
each row gets its offset plus its row number inside its bucket.

The numbering is a pure function of the data and the boundaries (so a
retried task reproduces it), and the largest group a task sorts is one
bucket.
"""

import math
import posixpath

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets are sized so that one holds about this many rows; small enough
# that even a modest table is numbered by several tasks.
TARGET_BUCKET_ROWS = 1 << 16
# Upper bound on buckets, and so on the rows of the offsets table (a few MB).
MAX_BUCKETS = 1 << 18


def bucket_count(rows: int, target_rows: int = TARGET_BUCKET_ROWS, max_buckets: int = MAX_BUCKETS) -> int:
    return max(1, min(max_buckets, math.ceil(max(0, rows) / max(1, target_rows))))


# Keys sampled per bucket when boundaries are estimated from a sample.
SAMPLE_KEYS_PER_BUCKET = 20


def quantile_splits(
    df: DataFrame, key: Column, buckets: int, rows: int | None = None, seed: int = 17
) -> list[float]:
    """Strictly increasing bucket boundaries from approximate quantiles of
    ``key``, framed by -inf and +inf.

    Boundaries only need to split the rows roughly evenly, so on large
    inputs they come from a random sample of about SAMPLE_KEYS_PER_BUCKET
    keys per bucket; the quantile sketch then stays small however large the
    input is.  They are computed once, on the driver, and fixed in the plan.
    """
    if buckets <= 1:
        return [-math.inf, math.inf]
    source = df
    wanted = SAMPLE_KEYS_PER_BUCKET * buckets
    if rows and rows > 2 * wanted:
        source = source.sample(withReplacement=False, fraction=wanted / rows, seed=seed)
    source = source.select(key.cast("double").alias("_q"))
    probabilities = [i / buckets for i in range(1, buckets)]
    accuracy = max(10_000, 4 * buckets)
    row = source.agg(F.percentile_approx("_q", probabilities, accuracy).alias("q")).first()
    inner = sorted({float(v) for v in (row["q"] or []) if v is not None and math.isfinite(v)})
    return [-math.inf, *inner, math.inf]


def number_rows(
    df: DataFrame,
    order_by: list[Column],
    range_key: Column,
    name: str = "row_number",
    partition_by: tuple[str, ...] = (),
    target_rows: int = TARGET_BUCKET_ROWS,
    max_buckets: int = MAX_BUCKETS,
    rows: int | None = None,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order_by`` order, restarting for every
    value of ``partition_by``.

    ``range_key`` is a non-decreasing numeric function of the ordering (for
    example the leading order column, or microseconds of a timestamp); a
    null key sorts after every other key.  Rows equal in every ``order_by``
    column receive their numbers in an unspecified order.

    ``rows`` (an estimate of the row count) only sizes the buckets; when
    omitted it is counted.  Boundaries come from one approximate-quantile
    aggregation over the key.

    With ``keep_bucket`` the result keeps ``_bucket`` and the bucket's
    numbers as ``_first`` .. ``_last``; it is then hash-partitioned by
    (``partition_by``, ``_bucket``), so later work keyed by those columns
    needs no further shuffle.
    """
    keyed = df.withColumn("_key", range_key.cast("double"))
    if rows is None:
        rows = df.count()
    splits = quantile_splits(keyed, F.col("_key"), bucket_count(rows, target_rows, max_buckets), rows)
    parts = list(partition_by)
    if len(splits) > 2:
        # Null keys are read as NaN, which goes to the extra bucket after the
        # last one; inside it NaN sorts before null as the order demands.
        bucketizer = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket", handleInvalid="keep")
        nan_for_null = keyed.withColumn("_key", F.coalesce(F.col("_key"), F.lit(float("nan"))))
        bucketed = bucketizer.transform(nan_for_null).withColumn("_bucket", F.col("_bucket").cast("int"))
    else:
        bucketed = keyed.withColumn("_bucket", F.when(F.col("_key").isNull(), F.lit(1)).otherwise(F.lit(0)))
    tagged = bucketed.drop("_key").repartition(*parts, "_bucket")
    counts = tagged.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *parts, "_bucket", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"), "_rows"
    )
    if not parts:
        # One row per bucket and at most max_buckets + 1 buckets: a bounded
        # table, safe to broadcast.
        offsets = F.broadcast(offsets)
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_by)
    numbered = tagged.withColumn("_within", F.row_number().over(within))
    result = numbered.join(offsets, on=[*parts, "_bucket"], how="inner").withColumn(
        name, (F.col("_offset") + F.col("_within")).cast("long")
    )
    if keep_bucket:
        return result.withColumn("_first", F.col("_offset") + F.lit(1)).withColumn(
            "_last", F.col("_offset") + F.col("_rows")
        ).drop("_within", "_offset", "_rows")
    return result.drop("_bucket", "_within", "_offset", "_rows")


def in_order(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Rows sorted across partitions.  Ranges are cut on the whole order, so
    rows that share its leading column still spread over many tasks."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


# monotonically_increasing_id puts the partition above this bit and the row's
# place in it below.
PLACE_BITS = 33


def number_stored(ordered: DataFrame, folder: str, name: str) -> DataFrame:
    """Store ``ordered`` (see ``in_order``) in a new folder below ``folder``
    and add ``name``: 1, 2, ... in that order.

    What leads to the rows runs once.  Each row is stored with its partition
    and its place there; the numbers follow from the files by adding the sizes
    of the partitions before, so no row is sorted or shuffled again.
    """
    path = posixpath.join(folder, "rows")
    ordered.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    stored = ordered.sparkSession.read.parquet(path).withColumn("_bucket", F.shiftright("_place", PLACE_BITS))
    counts = stored.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the sort, whose number the session sets.
    offsets = counts.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + F.lit(1)
    return (
        stored.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, F.col("_offset") + within)
        .drop("_bucket", "_place", "_offset")
    )


def timestamp_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp; order-preserving."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)

"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and the smallest hash of every
``WINDOW`` runs in a row is kept with its position, the rightmost one of equal
hashes.  Two texts that share GRAM + WINDOW - 1 characters in a row therefore
share a kept hash, wherever the passage stands; shared passages shorter than
GRAM go unnoticed.
"""

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.llm.ordering import bucket_bounds, bucket_of, default_buckets
from brigade.llm.words import mix, powers

GRAM = 12
WINDOW = 32
LOW = np.uint64(0xFFFFFFFF)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept 32-bit hashes of a text and their positions, in order.

    A text shorter than a gram is hashed whole; an empty one has no hashes.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = min(gram, len(codes))
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    count = len(codes) - gram + 1
    hashes = mix((sums[gram:] - sums[:count]) * down[:count])
    # The position is counted down in the low half, so that of equal hashes the rightmost is smallest.
    least = (hashes & ~LOW) | (LOW - np.arange(count, dtype=np.uint64))
    window = min(window, count)
    span = 1
    while span < window:  # minima of ever longer spans, up to the window
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    kept = least[np.append(True, least[1:] != least[:-1])]
    return (kept >> np.uint64(32)).astype(np.uint32), (LOW - (kept & LOW)).astype(np.int64)


def written(hashes: np.ndarray) -> str:
    """A fingerprint as text: its hashes in order, four bytes each, in base64."""
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of hashes that two sets of distinct hashes have in common (0 to 1); two empty sets are alike."""
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, hashes, positions`` of every row; both are empty for null and empty texts."""

    def run(batches):
        for batch in batches:
            found = [winnow(t or "") for t in batch.column(1).to_pylist()]
            yield pa.record_batch(
                [batch.column(0), pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())), pa.array([p for _, p in found], pa.list_(pa.int64()))],
                ["doc_id", "hashes", "positions"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, hashes array<long>, positions array<long>")


def compared_with_next(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit: each text against a half-replaced one, and against the next.

    The next document is the one with the next smaller doc_id, after the last
    the first.  The edited text has the last half of the characters replaced
    by the first as many (or all) of the next document.  Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``.  Null texts count as empty; of rows with one doc_id, the
    order is that of a hash of their texts.

    Documents are dealt into buckets of doc_id.  The first row of each bucket
    is also sent to the one before it, so each text is moved once and read as
    a stream.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    bounds = bucket_bounds(docs, "key", default_buckets(docs))
    bucket = bucket_of(F.col("key"), bounds)
    tops = {r["bucket"]: r["top"] for r in docs.groupBy(bucket.alias("bucket")).agg(F.max("key").alias("top")).collect()}
    full = sorted(tops)
    # The largest key of a bucket follows the smallest of the bucket above; the largest of all follows the very last.
    follows = {tops[b]: above for b, above in zip(full, full[1:] + full[:1], strict=True)}
    extra = F.try_element_at(F.create_map(*(F.lit(x) for pair in follows.items() for x in pair)), F.col("key")) if follows else F.lit(None).cast("int")
    places = F.array_compact(F.array(F.struct(bucket.alias("bucket"), F.lit(0).alias("extra")), F.when(extra.isNotNull(), F.struct(extra.alias("bucket"), F.lit(1).alias("extra")))))
    dealt = (
        docs.withColumn("place", F.explode(places))
        .select("place.*", "key", "doc_id", "text")
        .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket")
        .sortWithinPartitions("bucket", "extra", F.desc("key"), F.xxhash64("text"))
        .select("bucket", "extra", "doc_id", "text")
    )

    def compare(row, after):
        doc_id, text, own, own_set = row
        half = len(text) // 2
        edited = text[: len(text) - half] + after[1][:half]
        changed = winnow(edited)[0]
        return doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), written(own), written(changed), likeness(own_set, np.unique(changed)), likeness(own_set, after[3])

    def run(batches):
        last = last_bucket = None
        for batch in batches:
            rows = []
            for bucket, extra, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if extra and (last is None or bucket != last_bucket):
                    continue  # a second copy of the row that follows the bucket
                own = winnow(text)[0]
                row = (doc_id, text, own, np.unique(own))
                if last is not None:
                    rows.append(compare(last, row))
                last, last_bucket = (None, None) if extra else (row, bucket)
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return dealt.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")

"""How well the learned scores work, and what they reject where."""

import posixpath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.llm import quality
from brigade.llm.ordering import bucket_bounds, bucket_of, default_buckets
from brigade.llm.toxicity import ToxicityModel
from brigade.llm.words import text_slices
from brigade.session import work_folder


def ordered_share(scored: DataFrame) -> DataFrame:
    """One row ``good_documents, bad_documents, ordered_share`` from rows ``good`` (0 or 1) and ``score``.

    ``ordered_share`` is the share of all pairs of a good and a bad row in
    which the good one scores higher, ties counting half; null without such
    pairs.  Rows are counted per score, and scores sorted within buckets of
    about equal size; no pair is formed.  ``scored`` is read twice.
    """
    bounds = bucket_bounds(scored, "score", default_buckets(scored))
    kinds = [F.count_if(F.col("good") == kind).alias(name) for name, kind in (("good", 1), ("bad", 0))]
    scores = scored.groupBy("score").agg(*kinds).withColumn("bucket", bucket_of(F.col("score"), bounds))
    below = lambda window: (F.sum("bad").over(window) - F.col("bad")).cast("double")
    won = F.col("good") * (below(Window.partitionBy("bucket").orderBy("score")) + F.col("bad") / 2)
    buckets = scores.withColumn("won", won).groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("good", "bad", "won")))
    # One row for each bucket from here on.
    won = F.col("won") + F.col("good") * below(Window.orderBy("bucket"))
    good, bad = (F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in ("good", "bad"))
    return buckets.withColumn("won", won).agg(
        good.alias("good_documents"), bad.alias("bad_documents"), F.try_divide(F.sum("won"), good.cast("double") * bad).alias("ordered_share")
    )


def held_out_order(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``ordered_share`` of quality scores, each from a model fitted on other texts.

    Texts fall into two halves by their hash, so that copies stay together,
    and the model of one half scores the labelled documents of the other.
    ``labels`` has ``doc_id`` and ``good`` (0 or 1).  Null texts are left out.
    """
    path = posixpath.join(work_folder(docs.sparkSession, "held-out-quality"), "scores")
    docs = docs.where("text is not null")
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    for k in (0, 1):
        model = quality.fit(docs.where(half != k))
        asked = docs.where(half == k).join(labels.select("doc_id"), "doc_id", "left_semi")
        quality.score(asked, model).join(labels, "doc_id").select("good", "score").write.mode("append").parquet(path)
    return ordered_share(docs.sparkSession.read.parquet(path))


def rejected_by_source(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``source, document_count, rejected_count, rejected_share`` for each source, null being one.

    The verdict depends on the text alone; null and empty texts count but are never rejected.
    """

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, 1):
                texts = part.column(1).to_pylist()
                rejected = (model.score(texts) >= threshold) & np.array([bool(t) for t in texts], bool)
                yield pa.record_batch([part.column(0), pa.array(rejected)], ["source", "rejected"])

    judged = docs.select(F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text")).mapInArrow(run, "source string, rejected boolean")
    rejected = F.count_if("rejected")
    return judged.groupBy("source").agg(F.count("*").alias("document_count"), rejected.alias("rejected_count"), (rejected / F.count("*")).alias("rejected_share"))

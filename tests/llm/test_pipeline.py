"""The corpus pipeline's filtering stages on odd rows made up here."""

import numpy as np

import corpus_pipeline

WORDS = "river mill flour village storm wheel brother harbour lantern orchard valley copper meadow winter bridge candle".split()


def text(seed, size=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, text(1)), (None, text(1)), (3, text(1) + " end"), (4, text(2)), (4, text(2)), (5, None), (6, ""), (None, text(3))]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, kept_id string, row_number int")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(str(r["text"])[:30] for r in kept.collect()) == sorted(str(t)[:30] for t in (text(1), text(2), text(3), None, ""))

"""Reports on learned scores, and the labellers' estimated accuracies, on rows made up here."""

import random

import numpy as np
import pytest

from brigade.llm import quality, queries, reports, toxicity


def test_ordered_share_counts_every_pair(spark):
    dice = random.Random(1)
    rows = [(dice.randrange(2), dice.choice([0.0, 0.5, 1.0, dice.random()])) for _ in range(400)]
    good, bad = ([s for kind, s in rows if kind == k] for k in (1, 0))
    share = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    found = reports.ordered_share(spark.createDataFrame(rows, "good int, score double")).collect()
    assert [tuple(r) for r in found] == [(len(good), len(bad), pytest.approx(share, rel=1e-12))]
    one_kind = reports.ordered_share(spark.createDataFrame([(1, 0.5)], "good int, score double")).collect()
    assert [tuple(r) for r in one_kind] == [(1, 0, None)]
    assert [tuple(r) for r in reports.ordered_share(spark.createDataFrame([], "good int, score double")).collect()] == [(0, 0, None)]


def test_quality_orders_documents_that_it_has_not_seen(spark, sf001):
    row = queries.held_out_quality(spark, sf001).first()
    assert row["good_documents"] > 300 and row["bad_documents"] > 30
    assert row["ordered_share"] > 0.95


def test_sources_without_rejected_documents_stay(spark):
    labelled = [(k, "you are a grobnik and a liar" if k % 2 else "the river runs past an old mill", k % 2) for k in range(200)]
    model = toxicity.fit(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"))
    docs = [("a", "what a grobnik"), ("a", "an old mill"), ("b", "an old mill"), (None, "what a grobnik"), (None, None), ("", ""), ("b", "an old mill")]
    found = reports.rejected_by_source(spark.createDataFrame(docs, "source string, text string"), model).collect()
    assert {tuple(r) for r in found} == {("a", 2, 1, 0.5), ("b", 2, 0, 0.0), (None, 2, 1, 0.5), ("", 1, 0, 0.0)}


@pytest.mark.parametrize("blamed", [0.01, 0.05, 0.1])
def test_a_labellers_error_rate_is_estimated(blamed):
    dice = np.random.default_rng(7)
    truth = dice.random(50_000) < 0.8
    # The first labeller wrongly blames a share of good documents, the others hardly any.
    wrongly = np.array([blamed] + [0.002] * (len(quality.LABELLERS) - 1))
    voted = np.where(dice.random((len(truth), len(wrongly))) < np.where(truth[:, None], wrongly, 0.5), 0, 1)
    patterns, place, counts = np.unique(quality.pattern(voted), return_inverse=True, return_counts=True)
    good = quality.trust(patterns, counts.astype(float))[place]
    assert good[voted[:, 0] == 0].sum() / good.sum() == pytest.approx(blamed, rel=0.15)
    doubtful = (voted[:, 0] == 0) & ((voted == 0).sum(axis=1) == 2)
    assert good[doubtful].mean() == pytest.approx(truth[doubtful].mean(), abs=0.05)

"""Verdicts on URLs, all made up for the tests."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from brigade.llm import url_filter


def test_urls_are_judged_in_a_session_that_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    pages = spark.createDataFrame([(1, "https://best-casino.test/slots"), (2, "https://library.test/fr/catalogue")], "page_id long, url string")
    # More rows than a local plan folds away, so that tasks need the model.
    judged = url_filter.judge(pages.repartition(2), [], url_filter.train(url_filter.starter_urls(spark)))
    assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {1: "block", 2: "allow"}

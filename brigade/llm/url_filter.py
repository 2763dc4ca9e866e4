"""Allow and block verdicts for URLs: explicit rules first, then a learned judgement.

URLs that no rule covers are judged by a logistic regression on hashed
character n-grams of host and path, trained from a small labelled table.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.session import work_folder

GRAMS = (3, 4, 5)
BUCKETS = 1 << 16

# URLs to begin with, by kind; all hosts are made up.  Add your own labelled ones.
UNWANTED = (
    "casino-royal.test/play best-casino.test/slots online-casino-bonus.test/win poker-bets.test/en/1 sport-bets.test/odds free-bets-now.test/join "
    "win-big-jackpot.test/en/55 slots-win.test/spin cheap-pills-online.test/buy pills-shop.test/en/7 cheap-viagra.test/order discount-pharma-pills.test/de/9 "
    "adult-videos.test/hot adult-cams.test/live xxx-adult.test/fr/3 sexy-adult-x.test/en/12 ads-server.test/click track-ads.test/pixel ad-track.test/en/8 "
    "click-track-ads.test/redirect banner-ads.test/de/4 spam-links.test/en/2 link-farm.test/page seo-spam.test/fr/20 content-farm-spam.test/en/31 "
    "free-money-win.test/en/77 cheap-loans-fast.test/apply crack-keygen-free.test/get"
).split()
WANTED = (
    "museum.test/en/history university.test/research/12 library.test/fr/catalogue weather.test/today city-council.test/de/news gardenclub.test/en/34 "
    "recipes.test/soup/3 travelnotes.test/es/lisbon physics.test/en/lectures dailynews.test/2021/05/story hospital.test/visitors schoolboard.test/en/9 "
    "birdwatching.test/fr/88 opensource.test/docs/install chessclub.test/en/results northriver.test/de/41 maps.test/en/trail/7 theatre.test/programme "
    "bookreview.test/es/120 farmersmarket.test/en/5 trainstation.test/timetable languagecourse.test/de/101 mountainhut.test/en/62 orchestra.test/season "
    "oceanstudies.test/fr/14 carpentry.test/en/joints localhistory.test/es/9 astronomy.test/en/300"
).split()


def parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def ruled(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule, and its verdict; null where none fits.

    A rule is a verdict and a host with the beginning of a path, as in
    ``("block", "example.org/private")``.  It fits the host and all below it.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(kind)).otherwise(verdict)
    return rule, verdict


def starter_urls(spark: SparkSession) -> DataFrame:
    """``url, unwanted``: the labelled URLs to begin with."""
    return spark.createDataFrame([(f"https://{u}", 1.0) for u in UNWANTED] + [(f"https://{u}", 0.0) for u in WANTED], "url string, unwanted double")


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of the host without its last label, and of the path without numbers."""
    names = F.concat(F.lit("^"), F.regexp_replace(F.regexp_replace(host, r"^(www|m|blog)\.", ""), r"(\.[^.]*)?(:\d+)?$", ""), F.lit("$"))
    folder = F.concat(F.lit("/"), F.regexp_replace(F.lower(path), r"[\d/]+", "/"))

    def cut(text: Column, size: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1))), lambda at: F.substr(text, at, F.lit(size)))

    return F.concat(*(cut(text, size) for text in (names, folder) for size in GRAMS))


def with_grams(urls: DataFrame) -> DataFrame:
    host, path = parts(F.col("url"))
    return urls.withColumns({"host": host, "path": path}).withColumn("grams", grams(F.col("host"), F.col("path")))


def train(labelled: DataFrame) -> PipelineModel:
    """The model over ``url, unwanted`` (0 or 1)."""
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    rows = hashing.transform(with_grams(labelled.where("url is not null and unwanted in (0, 1)")))
    # A fitted model holds on to its session, which can't always be sent to tasks; a loaded one doesn't.
    path = work_folder(labelled.sparkSession, "url_model")
    LogisticRegression(labelCol="unwanted", regParam=0.01, maxIter=60).fit(rows).save(path)
    return PipelineModel([hashing, LogisticRegressionModel.load(path)])


def judge(pages: DataFrame, rules: list[tuple[str, str]], model: PipelineModel, threshold: float = 0.75) -> DataFrame:
    """``page_id, host, path, rule, verdict, unwanted`` of every page's url.

    ``rule`` is null where none fits; the verdict is then ``block`` if the
    model finds the URL unwanted with a probability of ``threshold`` or more.  A URL
    without host is judged by its (empty) parts alike.
    """
    scored = model.transform(with_grams(pages.select("page_id", "url"))).withColumn("unwanted", vector_to_array("probability")[1])
    rule, verdict = ruled(F.col("host"), F.col("path"), rules)
    return scored.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(F.col("unwanted") >= threshold, "block").otherwise("allow")).alias("verdict"), "unwanted"
    )

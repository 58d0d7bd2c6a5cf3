"""URL filter: site rules first, then a model of the URL's characters.

The model is a logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled URLs. Fitting, hashing and scoring run in Spark's ML library.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.session import read_table

NGRAMS = (3, 4, 5)
FEATURES = 1 << 16

# Site rules: verdict, host and start of the path. The longest that fits decides.
SITE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/"))

# Names of invented sites, by label. Each stands in the labelled table under several domains.
BLOCKED_SITES = ("casino-win", "best-casino", "free-bets", "bets-bonus", "poker-jackpot", "slots-free-spins",
                 "cheap-pills", "pills-online", "pharma-discount", "cheap-meds", "ads-track", "ad-tracker",
                 "click-ads", "popup-ads", "spam-farm", "link-farm", "content-farm", "free-loans", "payday-loans",
                 "xxx-adult", "adult-chat", "adult-dating", "porn-tube", "replica-watches", "crypto-double", "win-prizes", "cheap-viagra")
ALLOWED_SITES = ("citylibrary", "gardening", "theatre", "northernpost", "riverside-school", "mathnotes", "thestandard",
                 "history-museum", "tidesandweather", "openatlas", "reader", "mountain-hut", "thinkers", "institution",
                 "national-archive", "cooking", "bicycle", "astronomy", "thunderstorms", "orchestra", "translation",
                 "education", "healthservice", "parliament", "research", "painting", "eastern-railway", "harbour",
                 "botany", "meteorology", "other-stories", "anderen", "nation", "wherever", "therapy", "dictionary",
                 "television", "village", "photography", "carpentry")
PREFIXES = ("", "www.", "blog.", "m.")
ENDINGS = (".com", ".org", ".net", ".example.com", ".example.org", ".example.net")
PATHS = ("/", "/en/12", "/de/431/", "/es/77.html", "/fr/905", "/about", "/2024/05/story.html")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table: host, path, label (1.0 to block)."""
    rows = [(PREFIXES[(i + k) % 4] + site + ENDINGS[(i + 2 * k) % 6], PATHS[(3 * i + k) % 7], label)
            for sites, label in ((BLOCKED_SITES, 1.0), (ALLOWED_SITES, 0.0)) for i, site in enumerate(sites)
            for k in range(3)]
    return spark.createDataFrame(rows, "host string, path string, label double").coalesce(1)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no "://"."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _features(host: Column, path: Column) -> Column:
    """Character n-grams, marked with the part of the URL they come from."""
    def ngrams(mark: str, text: Column, n: int) -> Column:
        places = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    return F.concat(*[ngrams(mark, text, n) for n in NGRAMS for mark, text in (
        ("h", F.concat(F.lit("^"), host, F.lit("$"))), ("p", F.concat(path, F.lit("$"))))])


def _hashed(urls: DataFrame) -> DataFrame:
    counter = HashingTF(numFeatures=FEATURES, binary=True, inputCol="url_ngrams", outputCol="url_features")
    return counter.transform(urls.withColumn("url_ngrams", _features(F.col("host"), F.col("path")))).drop("url_ngrams")


def fit(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the model on rows of host, path and label."""
    return LogisticRegression(featuresCol="url_features", regParam=0.01, standardization=False, maxIter=50).fit(
        _hashed(labelled))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = SITE_RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null when none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: len(r[1])):
        site, _, start = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def judge_urls(urls: DataFrame, model: LogisticRegressionModel, url_col: str = "url") -> DataFrame:
    """`urls` with a struct column url_verdict: host, path, rule, p_block and verdict.

    A null url, or one without a host, has no rule and is judged by the model on empty parts.
    Repeated rows are judged alike. Other columns pass through.
    """
    host, path = split_url(F.col(url_col))
    rows = urls.select(F.struct(*urls.columns).alias("url_row"), host.alias("host"), path.alias("path"))
    scored = _hashed(rows).select("url_row", "host", "path", "url_features")
    scored = model.setProbabilityCol("url_p").setRawPredictionCol("").setPredictionCol("").transform(scored)
    rule, verdict = rule_for(F.col("host"), F.col("path"))
    p = vector_to_array("url_p")[1]
    return scored.select("url_row.*", F.struct(
        "host", "path", rule.alias("rule"), p.alias("p_block"),
        F.coalesce(verdict, F.when(p > 0.5, "block").otherwise("allow")).alias("verdict")).alias("url_verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, fit(labelled_urls(spark))).select("page_id", "url_verdict.*")

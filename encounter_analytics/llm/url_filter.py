"""URL filter: written rules first, then a classifier on character n-grams.

Host and path are cut into overlapping character n-grams, hashed into a fixed number of
features, and weighed by a logistic regression trained on a small table of labelled URLs.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 16
NGRAM_LENGTHS = (3, 4, 5)
# A URL is blocked on the classifier's word alone only where it is fairly sure.
MIN_UNWANTED = 0.7
ADDRESS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"

# (verdict, rule): a host suffix and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

# Invented addresses that show what to keep and what to leave out: adverts, trackers, betting, pills, scams.
WANTED_HOSTS = """
news daily-post city-herald library museum university physics-notes garden-club cooking-at-home history-review
blog.maria blog.travel-diary m.weather www.school science-today river-walks open-data wiki local-council theatre
music-lessons chess-club hiking-trails bird-watch film-reviews poetry bookshelf recipes astronomy geography
language-learning health-advice law-journal farming railways architecture photography knitting football-results
thomas theresa andrews stonehill winterton reading-room forum.linux docs.python-help
""".split()
UNWANTED_HOSTS = """
casino-royal online-casino casino-bonus win-big-casino jackpot-win lucky-slots free-slots poker-bets sports-bets
bets-today free-bets-now betting-tips cheap-meds cheap-pills-online pills-shop buy-pills diet-pills pharmacy-cheap
cheap-watches cheap-loans payday-loans free-money free-prize-win click-win spam-links link-farm spam-blog farm-links
ads-server ads-network ads.banner ad-track track-clicks tracker.pixel adtrack popup-ads adult-cams xxx-videos
replica-bags crypto-double fast-cash
""".split()
PATHS = ("/en/12", "/de/340?page=2", "/fr/7/", "/es/981.html", "/", "")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, ADDRESS, 2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """``struct(verdict, rule)`` of the longest rule that fits the address, else null.

    A rule fits its own host and all subdomains, where the path starts with the rule's path.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        suffix, slash, start = rule.partition("/")
        own = (host == suffix) | host.endswith(f".{suffix}")
        answer = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fits.append(F.when(own & path.startswith(slash + start), answer))
    return F.coalesce(*fits)


def address_ngrams(host: Column, path: Column) -> Column:
    """Every run of three to five characters of the host and path, with marks at both ends."""
    address = F.concat(F.lit("^"), host, path, F.lit("$"))
    runs = [F.regexp_extract_all(address, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in NGRAM_LENGTHS]
    return F.concat(*runs)


def hashed_features(urls: DataFrame) -> DataFrame:
    """Adds ``features`` to rows with host and path: which hashed n-grams the address has."""
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashing.transform(urls.withColumn("ngrams", address_ngrams(F.col("host"), F.col("path"))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled URLs: ``url`` and ``unwanted`` (1.0 or 0.0)."""
    rows = [
        (f"https://{host}.example.{top}{PATHS[(i + k) % len(PATHS)]}", unwanted)
        for hosts, unwanted in ((WANTED_HOSTS, 0.0), (UNWANTED_HOSTS, 1.0))
        for i, host in enumerate(hosts)
        for k, top in enumerate(("com", "net", "org"))
    ]
    return spark.createDataFrame(rows, "url string, unwanted double")


def train_url_classifier(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier to a small table of ``url`` and ``unwanted``."""
    host, path = url_parts(F.col("url"))
    rows = hashed_features(labelled.select("unwanted", host.alias("host"), path.alias("path"))).coalesce(1)
    return LogisticRegression(labelCol="unwanted", featuresCol="features", regParam=0.01, maxIter=60).fit(rows)


def judge_urls(
    pages: DataFrame,
    model: LogisticRegressionModel,
    rules: tuple[tuple[str, str], ...] = RULES,
    min_unwanted: float = MIN_UNWANTED,
) -> DataFrame:
    """One row per page: host, path, the rule that decided (or null), ``verdict`` and ``p_unwanted``.

    ``pages`` needs page_id and url; other columns are ignored. Null and malformed URLs have an
    empty host and path and are judged by the classifier, which knows nothing against them.
    """
    host, path = url_parts(F.col("url"))
    rows = hashed_features(pages.select("page_id", host.alias("host"), path.alias("path")))
    ruled = longest_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("p_unwanted") >= min_unwanted, "block").otherwise("allow")
    return (
        model.transform(rows)
        .select("page_id", "host", "path", ruled.alias("ruled"), vector_to_array("probability")[1].alias("p_unwanted"))
        .select(
            "page_id",
            "host",
            "path",
            F.col("ruled.rule").alias("rule"),
            F.coalesce("ruled.verdict", learned).alias("verdict"),
            "p_unwanted",
        )
    )


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page of the pages table."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), train_url_classifier(labelled_urls(spark)))

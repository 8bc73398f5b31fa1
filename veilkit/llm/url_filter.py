"""URL filter: explicit rules first, then a classifier of host and path.

The classifier is a logistic regression on hashed character n-grams, trained
from a small table of labelled URLs. Rules, features and predictions are Spark
SQL and Spark ML, without Python on the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (host, start of the path, verdict); a rule holds for the host and its subdomains.
Rule = tuple[str, str, str]

# Made-up examples: words that stand in hosts of sites to block and to allow.
BLOCKED_HOSTS = (
    "casino-royal", "online-casino", "lucky-casino-win", "poker-win", "free-bets", "sports-bets", "best-betting",
    "slots-jackpot", "cheap-pills", "buy-pills-online", "cheap-meds", "diet-pills", "pharma-cheap", "adult-x",
    "adult-videos", "xxx-cams", "hot-adult-chat", "spam-farm", "link-farm", "seo-spam", "content-farm", "ads-track",
    "ad-tracker", "click-track", "popup-ads", "banner-ads", "free-money", "fast-loans", "win-prize", "free-gift-cards",
    "crack-keygen", "warez-free", "fake-watches", "replica-bags", "malware-drop", "phish-login")
ALLOWED_HOSTS = (
    "city-library", "news-daily", "the-herald", "open-encyclopedia", "university", "science-journal", "weather",
    "recipes", "garden-notes", "travel-diary", "museum", "history-forum", "health-ministry", "school-district",
    "football-club", "film-reviews", "book-reviews", "developer-docs", "photo-club", "parliament", "train-times",
    "local-theatre", "music-school", "astronomy", "birdwatching", "chess-club", "language-courses", "maps", "archive",
    "statistics-office", "farmers-market", "fathers", "then-and-there", "another-thing", "northern-heath", "tradition")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The made-up examples as a table (url, blocked), each with a few subdomains and paths."""
    rows = [(f"https://{prefix}{host}.{top}/{path}", float(blocked))
            for blocked, hosts in ((1, BLOCKED_HOSTS), (0, ALLOWED_HOSTS)) for host in hosts
            for prefix, top, path in (("", "example.com", "en/12"), ("www.", "example.org", "de/7.html"),
                                      ("blog.", "example.net", "fr/345/"), ("m.", "example.org", ""))]
    return spark.createDataFrame(rows, "url string, blocked double").coalesce(1)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null and for texts without "://"."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(whole, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(whole, parts, 2)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _with_ngrams(df: DataFrame, host: str, path: str, out: str) -> DataFrame:
    """Add the 3- and 5-grams of host and path, each marked with the part it comes from."""
    made = []
    for part in (host, path):
        chars = f"{out}_chars"
        df = df.withColumn(chars, F.split(F.concat(F.lit("^"), F.col(part), F.lit("$")), ""))
        for n in (3, 5):
            name = f"{out}_{len(made)}"
            df = NGram(n=n, inputCol=chars, outputCol=name).transform(df)
            made.append(name)
        df = df.drop(chars)
    marked = [F.expr(f"transform({name}, gram -> concat('{mark}', gram))") for name, mark in zip(made, "hhpp")]
    return df.withColumn(out, F.concat(*marked)).drop(*made)


def train_url_model(labelled: DataFrame, slots: int = 1 << 14) -> PipelineModel:
    """Train on a table (url, blocked), with 1.0 for URLs to block."""
    host, path = host_and_path(F.col("url"))
    grams = _with_ngrams(labelled.select("blocked", host.alias("host"), path.alias("path")), "host", "path", "_url_grams")
    hashing = HashingTF(numFeatures=slots, binary=True, inputCol="_url_grams", outputCol="_url_x")
    model = LogisticRegression(featuresCol="_url_x", labelCol="blocked", regParam=0.02, maxIter=60, standardization=False,
                               rawPredictionCol="_url_raw", probabilityCol="_url_probability",
                               predictionCol="_url_blocked").fit(hashing.transform(grams))
    return PipelineModel([hashing, model])


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", labelled: DataFrame | None = None,
               block_from: float = 0.7) -> DataFrame:
    """Add host, path, rule, verdict ("allow" or "block") and block_score to every row.

    The longest fitting rule decides. Where none fits, URLs are blocked whose
    probability is at least ``block_from``, well over one half, as unknown names
    score near it. Ties between rules of one length go to the one that sorts last. ``block_score``
    is the classifier's probability in either case. Columns of these names are
    replaced. Empty hosts and paths have no n-grams of their own, so the
    classifier's prior decides.
    """
    model = train_url_model(labelled if labelled is not None else labelled_urls(pages.sparkSession))
    host, path = host_and_path(F.col(url_col))
    parts = pages.withColumns({"_url_host": host, "_url_path": path})
    scored = model.transform(_with_ngrams(parts, "_url_host", "_url_path", "_url_grams"))
    judged = scored.withColumn("_url_rule", longest_rule(F.col("_url_host"), F.col("_url_path"), rules))
    by_model = F.when(vector_to_array("_url_probability")[1] >= block_from, "block").otherwise("allow")
    return judged.withColumns({
        "host": F.col("_url_host"), "path": F.col("_url_path"), "rule": F.col("_url_rule.rule"),
        "verdict": F.coalesce("_url_rule.verdict", by_model),
        "block_score": vector_to_array("_url_probability")[1],
    }).drop(*[c for c in judged.columns if c.startswith("_url_") and c not in pages.columns])

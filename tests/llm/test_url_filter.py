from pyspark.sql import functions as F

from veilkit.llm.url_filter import judge_urls, labelled_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def test_rules_and_classifier(spark):
    cases = {
        "http://Shop.EXAMPLE.com/en/1?x=/no": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.www.example.com/EN/": ("a.www.example.com", "/EN/", "com/", "allow"),
        "x://notexample.com/en/#/es/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://b.net/es/a://b/c": ("b.net", "/es/a://b/c", "net/es/", "block"),
        "http://town-library.org/de/3": ("town-library.org", "/de/3", None, "allow"),
        "http://cheap-casino-pills.org": ("cheap-casino-pills.org", "", None, "block"),
        "http://quiet.example.com": ("quiet.example.com", "", None, "allow"),
        "http://ÄB.org?/x": ("Äb.org", "", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://h.org/" + "a/" * 20_000: ("h.org", "/" + "a/" * 20_000, None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in cases], "url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages.union(pages), RULES).collect()}
    assert got == cases
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert not [c for c in judge_urls(pages, RULES).columns if c.startswith("_")]


def test_held_out_hosts_are_mostly_right(spark):
    urls = labelled_urls(spark).withColumn("fold", F.pmod(F.xxhash64(F.regexp_extract("url", r"([a-z-]+)\.example", 1)), F.lit(4)))
    judged = judge_urls(urls.where("fold = 0"), [], labelled=urls.where("fold > 0"), block_from=0.5)
    assert judged.agg(F.avg(F.expr("if((verdict = 'block') = (blocked = 1), 1, 0)"))).first()[0] > 0.75

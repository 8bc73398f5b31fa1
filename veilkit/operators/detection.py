"""Column classification: does a field hold emails, phones or person names?

Each test has a keyword part (a substring of the lower-cased field name) and a
content part (a share of the field's sampled distinct values). All shares are
computed in one aggregate over the sample, so detection is one small job no
matter how many tables and columns there are. The result is a small table,
one row per field, that can be reviewed, overridden and reused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilkit.config import DEFAULT_RULES, Rules
from veilkit.functions.text import contains_any, has_match, looks_like_name, starts_with_match

FIELD_KEYS = ["table_name", "column_name"]


def name_keyword_flags(key: Column, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Keyword tests on a field name (lower-cased inside)."""
    low = F.lower(key)
    email_kw = contains_any(low, rules.email_keywords)
    phone_kw = contains_any(low, rules.phone_keywords) & ~email_kw
    excluded = contains_any(low, rules.name_exclusions)
    name_kw = ~excluded & contains_any(low, rules.name_keywords)
    return {"email_kw": email_kw, "phone_kw": phone_kw, "excluded": excluded, "name_kw": name_kw}


def content_shares(samples: DataFrame, rules: Rules = DEFAULT_RULES, entity_vote=None) -> DataFrame:
    """Per field: email, phone and name-vote shares over its sample.

    ``entity_vote`` optionally maps a value Column to 1 (an entity recogniser
    found a person), 0 (it found only other entities) or null (no entity); the
    heuristic decides where it is null. It is applied only to the voting
    values (at most ``name_vote_size`` per field, at most 150 characters), so a
    model behind a pandas UDF sees a bounded number of short strings.
    """
    v = F.col("value")
    email_hit = starts_with_match(v, rules.email_pattern)
    phone_hit = has_match(v, rules.phone_pattern) & ~v.contains("@")
    voter = (F.col("sample_rank") <= rules.name_vote_size) & F.col("is_string")
    heuristic = looks_like_name(v, rules.name_min_chars, rules.name_max_chars,
                                rules.name_min_words, rules.name_max_words)
    if entity_vote is not None:
        short = voter & (F.length(v) <= rules.name_max_chars)
        samples = samples.withColumn(
            "_entity", F.when(short, entity_vote(F.when(short, v))))
        vote = short & F.coalesce(F.col("_entity") == 1, heuristic)
    else:
        vote = voter & heuristic
    agg = samples.groupBy(*FIELD_KEYS).agg(
        F.first("key_name").alias("key_name"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(email_hit).alias("email_hits"),
        F.count_if(phone_hit).alias("phone_hits"),
        F.count_if(vote).alias("name_votes"),
    )
    return agg.select(
        *FIELD_KEYS, "key_name", "n",
        (F.col("email_hits") / F.col("n")).alias("email_ratio"),
        (F.col("phone_hits") / F.col("n")).alias("phone_ratio"),
        (F.col("name_votes") / F.least(F.col("n"), F.lit(rules.name_vote_size))).alias("vote_ratio"),
    )


def detect(samples: DataFrame, rules: Rules = DEFAULT_RULES, entity_vote=None) -> DataFrame:
    """All three tests and the final kind for every sampled field.

    Columns: table_name, column_name, key_name, email_kw, email_ratio, is_email,
    phone_kw, phone_ratio, is_phone, excluded, name_kw, vote_ratio, is_name,
    pii_type, rule.
    """
    return decide(content_shares(samples, rules, entity_vote), rules)


def decide(shares: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Kind of each field from its ``key_name`` and the shares of its values that pass each content test."""
    kw = name_keyword_flags(F.col("key_name"), rules)
    d = shares.select(*FIELD_KEYS, "key_name", "email_ratio", "phone_ratio", "vote_ratio",
                      *[c.alias(k) for k, c in kw.items()])
    d = d.withColumns({
        "is_email": F.col("email_kw") | (F.col("email_ratio") > rules.email_threshold),
        "is_phone": F.col("phone_kw") | (F.col("phone_ratio") > rules.phone_threshold),
        "is_name": ~F.col("excluded") & (F.col("name_kw") | (F.col("vote_ratio") > rules.name_threshold)),
    })
    pii = (F.when(F.col("is_email"), "email").when(F.col("is_phone"), "phone")
           .when(F.col("is_name"), "name").otherwise("none"))
    winning_kw = (F.when(F.col("is_email"), F.col("email_kw")).when(F.col("is_phone"), F.col("phone_kw"))
                  .when(F.col("is_name"), F.col("name_kw")))
    rule = F.when(pii == "none", "none").when(winning_kw, "keyword").otherwise("content")
    return d.withColumns({"pii_type": pii, "rule": rule})


def classify_by_name(meta: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Kind of each column from its name alone; ``meta`` has table_name, column_name."""
    kw = name_keyword_flags(F.col("column_name"), rules)
    low = F.lower(F.col("column_name"))
    pii = (F.when(contains_any(low, rules.email_keywords), "email")
           .when(contains_any(low, rules.phone_keywords), "phone")
           .when(kw["name_kw"], "name").otherwise("none"))
    return meta.select("table_name", "column_name", pii.alias("pii_type"))


def exact_shares(values: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per field its distinct values and the shares of them that pass each content test.

    The tests run where the values are read, and only 128-bit hashes of the
    values with the outcomes are exchanged, however long the values.
    """
    v = F.col("value")
    tests = {"email": starts_with_match(v, rules.email_pattern),
             "phone": has_match(v, rules.phone_pattern) & ~v.contains("@"),
             "vote": F.col("is_string") & looks_like_name(v, rules.name_min_chars, rules.name_max_chars,
                                                          rules.name_min_words, rules.name_max_words)}
    distinct = values.select(*FIELD_KEYS, "key_name", F.xxhash64(F.lit(1), v).alias("h1"), F.xxhash64(F.lit(2), v).alias("h2"),
                             *[t.alias(n) for n, t in tests.items()]).distinct()
    return distinct.groupBy(*FIELD_KEYS).agg(
        F.first("key_name").alias("key_name"), F.count("*").alias("distinct_values"), F.count_if("vote").alias("name_like"),
        *[(F.count_if(n) / F.count("*")).alias(f"{n}_ratio") for n in tests])

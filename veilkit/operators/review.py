"""How well scrubbing does on texts in which reviewers marked the entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilkit.functions.text import is_blank
from veilkit.operators.scrub import NameIndex, TextScrubber, with_known_name_hits

SPANS = "array<struct<first: int, last: int>>"


def replaced_spans(pieces: Column) -> Column:
    """Where the spans among a text's pieces lie, as (first, last) in code points; last is exclusive."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done, p):
        end = done["at"] + F.length(p["text"])
        span = F.array(F.struct(done["at"].alias("first"), end.alias("last")))
        return F.struct(end.alias("at"), F.when(p["kind"].isNull(), done["spans"]).otherwise(
            F.concat(done["spans"], span)).alias("spans"))

    return F.aggregate(pieces, start, step, lambda done: done["spans"])


def valid_entities(entities: Column, text: Column) -> Column:
    """The distinct entities that lie within the text and have no null field, as (first, last, label)."""
    def is_valid(e):
        return F.coalesce(e["label"].isNotNull() & (e["begin"] >= 0) & (e["length"] >= 1)
                          & (e["begin"].cast("long") + e["length"] <= F.length(text)), F.lit(False))
    return F.array_distinct(F.transform(F.filter(entities, is_valid), lambda e: F.struct(
        e["begin"].alias("first"), (e["begin"] + e["length"]).alias("last"), e["label"].alias("label"))))


def scrub_quality(texts: DataFrame, index: NameIndex, scrubber: TextScrubber, text_col: str = "text",
                  entities_col: str = "entities") -> DataFrame:
    """Compare the spans that scrubbing replaces with the entities that reviewers marked.

    Texts whose entities are null were not reviewed and are left out. A text
    that occurs several times counts each time.

    Args:
        texts: has the text and an array of (begin, length, label), in code points from 0.

    Returns:
        label, entities, and how many of them are removed whole, partly or
        missed. The row with a null label counts the replaced spans that touch
        no entity; it is there even if no text was reviewed.
    """
    reviewed = texts.where(F.col(entities_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(entities_col).alias("marked"))
    found = with_known_name_hits(reviewed, ["text"], index)
    pieces = F.when(~is_blank(F.col("text")), scrubber.pieces(F.col("text"), F.col("_hits")))
    placed = found.select(F.coalesce(replaced_spans(pieces), F.array().cast(SPANS)).alias("spans"),
                          valid_entities(F.col("marked"), F.col("text")).alias("marked"))

    def shared(e):
        """Characters of an entity inside replaced spans, which never overlap each other."""
        return F.aggregate("spans", F.lit(0), lambda n, s: n + F.greatest(
            F.lit(0), F.least(e["last"], s["last"]) - F.greatest(e["first"], s["first"])))

    judged = placed.select(F.explode(F.transform("marked", lambda e: F.struct(
        e["label"].alias("label"), (e["last"] - e["first"]).alias("length"), shared(e).alias("covered")))).alias("e")).select("e.*")
    by_label = judged.groupBy("label").agg(
        F.count("*").alias("entities"), F.count_if(F.col("covered") == F.col("length")).alias("removed"),
        F.count_if((F.col("covered") > 0) & (F.col("covered") < F.col("length"))).alias("partly"),
        F.count_if(F.col("covered") == 0).alias("missed"))
    harmless = F.filter("spans", lambda s: ~F.exists("marked", lambda e: (e["first"] < s["last"]) & (s["first"] < e["last"])))
    unknown = F.lit(None).cast("bigint")
    damage = placed.agg(F.coalesce(F.sum(F.size(harmless)), F.lit(0)).cast("bigint").alias("entities")).select(
        F.lit(None).cast("string").alias("label"), "entities", unknown.alias("removed"), unknown.alias("partly"), unknown.alias("missed"))
    return by_label.union(damage)

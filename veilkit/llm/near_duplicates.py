"""Groups of near-duplicate texts: SimHash fingerprints that differ in few bits, linked by ball hashing.

Two fingerprints within distance r meet in the middle: some 64-bit value lies
within r/2 of both. Each fingerprint therefore emits all values of its ball of
half the radius, and fingerprints that share a value are linked. Members of
one value are within r of each other, so linking all of them to the smallest
one loses nothing and never forms the pairs of a large group.

A full ball is large (2,081 values for r = 4), and most fingerprints have no
neighbour. So the same hashing runs first on two thirds of the bits, where at
most two thirds of the differences can fall: balls are small there (132 values
in all), and only fingerprints that meet another one emit their full ball.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilkit.operators.components import checkpointed, connected_components
from veilkit.llm.fingerprints64 import fingerprint_hex, simhash_column

_THIRDS = (range(0, 21), range(21, 42), range(42, 64))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: list[int], radius: int) -> list[int]:
    """All masks over the given bits with at most ``radius`` ones."""
    return [sum(1 << b for b in chosen) for k in range(radius + 1) for chosen in combinations(bits, k)]


def _with_neighbour(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Fingerprints that may have another one within the distance; none that has one is missing."""
    within = max_distance - -(-max_distance // 3)  # differences left when the third with most is dropped
    variants = []
    for dropped in _THIRDS:
        bits = [b for b in range(64) if b not in dropped]
        kept = _signed(sum(1 << b for b in bits))
        variants += [f"struct({kept}L as kept, {_signed(m)}L as flip)" for m in _flips(bits, (within + 1) // 2)]
    meeting = Window.partitionBy("value")
    return (fingerprints.select("fingerprint", F.explode(F.expr(f"array({', '.join(variants)})")).alias("v"))
            .select("fingerprint", F.expr("(fingerprint & v.kept) ^ v.flip").alias("value"))
            .withColumn("alone", F.min("fingerprint").over(meeting) == F.max("fingerprint").over(meeting))
            .where(~F.col("alone")).select("fingerprint").distinct())


def _links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Edges (a, b) between fingerprints within the distance that connect all such pairs."""
    inner, outer = max_distance // 2, (max_distance + 1) // 2
    masks = [f"struct({_signed(m)}L as flip, {str(m.bit_count() <= inner).lower()} as inner)"
             for m in _flips(list(range(64)), outer)]
    # For odd distances the balls of both sides differ by one in radius: the
    # smallest fingerprint of the inner balls is linked to all of the outer ones.
    centre = F.min(F.when(F.col("v.inner"), F.col("fingerprint"))).over(Window.partitionBy("value"))
    return (fingerprints.select("fingerprint", F.explode(F.expr(f"array({', '.join(masks)})")).alias("v"))
            .withColumn("value", F.expr("fingerprint ^ v.flip"))
            .select(F.col("fingerprint").alias("a"), centre.alias("b"))
            .where("a <> b").distinct()
            .where(F.expr(f"bit_count(a ^ b) <= {int(max_distance)}")))


def _components(marked: DataFrame, key: str, max_distance: int) -> DataFrame:
    """(fingerprint, first, component) for each distinct fingerprint, where first is the least key of its rows."""
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min(key).alias("first")))
    near = checkpointed(_with_neighbour(distinct.select("fingerprint"), max_distance))
    groups = connected_components(_links(near, max_distance))
    return distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))


def _check_distance(max_distance: int) -> None:
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6: balls of more than 3 bits are too large")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits (0 to 6); groups are what links connect. Null and
    empty texts, and texts of white space, have fingerprint 0 and are linked
    like others. Repeated rows stay repeated. A document without id keeps a
    null id and takes the group of its fingerprint. An empty table gives an
    empty one.

    Returns:
        doc_id, fingerprint (16 hex digits) and component_id, the smallest id of the group.
    """
    _check_distance(max_distance)
    marked = checkpointed(docs.select(F.col(id_col).alias("doc_id"),
                                      simhash_column(F.col(text_col), shingle_words).alias("fingerprint")))
    of_fingerprint = _components(marked, "doc_id", max_distance)
    least = of_fingerprint.groupBy("component").agg(F.min("first").alias("component_id"))
    named = of_fingerprint.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", fingerprint_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of every near-duplicate group, with all its columns.

    Among texts under one id, the one with the smallest hash stays. Documents
    without id come last, so one of them stays only if no other is in its group.
    """
    _check_distance(max_distance)
    text = F.xxhash64(text_col)
    marked = checkpointed(docs.select(F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), text.alias("text"))
                                      .alias("row"), simhash_column(F.col(text_col), shingle_words).alias("fingerprint")))
    of_id, of_text = "_id_hash", "_text_hash"
    while {of_id, of_text} & set(docs.columns):
        of_id, of_text = "_" + of_id, "_" + of_text
    first = (_components(marked, "row", max_distance).groupBy("component").agg(F.min("first").alias("row"))
             .select(F.xxhash64("row.missing", "row.id").alias(of_id), F.col("row.text").alias(of_text)))
    return (docs.withColumns({of_id: F.xxhash64(F.col(id_col).isNull(), F.col(id_col)), of_text: text})
            .join(first, [of_id, of_text], "left_semi").dropDuplicates([of_id, of_text]).select(*docs.columns))

"""Anonymization of documents kept as JSON text, whose fields vary from one to the next.

A document is read into its leaves: strings and whole numbers, each with its
path of keys and its place in the document. Fields are then classified by their
values like columns are, and only leaves that change travel back to their
document. Everything else in it stays, numbers digit by digit.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilkit.config import EMAIL, FREE_TEXT, NAME, PHONE, PII_KINDS
from veilkit.functions.text import strip_ws
from veilkit.operators import detection
from veilkit.operators.components import checkpointed
from veilkit.operators.sampling import sample_values
from veilkit.operators.scrub import NameIndex, TextScrubber, with_known_name_hits
from veilkit.plans.writer import assert_not_source, write_table

MAX_DEPTH = 400
LEAVES = "array<struct<position: int, path: string, key: string, is_whole: boolean, value: string>>"
_LEAVES = pa.list_(pa.struct([("position", pa.int32()), ("path", pa.string()), ("key", pa.string()), ("is_whole", pa.bool_()),
                              ("value", pa.string())]))
DOC = ["_doc1", "_doc2"]


class Whole(str):
    """A whole number as written."""


class Other(str):
    """Any other number as written."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def parse(body: str | None) -> dict | None:
    """The document, or None unless the text is one JSON object of up to ``MAX_DEPTH`` levels."""
    try:
        found = json.loads(body, parse_int=Whole, parse_float=Other, parse_constant=_no_constant)
        if isinstance(found, dict):
            mapped(found, lambda path, key, leaf: leaf)
            return found
    except (TypeError, ValueError, RecursionError):
        pass
    return None


def mapped(value, change: Callable, path: str = "", key: str = "", depth: int = 0):
    """The document with ``change(path, key, leaf)`` in place of every string and number, in a fixed order.

    Paths join the keys with ``/``, as in a JSON pointer; elements of an array share its path.
    """
    if depth > MAX_DEPTH:
        raise ValueError("too deep")
    if isinstance(value, dict):
        return {k: mapped(v, change, f"{path}/{k.replace('~', '~0').replace('/', '~1')}", k, depth + 1) for k, v in value.items()}
    if isinstance(value, list):
        return [mapped(v, change, path, key, depth + 1) for v in value]
    return change(path, key, value) if isinstance(value, str) else value


def _utf8(text: str) -> str:
    """Text that can be stored: a lone half of a surrogate pair is replaced."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def leaves_of(body: str | None) -> list[dict] | None:
    """Strings and whole numbers of a document; None for one that can't be read."""
    document = parse(body)
    if document is None:
        return None
    found: list[dict] = []

    def note(path, key, leaf):
        if not isinstance(leaf, Other):
            found.append({"position": len(found), "path": _utf8(path), "key": _utf8(key), "is_whole": isinstance(leaf, Whole),
                          "value": _utf8(leaf)})
        return leaf

    mapped(document, note)
    return found


def rewritten(body: str | None, changes: dict[int, str]) -> str | None:
    """The document as text with new values for the leaves at these positions; numbers stay numbers."""
    document = parse(body)
    if document is None:
        return None
    mark, position = uuid.uuid4().hex, iter(range(len(body)))

    def write(path, key, leaf):
        if isinstance(leaf, Other):
            return mark + leaf
        new = changes.get(next(position), str(leaf))
        return mark + new if isinstance(leaf, Whole) else new

    document = mapped(document, write)
    text = json.dumps(document, ensure_ascii=False)
    if re.search("[\ud800-\udfff]", text):
        text = json.dumps(document)
    return re.sub(f'"{mark}([^"]*)"', r"\1", text)


def leaves_column(body: Column) -> Column:
    @F.arrow_udf(LEAVES)
    def leaves(bodies: pa.Array) -> pa.Array:
        return pa.array([leaves_of(b) for b in bodies.to_pylist()], _LEAVES)

    return leaves(body)


def rewritten_column(body: Column, changes: Column) -> Column:
    @F.arrow_udf("string")
    def write(bodies: pa.Array, changes: pa.Array) -> pa.Array:
        return pa.array([rewritten(b, {c["position"]: c["new"] for c in found or []})
                         for b, found in zip(bodies.to_pylist(), changes.to_pylist())], pa.string())

    return write(body, changes)


def classify_fields(leaves: DataFrame, scrubber: TextScrubber, long_text: int = 50) -> DataFrame:
    """(collection, path, kind) of the fields to rewrite.

    Fields are classified like columns, by the last key and up to 100 of their
    values. Others are free text if any of their strings is longer than
    ``long_text``. There can be as many fields as keys, so they stay a table.
    """
    rules = scrubber.rules
    values = leaves.select(F.col("collection").alias("table_name"), F.col("path").alias("column_name"), F.col("key").alias("key_name"),
                           F.lit(True).alias("is_string"), "value")
    kinds = detection.detect(sample_values(values, rules.sample_size, rules.sample_seed, few_fields=False), rules)
    longest = leaves.where("not is_whole").groupBy("collection", "path").agg(F.max(F.length("value")).alias("longest"))
    found = (kinds.select(F.col("table_name").alias("collection"), F.col("column_name").alias("path"), "pii_type")
             .join(longest, ["collection", "path"], "left"))
    kind = F.when(F.col("pii_type") != "none", F.col("pii_type")).when(F.col("longest") > long_text, FREE_TEXT)
    return found.select("collection", "path", kind.alias("kind")).where("kind is not null")


def _new_value(scrubber: TextScrubber) -> Column:
    faker, value = scrubber.faker, F.col("value")
    number = faker.integer_phone(value.try_cast("bigint"), T.LongType()).cast("string")
    return (F.when(F.col("is_whole"), F.when(F.col("kind") == PHONE, number))
            .when(F.col("kind") == NAME, faker.name(value))
            .when(F.col("kind") == EMAIL, faker.email(value))
            .when(F.col("kind") == PHONE, faker.phone(value)))


def anonymize_documents(docs: DataFrame, scrubber: TextScrubber, target: str, id_col: str = "doc_id",
                        collection_col: str = "collection", body_col: str = "body") -> DataFrame:
    """Anonymize JSON documents and write them to ``target/documents``.

    Names, addresses and phone numbers get the fakes that columns give them.
    Free text is scrubbed, with the names of these documents as known names.
    Bodies that are not one JSON object become null; their rows are written as
    they are to ``target/unreadable``. Repeated rows stay repeated.

    Returns:
        The written table: one row per document, with the columns of ``docs``.
    """
    spark, target = docs.sparkSession, target.rstrip("/")
    assert_not_source(spark, target, {"documents": docs})
    given = [F.col(c) for c in (id_col, collection_col, body_col)]
    keyed = docs.withColumns({"_doc1": F.xxhash64(F.lit(1), *given), "_doc2": F.xxhash64(F.lit(2), *given)})
    write_table(keyed.select(*DOC, F.coalesce(F.concat(F.lit("="), collection_col), F.lit("")).alias("collection"),
                             leaves_column(F.col(body_col)).alias("leaves")), f"{target}/_leaves")
    read = spark.read.parquet(f"{target}/_leaves")
    leaves = read.select(*DOC, "collection", F.inline("leaves"))
    marked = leaves.join(checkpointed(classify_fields(leaves, scrubber)), ["collection", "path"])

    names = marked.where(F.col("kind") == NAME).select(strip_ws(F.col("value")).alias("name")).where(F.col("name").rlike(r"\p{L}"))
    index = NameIndex(names.distinct())
    texts = with_known_name_hits(marked.where((F.col("kind") == FREE_TEXT) & ~F.col("is_whole")), ["value"], index)
    changes = texts.select(*DOC, "position", "value", scrubber.scrub(F.col("value"), F.col("_hits")).alias("new")).union(
        marked.where(F.col("kind").isin(*PII_KINDS)).select(*DOC, "position", "value", _new_value(scrubber).alias("new")))
    # a set, as equal rows give equal changes
    by_doc = changes.where("new <> value").groupBy(*DOC).agg(F.collect_set(F.struct("position", "new")).alias("_changes"))
    out = keyed.join(by_doc, DOC, "left").withColumn(body_col, rewritten_column(F.col(body_col), F.col("_changes"))).select(*docs.columns)
    write_table(out, f"{target}/documents")
    index.release()
    unreadable = keyed.join(read.where("leaves is null").select(*DOC).distinct(), DOC, "left_semi").select(*docs.columns)
    write_table(unreadable, f"{target}/unreadable")
    return spark.read.parquet(f"{target}/documents")

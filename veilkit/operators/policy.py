"""Declared column policy: override detection with hand-written column kinds.

Policy rows name a table, a column and a kind (``full_name``, ``email``,
``phone`` or ``free_text``). Names are matched after trimming and
lower-casing; repeated rows count once; rows naming no existing column are
ignored. The policy is tiny, but everything stays a DataFrame join so the same
code serves a policy of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.functions.text import strip_ws

DECLARED_KINDS = {"full_name": "name", "email": "email", "phone": "phone", "free_text": "free_text"}


def normalized_policy(policy: DataFrame) -> DataFrame:
    """(table_key, column_key, declared, kind): trimmed, lower-cased, distinct."""
    mapping = F.create_map(*[x for kv in DECLARED_KINDS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    declared = F.lower(strip_ws(F.col("pii_type")))
    return (policy.select(F.lower(strip_ws(F.col("table_name"))).alias("table_key"),
                          F.lower(strip_ws(F.col("column_name"))).alias("column_key"),
                          declared.alias("declared"))
            .distinct()
            .withColumn("kind", F.element_at(mapping, F.col("declared"))))


def column_frame(spark: SparkSession, anonymizer, flat_only=True, integer_and_string=True) -> DataFrame:
    """Top-level columns of the flat tables (string and integer, or all)."""
    rows = []
    for t in anonymizer.flat_tables() if flat_only else anonymizer.tables:
        if integer_and_string:
            from veilkit.operators.fields import column_fields
            rows += [(t, f.path) for f in column_fields(t, anonymizer.tables[t].schema)]
        else:
            rows += [(t, c) for c in anonymizer.tables[t].columns]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def effective_plan(spark: SparkSession, anonymizer, policy: DataFrame) -> DataFrame:
    """Per column: the declared kind when a policy row matches, else the detected kind.

    Document tables keep their detected nested plan; the policy addresses
    top-level columns.
    """
    cols = column_frame(spark, anonymizer)
    detected = anonymizer.detection().select("table_name", "column_name", "pii_type")
    pol = normalized_policy(policy).where(F.col("kind").isNotNull())
    matched = (cols.join(pol, (F.col("table_name") == F.col("table_key"))
                         & (F.lower(F.col("column_name")) == F.col("column_key")), "left")
               .groupBy("table_name", "column_name").agg(F.min("kind").alias("declared_kind")))
    flat = (matched.join(detected, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.coalesce(F.col("declared_kind"), F.col("pii_type"), F.lit("none")).alias("pii_type"),
                    F.when(F.col("declared_kind").isNotNull(), "policy").otherwise("detected").alias("source")))
    docs = list(anonymizer.document_tables)
    if docs:
        nested = (anonymizer.detection().where(F.col("table_name").isin(*docs))
                  .select("table_name", "column_name", "pii_type", F.lit("detected").alias("source")))
        flat = flat.unionByName(nested)
    return flat


def declared_free_text(anonymizer, table: str) -> set[str]:
    """Columns of ``table`` the policy declares as free text (a small driver-side set)."""
    if anonymizer.policy is None:
        return set()
    if not hasattr(anonymizer, "_declared_text"):
        rows = normalized_policy(anonymizer.policy).where(F.col("kind") == "free_text").collect()
        anonymizer._declared_text = {(r.table_key, r.column_key) for r in rows}
    return {c for c in anonymizer.tables[table].columns if (table, c.lower()) in anonymizer._declared_text}


def policy_detection_diff(spark: SparkSession, anonymizer, policy: DataFrame, text_columns) -> DataFrame:
    """Where the policy and detection disagree, or the policy names a missing column."""
    pol = normalized_policy(policy)
    all_cols = column_frame(spark, anonymizer, integer_and_string=False).withColumn(
        "column_key", F.lower(F.col("column_name")))
    detected = anonymizer.detection().select("table_name", "column_name", F.col("pii_type").alias("detected"))
    text = spark.createDataFrame([(t, c) for t, c in text_columns], "table_name string, column_name string") \
        .withColumn("is_text", F.lit(True))
    j = (pol.join(all_cols, (pol.table_key == all_cols.table_name) & (pol.column_key == all_cols.column_key), "left")
         .drop(all_cols.column_key)
         .join(detected, ["table_name", "column_name"], "left")
         .join(text, ["table_name", "column_name"], "left"))
    exists = F.col("table_name").isNotNull()
    agree = (((F.col("declared") == "email") & (F.col("detected") == "email"))
             | ((F.col("declared") == "phone") & (F.col("detected") == "phone"))
             | ((F.col("declared") == "free_text") & F.coalesce(F.col("is_text"), F.lit(False)))
             | ((F.col("declared") == "full_name") & (F.col("detected") == "name")))
    status = F.when(~exists, "missing").when(agree, "agree").otherwise("differs")
    return j.select(F.col("table_key").alias("table_name"), F.col("column_key").alias("column_name"),
                    "declared", F.when(exists, F.col("detected")).alias("detected"), status.alias("status"))

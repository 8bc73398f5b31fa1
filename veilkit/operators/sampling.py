"""Repeatable samples of distinct values per field, the evidence for detection.

The sample of a field is its ``n`` distinct non-null values with the smallest
keyed 64-bit hash, so it is a pseudo-random choice that does not depend on
row order, partitioning or what the values look like.

Two steps keep the shuffle small at any size: first a sketch estimates how many
distinct values each field has; then only values whose hash lies in the lowest
part of the range, wide enough for about eight times the sample, are
deduplicated and ranked. The estimate errs by a few percent, so that part
always holds the whole sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIELD_KEYS = ["table_name", "column_name"]


def value_hash(value, seed: int):
    return F.xxhash64(F.lit(seed), value)


def sample_values(values: DataFrame, n: int = 100, seed: int = 17, few_fields: bool = True) -> DataFrame:
    """Up to ``n`` distinct values per field with a gapless 1-based ``sample_rank``.

    ``values`` has (table_name, column_name, key_name, is_string, value), one row
    per non-null value; see ``fields.field_values``. ``few_fields`` tells that a
    row per field can be broadcast, as for the columns of tables.
    """
    hashed = values.withColumn("h", value_hash(F.col("value"), seed))
    share = F.least(F.lit(1.0), 8.0 * n / F.approx_count_distinct("h"))
    # one row for each field
    bounds = hashed.groupBy(*FIELD_KEYS).agg((share * 2.0**64 - 2.0**63).alias("bound"))
    picked = (hashed.join(F.broadcast(bounds) if few_fields else bounds, FIELD_KEYS).where("h <= bound")
              .select(*FIELD_KEYS, "key_name", "is_string", "h", "value").distinct())
    by_hash_value = Window.partitionBy(*FIELD_KEYS).orderBy("h", "value")
    return (picked.withColumn("sample_rank", F.row_number().over(by_hash_value))
            .where(F.col("sample_rank") <= n)
            .select(*FIELD_KEYS, "key_name", "is_string", F.col("sample_rank").cast("int"), "value"))

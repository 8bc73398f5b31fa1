"""A stored table that batches are merged into."""

from pyspark.sql import functions as F

from veilkit.plans.upsert import MergedTable


def test_small_batches_rewrite_only_their_buckets(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "t"), buckets=16)
    rows = spark.range(400).select("id", F.lit(2).alias("version"), F.lit("first").alias("value"))
    assert len(table.merge_latest(rows, "id", "version")) == 16
    before = table.state()["folders"]
    batch = spark.createDataFrame([(7, 3, "newer"), (8, 1, "older")], "id long, version int, value string")
    for _ in range(2):  # merging it again changes nothing
        touched = table.merge_latest(batch, "id", "version")
        assert 1 <= len(touched) <= 2
        assert {r.id: r.value for r in table.read().collect()} == {k: "newer" if k == 7 else "first" for k in range(400)}
        assert table.read().count() == 400
    after = table.state()["folders"]
    assert [b for b in before if before[b] != after[b]] == [b for b in before if b in touched]
    assert table.merge_latest(batch.limit(0), "id", "version") == []

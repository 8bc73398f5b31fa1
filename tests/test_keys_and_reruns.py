"""Keys and integer phones survive rewriting, and reruns follow the data, the policy and the secret."""

import pytest
from pyspark.sql import functions as F

from veilkit.operators.fields import leaf_fields
from veilkit.plans import jobs
from veilkit.plans.anonymize import Anonymizer
from veilkit.sources.catalog import DatasetSpec
from veilkit.session import work_root


def test_nine_digit_keys_stay_and_integer_phones_fit(spark):
    df = spark.range(200).select(
        (F.col("id") + 300_000_001).alias("id"), (F.col("id") + 300_000_000).alias("parent_id"),
        (F.lit(2_147_000_000) + F.col("id")).cast("int").alias("telefone"),
        (F.lit(351_937_000_000) + F.col("id")).alias("phone"))
    odd = spark.createDataFrame([(1, None, None, None), (2, 1, -1, 112), (3, 1, 0, 9_223_372_036_854_775_807)],
                                "id long, parent_id long, telefone int, phone long")
    spec = DatasetSpec(schemas={"t": ""}, keys={"t": ("id",)}, references={"t": ("parent_id",)})
    table = df.union(odd)
    a = Anonymizer(spark, {"t": table}, spec, "s", document_tables=())
    out = a.rewrite("t")
    assert out.dtypes == table.dtypes
    got, want = {r.id: r for r in out.collect()}, {r.id: r for r in table.collect()}
    assert {k: r.parent_id for k, r in got.items()} == {k: r.parent_id for k, r in want.items()}
    for k, r in want.items():
        for new, old in ((got[k].telefone, r.telefone), (got[k].phone, r.phone)):
            if old is None or old < 10_000_000:
                assert new == old
            else:
                assert new != old and len(str(new)) == len(str(old))


def test_null_inner_array_keeps_its_siblings(spark):
    df = spark.createDataFrame([([["a", None], None, ["b"]],)], "tags array<array<string>>")
    field, = leaf_fields("t", df.schema)
    assert df.select(field.values()).first()[0] == ["a", None, "b"]
    assert df.selectExpr(field.sql).first()[0] == ["a", None, "b"]


@pytest.fixture
def small_dataset(spark, tmp_path):
    rows = [(k, f"Pessoa{chr(97 + k % 26)} Apelido{chr(97 + k // 26)}", None) for k in range(50)]
    spark.createDataFrame(rows, "id long, customer_name string, contact_email string").withColumn(
        "created_at", F.lit("2024-01-01").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/customers.parquet")
    return str(tmp_path)


def test_reruns_follow_data_and_secret(spark, small_dataset):
    first = jobs.anonymize_customers(spark, small_dataset)
    assert first.count() == 50
    assert jobs.anonymize_customers(spark, small_dataset).inputFiles() == first.inputFiles()
    source = spark.read.parquet(f"{small_dataset}/customers.parquet")
    source.limit(20).withColumn("id", F.col("id") + 1000).write.mode("append").parquet(f"{small_dataset}/customers.parquet")
    assert jobs.anonymize_customers(spark, small_dataset).count() == 70
    before = {r.customer_name for r in first.collect()}
    secret = spark.conf.get("spark.veilkit.secret")
    spark.conf.set("spark.veilkit.secret", "another made-up secret")
    try:
        assert len(before & {r.customer_name for r in jobs.anonymize_customers(spark, small_dataset).collect()}) < 5
    finally:
        spark.conf.set("spark.veilkit.secret", secret)


def test_configured_folder_is_used_itself(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert work_root(spark) == (configured or spark.sparkContext.getCheckpointDir()).rstrip("/")


def test_nested_columns_of_any_table_and_map_values(spark):
    schema = ("id long, owner struct<email string, note string>, visits map<string, struct<email string, seen int>>, "
              "lists array<array<string>>")
    # Made-up addresses; nulls stand at every level.
    data = [(k, (f"ana{k}@mail.test", "x"), {"Porto": (f"rui{k}@mail.test", k), "Faro": None},
             [[f"eva{k}@mail.test", None], None, []]) for k in range(20)] + [(20, None, None, None), (21, (None, None), {}, [])]
    table = spark.createDataFrame(data, schema)
    a = Anonymizer(spark, {"t": table}, DatasetSpec(schemas={"t": ""}, keys={"t": ("id",)}), "s", document_tables=())
    assert a.targets("t") == {"lists[][]": "email", "owner.email": "email", "visits{}.email": "email"}
    out = a.rewrite("t")
    assert out.dtypes == table.dtypes
    text = str(out.collect())
    assert "@mail.test" not in text and text.count("@example.") == 60
    assert out.where("id >= 20").orderBy("id").collect() == table.where("id >= 20").orderBy("id").collect()
    row = out.where("id = 3").first()
    assert row.owner.note == "x" and row.visits["Porto"].seen == 3 and row.visits["Faro"] is None
    assert [None if x is None else len(x) for x in row.lists] == [2, None, 0]


def test_columns_are_classified_once_with_and_without_policy(spark, small_dataset):
    detected = jobs.anonymizer(spark, small_dataset).detection()
    assert jobs.anonymizer(spark, small_dataset, with_policy=True).detection() is detected

"""JDBC round trip through an in-memory embedded Derby database (no server)."""

import uuid

import pytest
from pyspark.sql import functions as F

from veilkit.plans.anonymize import Anonymizer
from veilkit.sources import jdbc

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


@pytest.fixture(scope="module")
def derby(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName(DRIVER)
    conn = jvm.java.sql.DriverManager.getConnection(url)
    st = conn.createStatement()
    st.executeUpdate("CREATE TABLE users (id INT PRIMARY KEY, name VARCHAR(100), email VARCHAR(100))")
    st.executeUpdate("CREATE TABLE plans (id INT PRIMARY KEY, title VARCHAR(200), "
                     "reviewed_by_name VARCHAR(100), description CLOB)")
    # made-up people for the test
    for i, (n, e) in enumerate([("João Silva", "joao@empresa.pt"), ("Maria Santos", "maria@empresa.pt"),
                                ("Pedro Costa", "pedro@empresa.pt")], start=1):
        st.executeUpdate(f"INSERT INTO users VALUES ({i}, '{n}', '{e}')")
    st.executeUpdate("INSERT INTO plans VALUES (1, 'Plano A', 'João Silva', "
                     "'Revisto por João Silva e Maria Santos. Contacto: pedro@empresa.pt')")
    st.executeUpdate("INSERT INTO plans VALUES (2, 'Plano B', 'Maria Santos', NULL)")
    conn.close()
    return url, {"driver": DRIVER}


def test_discovers_tables_and_text_columns(spark, derby):
    url, props = derby
    tables = jdbc.read_jdbc_dataset(spark, url, "APP", props, partition_columns={"users": "ID"}, num_partitions=2)
    assert set(tables) == {"users", "plans"}
    assert tables["users"].rdd.getNumPartitions() == 2
    spec = jdbc.dataset_spec(tables)
    assert spec.text_columns("plans") == ("DESCRIPTION",)
    assert spec.text_columns("users") == ()


def test_anonymize_and_write_back(spark, derby):
    url, props = derby
    tables = jdbc.read_jdbc_dataset(spark, url, "APP", props)
    a = Anonymizer(spark, tables, jdbc.dataset_spec(tables), "s", document_tables=())
    kinds = {(t.table, t.path): t.pii_type for t in a.plan()}
    assert kinds[("users", "NAME")] == "name" and kinds[("users", "EMAIL")] == "email"
    assert kinds[("plans", "REVIEWED_BY_NAME")] == "name"
    out = {t: a.rewrite(t) for t in tables}
    report = jdbc.write_jdbc_dataset(spark, out, url, props, prefix="ANON_")
    assert {r.table_name: r.rows_written for r in report.collect()} == {"users": 3, "plans": 2}
    back = jdbc.read_jdbc_table(spark, url, "ANON_plans", props, "APP")
    users = jdbc.read_jdbc_table(spark, url, "ANON_users", props, "APP")
    fake = {r.ID: r.NAME for r in users.collect()}
    text = back.where(F.col("ID") == 1).first().DESCRIPTION
    assert "João Silva" not in text and fake[1] in text and fake[2] in text
    assert "pedro@empresa.pt" not in text
    assert back.where(F.col("ID") == 2).first().DESCRIPTION is None


def test_write_needs_a_new_target(spark, derby):
    url, props = derby
    tables = jdbc.read_jdbc_dataset(spark, url, "APP", props)
    with pytest.raises(ValueError):
        jdbc.write_jdbc_dataset(spark, {"users": tables["users"]}, url, props)

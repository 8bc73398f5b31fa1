"""Whole-dataset jobs: shapes, consistency, streams against batch, merges."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import duck, rows_of
from veilkit.plans import jobs
from veilkit.plans.anonymize import Anonymizer
from veilkit.sources.catalog import APP_DATASET


def multiset(df):
    return rows_of(df)


@pytest.mark.parametrize("table", ["order_docs", "team_docs"])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_documents_keep_their_shape(spark, request, scale, table):
    root = request.getfixturevalue(scale)
    orig = jobs.tables_of(spark, root, [table])[table]
    out = getattr(jobs, f"anonymize_{table}")(spark, root)
    assert out.schema.simpleString() == orig.schema.simpleString()
    assert out.count() == orig.count()
    if table == "team_docs":
        shape = lambda d: d.select("doc_id", F.size("team").alias("n"), F.col("reviewer").isNull().alias("r"),
                                   F.col("metadata").isNull().alias("m"), F.col("metadata.tags").alias("tags"))
    else:
        shape = lambda d: d.select("doc_id", F.size("lines").alias("n"), F.col("customer").isNull().alias("c"),
                                   F.col("customer.info").isNull().alias("i"), F.col("shipping").isNull().alias("s"),
                                   F.col("lines").alias("lines"), F.col("customer.segment").alias("seg"))
    assert multiset(shape(out)) == multiset(shape(orig))


def test_flat_table_keeps_rows_and_untouched_columns(spark, sf001):
    orig = jobs.tables_of(spark, sf001, ["support_tickets"])["support_tickets"]
    out = jobs.anonymize_support_tickets(spark, sf001)
    keep = ["id", "ticket_subject", "status", "created_at", "updated_at"]
    assert out.columns == orig.columns
    assert multiset(out.select(*keep)) == multiset(orig.select(*keep))
    nulls = lambda d: d.select(*[F.col(c).isNull() for c in d.columns])
    assert multiset(nulls(out)) == multiset(nulls(orig))


def test_pairs_of_keys_and_fakes_read_each_table_once(spark, tmp_path, capsys):
    """The people and their fakes are made up for the test."""
    columns = "id long, customer_name string, contact_email string"
    before = [(1, "Rui Costa", "rui@a.pt"), (1, "Rui Costa", "rui@a.pt"), (None, "Rui Costa", None), (2, " ", "none"), (3, "Eva Reis", "eva@a.pt")]
    after = [(1, "Ivo Melo", "x@b.pt"), (1, "Ivo Melo", "x@b.pt"), (None, "Gil Pinto", None), (2, " ", "none")]
    tables = []
    for name, rows in (("before", before), ("after", after)):
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}")
        tables.append({"customers": spark.read.parquet(f"{tmp_path}/{name}")})
    pairs = jobs._key_value_pairs(Anonymizer(spark, tables[0], APP_DATASET, "s"), tables[1])
    capsys.readouterr()
    pairs.explain()
    assert capsys.readouterr().out.count("FileScan") == 2
    assert Counter(tuple(r) for r in pairs.collect()) == {
        ("name", "Rui Costa", "Ivo Melo"): 2, ("name", "Rui Costa", "Gil Pinto"): 1, ("email", "rui@a.pt", "x@b.pt"): 2}


def test_mapping_has_no_passthrough_and_fakes_differ(spark, sf001):
    m = jobs.pseudonym_mapping(spark, sf001)
    assert m.where(F.col("original") == F.col("pseudonym")).count() == 0
    assert m.where(F.col("pii_type") == "email").where(~F.col("original").contains("@")).count() == 0
    assert m.groupBy("pii_type", "original").count().where("count > 1").count() == 0


def test_collision_free_mapping_is_one_to_one(spark, sf001):
    free = jobs.collision_free_mapping(spark, sf001)
    assert free.groupBy("pii_type", "pseudonym").count().where("count > 1").count() == 0
    base = jobs.pseudonym_mapping(spark, sf001)
    assert free.count() == base.count()


def test_mapping_statistics_shape(spark, sf001):
    rows = jobs.mapping_statistics(spark, sf001).collect()
    per = Counter(r.pii_type for r in rows)
    assert per["name"] == 5 and per["email"] == 3 and per["phone"] == 3


def test_streams_equal_batch(spark, sf001):
    assert multiset(jobs.stream_scrub_ticket_descriptions(spark, sf001)) == multiset(jobs.scrub_text(spark, sf001))
    assert multiset(jobs.stream_anonymize_contacts(spark, sf001)) == multiset(jobs.anonymize_contacts(spark, sf001))


def test_current_tickets_by_stream_upsert_and_batch_agree(spark, sf001):
    a = jobs.anonymizer(spark, sf001)
    current, _ = jobs.current_tickets(a.tables["support_tickets"])
    batch = multiset(a.rewrite("support_tickets", df=current))
    assert multiset(jobs.upsert_anonymized_tickets(spark, sf001)) == batch
    assert multiset(jobs.stream_current_tickets(spark, sf001)) == batch


def test_daily_mentions_stream_matches_sql(spark, sf001):
    got = {r.day: tuple(r)[1:] for r in jobs.stream_daily_pii_mentions(spark, sf001).collect()}
    con = duck(sf001)
    want = con.execute("""
        SELECT CAST(created_at AS DATE) d, count(DISTINCT id) FROM support_tickets
        WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY d""").fetchall()
    assert {d: n for d, n in want} == {d: v[0] for d, v in got.items()}


def test_ingest_quarantines_and_dedups(spark, odd):
    t = jobs.ingest_support_tickets(spark, odd)
    assert t.where(F.col("id").isNull()).count() == 0
    assert t.groupBy("id").count().where("count > 1").count() == 0


def test_write_dataset_round_trip(spark, sf001):
    rows = {r.table_name: r.rows_written for r in jobs.write_dataset(spark, sf001).collect()}
    tables = jobs.tables_of(spark, sf001)
    assert rows == {t: df.count() for t, df in tables.items()}


def test_write_refuses_source(spark, sf001):
    from veilkit.plans.writer import write_dataset
    tables = jobs.tables_of(spark, sf001, ["customers"])
    with pytest.raises(ValueError):
        write_dataset(spark, tables, sf001)


def test_policy_overrides_and_diff(spark, sf001):
    plan = {(r.table_name, r.column_name): (r.pii_type, r.source) for r in jobs.apply_policy(spark, sf001).collect()}
    assert plan[("customers", "customer_name")] == ("name", "policy")
    assert plan[("projects", "notes")] == ("free_text", "policy")
    diff = jobs.policy_detection_diff(spark, sf001).collect()
    assert any(r.status == "missing" and r.detected is None for r in diff)


def test_validate_matches_sql(spark, sf001):
    con = duck(sf001)
    for r in jobs.validate_raw_tables(spark, sf001).collect():
        assert r.schema_ok
        n, = con.execute(f"SELECT count(*) FROM {r.table_name}").fetchone()
        d, = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {r.table_name})").fetchone()
        assert (r.rows, r.repeated_rows) == (n, n - d)


def test_rewrite_does_not_depend_on_partitioning(spark, sf001):
    a = jobs.anonymizer(spark, sf001)
    base = a.tables["support_tickets"]
    first = multiset(a.rewrite("support_tickets", df=base))
    again = multiset(a.rewrite("support_tickets", df=base.repartition(3, "status")))
    assert first == again


def test_same_value_same_fake_across_tables(spark, sf001):
    a = jobs.anonymizer(spark, sf001)
    cust = a.tables["customers"].select(F.col("customer_name").alias("v"), a.faker.name(F.col("customer_name")).alias("f"))
    cont = a.tables["contacts"].select(F.col("pessoa").alias("v"), a.faker.name(F.col("pessoa")).alias("f"))
    joined = cust.join(cont, "v").where(~F.col("v").rlike(r"(?U)^\s*$"))
    assert joined.count() > 0
    assert joined.where(cust.f != cont.f).count() == 0


def test_stopped_run_resumes_without_rewriting(spark, sf001):
    import os
    from veilkit.session import fresh_dir
    a = jobs.anonymizer(spark, sf001)
    target = fresh_dir(spark, "resume")
    a.run(target, only=["customers"])
    local = target.replace("file:", "")
    before = {f: os.path.getmtime(os.path.join(local, "customers", f)) for f in os.listdir(os.path.join(local, "customers"))}
    resumed = sorted(map(tuple, a.run(target).collect()), key=str)
    after = {f: os.path.getmtime(os.path.join(local, "customers", f)) for f in os.listdir(os.path.join(local, "customers"))}
    assert before == after
    whole = sorted(map(tuple, a.run(fresh_dir(spark, "whole")).collect()), key=str)
    assert resumed == whole
    for t in a.tables:
        assert os.path.exists(os.path.join(local, t, "_SUCCESS"))


def test_custom_dataset_run(spark):
    from veilkit.plans.anonymize import Anonymizer
    from veilkit.session import fresh_dir
    from veilkit.sources.catalog import DatasetSpec
    # made-up people and notes for the test
    users = spark.createDataFrame([(1, "João Silva", "joao@empresa.pt"), (2, "Maria Santos", None)],
                                  "id int, full_name string, email string")
    notes = spark.createDataFrame([(1, "Falei com João Silva ontem sobre o contrato da loja."), (2, None)],
                                  "id int, body string")
    tables = {"users": users, "notes": notes}
    spec = DatasetSpec(schemas={t: df.schema.simpleString() for t, df in tables.items()},
                       free_text={"notes": ("body",)})
    target = fresh_dir(spark, "custom")
    report = {(r.table_name, r.column_name, r["pass"]): r.cells
              for r in Anonymizer(spark, tables, spec, "s", document_tables=()).run(target).collect()}
    assert report[("users", "full_name", "structured")] == 2
    assert report[("users", "email", "structured")] == 1
    assert report[("notes", "body", "free_text")] == 1
    out_users = {r.id: r.full_name for r in spark.read.parquet(f"{target}/users").collect()}
    body = spark.read.parquet(f"{target}/notes").where("id = 1").first().body
    assert body == f"Falei com {out_users[1]} ontem sobre o contrato da loja."


def test_daily_mentions_flags_bruteforce(spark, sf001):
    import bruteforce as bf
    a = jobs.anonymizer(spark, sf001)
    flags = {}
    for r in a.tables["support_tickets"].select("id", "created_at", "description").collect():
        if r.id is None or r.created_at is None:
            continue
        key = (r.created_at.date(), r.id)
        t = r.description or ""
        f = (bool(bf.EMAIL.search(t)), bool(bf.PHONE.search(t)), bool(bf.NAME_RUN.search(t)))
        old = flags.get(key, (False, False, False))
        flags[key] = tuple(x or y for x, y in zip(old, f))
    want = {}
    for (day, _), f in flags.items():
        w = want.setdefault(day, [0, 0, 0, 0])
        w[0] += 1
        for i in range(3):
            w[i + 1] += int(f[i])
    got = {r.day: [r.tickets, r.with_email, r.with_phone, r.with_name_run]
           for r in jobs.stream_daily_pii_mentions(spark, sf001).collect()}
    assert got == want

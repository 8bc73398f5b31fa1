"""People and what tells them apart: each job against a plain version of it over whole tables."""

import hashlib
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from helpers import rows_of
from veilkit.operators.components import connected_components
from veilkit.plans import jobs


def plain_identifiers(cell):
    if cell is None:
        return set()
    if "@" in cell:
        return {r.lower() for r in re.split(r"[\s,;<>]+", cell) if r.count("@") == 1 and "." in r.split("@")[1]}
    digits = re.sub("[^0-9]", "", cell)
    return {digits} if len(digits) >= 8 else set()


def plain_subjects(cells, records):
    """identifier: (smallest identifier of its group, size of the group, cells)"""
    counts = Counter(i for c in cells for i in plain_identifiers(c))
    group = {i: {i} for i in counts}
    for record in records:
        ids = set().union(*map(plain_identifiers, record))
        merged = ids.union(*[group.get(i, set()) for i in ids])
        for i in merged:
            group[i] = merged
    return {i: (min(group[i], key=str.encode), len(group[i]), n) for i, n in counts.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_subjects_equal_plain_groups(spark, request, folder):
    root = request.getfixturevalue(folder)
    a = jobs.anonymizer(spark, root)
    wanted = {(t.table, t.path) for t in a.plan() if t.pii_type in ("email", "phone")}
    cells = [v for f in a.fields() if (f.table, f.path) in wanted
             for r in a.tables[f.table].select(f.values().alias("v")).collect() for v in r.v or []]
    records = [tuple(r) for t, columns in jobs.PERSON_RECORDS.items() for r in a.tables[t].select(*columns).collect()]
    found = {r.identifier: (r.subject, r.group_size, r.cells) for r in jobs.resolve_data_subjects(spark, root).collect()}
    assert found == plain_subjects(cells, records)


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([("a", "a"), (None, "b")], "a string, b string")).count() == 0


def plain_fold(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"\s+", " ", bare.lower())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_missed_variants_equal_a_plain_search(spark, request, folder):
    root = request.getfixturevalue(folder)
    a = jobs.anonymizer(spark, root)
    names = [r.name for r in a.dictionary().collect()]
    finders = [bf.email_finder, bf.phone_finder, bf.known_finder(names), bf.new_name_finder]
    folded = {f for f in map(plain_fold, names) if len(f.split()) > 1}
    first_letters = defaultdict(list)
    for f in sorted(folded, key=lambda f: -len(f)):
        first_letters[f[0]].append(f)
    mentions, cells = Counter(), Counter()
    for table in a.tables:
        for column in a.text_columns(table):
            for (text,) in a.tables[table].select(column).where(f"{column} IS NOT NULL").collect():
                # a replaced span is one character here that no name has, a letter if the span ends in one
                pieces = [p if isinstance(p, str) else "".join("﷐" if not c.isalnum() else "Ϣ" for c in (p[2][0], p[2][-1]))
                          for p in bf.pieces(text, finders)]
                whole, at, found = plain_fold("".join(pieces)), 0, Counter()
                while at < len(whole):
                    hit = next((f for f in first_letters[whole[at]] if whole.startswith(f, at) and not whole[at - 1:at].isalnum()
                                and not whole[at + len(f):at + len(f) + 1].isalnum()), None)
                    at += len(hit) if hit else 1
                    if hit:
                        found[hit] += 1
                for name, n in found.items():
                    mentions[table, column, name] += n
                    cells[table, column, name] += 1
    got = {(r.table_name, r.column_name, r.name): (r.mentions, r.cells) for r in jobs.missed_name_variants(spark, root).collect()}
    assert mentions and got == {k: (n, cells[k]) for k, n in mentions.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_singling_out_equals_plain_counts(spark, request, folder):
    root = request.getfixturevalue(folder)
    left = {"customers": ["created_at"], "employees": ["department", "created_at"], "articles": ["title", "published_at"],
            "support_tickets": ["ticket_subject", "status", "created_at", "updated_at"], "projects": ["project_name", "created_at"],
            "contacts": ["created_at"], "reviews": ["product_name", "rating", "created_at"]}
    kinds = {(r.table_name, r.column_name) for r in jobs.classify_columns(spark, root).collect() if r.pii_type != "none"}
    expected = {}
    for table, columns in left.items():
        columns = [c for c in columns if (table, c) not in kinds]
        groups = defaultdict(set)
        for r in jobs.tables_of(spark, root, [table])[table].select("id", *columns).collect():
            groups[tuple(v.date() if hasattr(v, "date") else v for v in r[1:])].add(r.id)
        alone = set().union(*[ids for ids in groups.values() if len(ids) == 1])
        expected[table] = (len(set().union(*groups.values())), len(groups), min(map(len, groups.values())), len(alone))
    assert {r[0]: tuple(r)[1:] for r in jobs.singling_out_risk(spark, root).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_located_data_equal_a_plain_search(spark, request, folder):
    root = request.getfixturevalue(folder)
    a = jobs.anonymizer(spark, root)
    subject = {r.identifier: r.subject for r in jobs.resolve_data_subjects(spark, root).collect()}
    read = {(t.table, t.path) for t in a.plan() if t.pii_type in ("email", "phone")}
    expected = Counter()
    for table, df in a.tables.items():
        for f in a.fields():
            if f.table == table and (table, f.path) in read:
                for key, values in df.select(df.columns[0], f.values()).collect():
                    for i in (i for v in values or [] for i in plain_identifiers(v)):
                        expected[subject[i], table, f.path, key and str(key)] += 1
        for column in a.text_columns(table):
            if (table, column) not in read:
                for key, text in df.select(df.columns[0], column).where(f"{column} IS NOT NULL").collect():
                    for p in bf.pieces(text, [bf.email_finder, bf.phone_finder]):
                        found = p if isinstance(p, str) else p[2].lower() if p[0] == "email" else re.sub("[^0-9]", "", p[2])
                        if not isinstance(p, str) and found in subject:
                            expected[subject[found], table, column, key and str(key)] += 1
    got = {tuple(r)[:4]: r.hits for r in jobs.locate_subject_data(spark, root).collect()}
    assert got == expected and {k[0] for k in got} == set(subject.values())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_extracted_copy_has_all_records_of_the_chosen_people(spark, request, folder, monkeypatch):
    root = request.getfixturevalue(folder)
    a = jobs.anonymizer(spark, root)
    chosen = {s for (s,) in jobs.resolve_data_subjects(spark, root).select("subject").distinct().collect()
              if hashlib.sha256(s.encode()).hexdigest().startswith("0")}
    free_text = {(t, c) for t in a.tables for c in a.text_columns(t)}
    read = {(t.table, t.path) for t in a.plan() if t.pii_type in ("email", "phone")}
    keys = {(r.table_name, r.row_key): False for r in jobs.locate_subject_data(spark, root).collect()
            if r.subject in chosen and ((r.table_name, r.path) not in free_text or (r.table_name, r.path) in read)}
    customers = {r.id for r in a.tables["customers"].select("id").collect()}
    for r in a.tables["order_docs"].select("doc_id", "customer_id").collect():
        if ("order_docs", str(r.doc_id)) in keys and r.customer_id in customers:
            keys.setdefault(("customers", str(r.customer_id)), True)
    rows = Counter((t, k and str(k)) for t, df in a.tables.items() for (k,) in df.select(df.columns[0]).collect())
    written = {}
    write = jobs.write_tables
    monkeypatch.setattr(jobs, "write_tables", lambda s, t, target, **more: (written.update(target=target), write(s, t, target, **more))[1])
    got = {(r.table_name, r.row_key): (r.rows_taken, r.by_reference) for r in jobs.extract_test_copy(spark, root).collect()}
    assert got == {k: (rows[k], by_reference) for k, by_reference in keys.items()}
    whole = jobs.anonymized_dataset(spark, root, with_policy=False)
    for table, df in a.tables.items():
        copy = spark.read.parquet(f"{written['target']}/{table}")
        assert copy.schema == df.schema
        wanted = [k for t, k in got if t == table]
        first = whole[table][df.columns[0]].cast("string")
        assert rows_of(copy) == rows_of(whole[table].where(first.isin([k for k in wanted if k]) | (first.isNull() if None in wanted else F.lit(False))))

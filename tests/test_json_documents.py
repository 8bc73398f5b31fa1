"""Documents kept as JSON text. All people and documents written here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from veilkit.functions.fakes import Faker
from veilkit.operators.scrub import TextScrubber
from veilkit.plans import jobs
from veilkit.plans.json_documents import MAX_DEPTH, anonymize_documents, leaves_of, rewritten

NOTE = "Firmina Rebordosa called about the invoice that she had not received until today."


def shape(value):
    if isinstance(value, dict):
        return {k: shape(v) for k, v in value.items()}
    if isinstance(value, list):
        return [shape(v) for v in value]
    return type(value).__name__


@pytest.fixture(scope="module")
def scrubber():
    return TextScrubber(Faker("s"))


def test_every_kind_of_leaf(spark, scrubber, tmp_path):
    person = {"owner_name": "Firmina Rebordosa", "mail": "firmina@lojas.example", "tels": [["912345678"], None, [912345678, 17, 1.50]]}
    body = {"a/b": [{"owner": person}, {"owner": {}}], "note": {"pt": NOTE, "en": ["short", NOTE]}, "sum": 1.10, "ok": True, "none": None}
    docs = [("1", "c", json.dumps(body)), ("1", "c", json.dumps(body)), ("2", None, json.dumps({"owner_name": "Firmina Rebordosa"})),
            ("3", "c", "[1]"), ("4", "c", None), ("5", "c", json.dumps(body)[:-5]), ("6", "c", '{"x": NaN}'), ("7", "c", "{}")]
    df = spark.createDataFrame(docs, "doc_id string, collection string, body string")
    rows = anonymize_documents(df, scrubber, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d[0] for d in docs)
    out = {r.doc_id: r.body and json.loads(r.body) for r in rows}
    assert [out[k] for k in "34567"] == [None] * 4 + [{}]
    assert sorted(r.doc_id for r in spark.read.parquet(f"{tmp_path}/unreadable").collect()) == list("3456")

    faker = scrubber.faker
    name, mail, tel = spark.range(1).select(*[f(F.lit(v)) for f, v in (
        (faker.name, "Firmina Rebordosa"), (faker.email, "firmina@lojas.example"), (faker.phone, "912345678"))]).first()
    new = {"owner_name": name, "mail": mail, "tels": [[tel], None, [int(tel), 17, 1.5]]}
    note = NOTE.replace("Firmina Rebordosa", name)
    assert out["1"] == body | {"a/b": [{"owner": new}, {"owner": {}}], "note": {"pt": note, "en": [body["note"]["en"][0], note]}}
    assert out["2"] == {"owner_name": name}


def test_numbers_and_odd_text_stay_as_written():
    body = '{"n": 1.10, "e": 1E400, "big": 123456789012345678901234567890, "s": "\\ud800 \\u00e9", "t": "x"}'
    position = next(x["position"] for x in leaves_of(body) if x["path"] == "/t")
    out = rewritten(body, {position: "new"})
    assert all(part in out for part in ("1.10", "1E400", "123456789012345678901234567890", '"new"'))
    assert json.loads(out)["s"] == "\ud800 é"
    assert leaves_of("[" * 5 + "]" * 5) is None and leaves_of('{"a":' * (MAX_DEPTH + 5) + "1" + "}" * (MAX_DEPTH + 5)) is None


def test_no_documents(spark, scrubber, tmp_path):
    assert anonymize_documents(spark.createDataFrame([], "doc_id string, collection string, body string"), scrubber, str(tmp_path)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_export_keeps_every_shape_and_loses_every_name(spark, request, folder):
    root = request.getfixturevalue(folder)
    before = spark.read.parquet(f"{root}/doc_export.parquet").collect()
    after = {(r.doc_id, r.collection): r.body for r in jobs.anonymize_document_export(spark, root).collect()}
    assert len(before) == len(after)
    for r in before:
        new = after[r.doc_id, r.collection]
        try:
            old = json.loads(r.body or "")
        except ValueError:
            assert new is None
            continue
        new = json.loads(new)
        assert shape(old) == shape(new)
        for path in (("pessoa",), ("responsavel",), ("requester", "nome"), ("customer", "info", "full_name")):
            for key in path:
                old, new = (x.get(key) if isinstance(x, dict) else None for x in (old, new))
            if r.collection and isinstance(old, str) and old.strip():
                assert old != new
            old, new = json.loads(r.body), json.loads(after[r.doc_id, r.collection])

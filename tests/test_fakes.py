"""Pseudonym properties: stable, different from the input, well formed, layout kept."""

import hashlib
import hmac
import re

import pytest
from pyspark.sql import functions as F

from veilkit.functions.fakes import Faker
from veilkit.functions.keyed_hash import Secret
from veilkit.plans import jobs


@pytest.fixture(scope="module")
def faker():
    return Faker("unit-secret")


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("o")).first().o


def test_hmac_matches_python(spark):
    s = Secret("unit-secret")
    vals = ["João Silva", "", "a@b.pt", "ç€🙂"]
    got = [r.h for r in spark.createDataFrame([(v,) for v in vals], "v string")
           .select(s.hmac_hex(F.col("v")).alias("h")).collect()]
    want = [hmac.new(b"unit-secret", v.encode(), hashlib.sha256).hexdigest() for v in vals]
    assert got == want


def test_long_secret_is_hashed_first(spark):
    key = "k" * 100
    s = Secret(key)
    got = spark.createDataFrame([("x",)], "v string").select(s.hmac_hex(F.col("v")).alias("h")).first().h
    assert got == hmac.new(key.encode(), b"x", hashlib.sha256).hexdigest()


def test_empty_secret_is_refused():
    with pytest.raises(ValueError):
        Secret("")


def test_name_is_stable_changed_and_distinct(spark, faker):
    a1 = one(spark, "João Silva", faker.name)
    a2 = one(spark, "João Silva", faker.name)
    b = one(spark, "Maria Santos", faker.name)
    assert a1 == a2 and a1 != "João Silva" and a1 != b
    assert re.fullmatch(r"[^\W\d_]+( [^\W\d_]+){1,3}", a1)


def test_name_key_is_exact(spark, faker):
    assert one(spark, "ANA X", faker.name) != one(spark, "Ana X", faker.name)
    assert one(spark, " Ana X", faker.name) != one(spark, "Ana X", faker.name)


@pytest.mark.parametrize("value", [None, "", "   ", "\t\n"])
def test_blank_names_pass_through(spark, faker, value):
    assert one(spark, value, faker.name) == value


def test_email_form_and_trimmed_key(spark, faker):
    e = one(spark, "joao@empresa.pt", faker.email)
    assert e != "joao@empresa.pt" and e.count("@") == 1
    local, domain = e.split("@")
    assert re.fullmatch(r"[a-z0-9._]+", local) and "." in domain
    assert one(spark, "  joao@empresa.pt\t", faker.email) == e


@pytest.mark.parametrize("value", [None, "", "notanemail", "  x at y  "])
def test_non_addresses_pass_through(spark, faker, value):
    assert one(spark, value, faker.email) == value


@pytest.mark.parametrize("original,shape", [
    ("+351912345678", r"\+\d{12}"),
    ("912345678", r"\d{9}"),
    ("+351 912 345 678", r"\+\d{3} \d{3} \d{3} \d{3}"),
    ("912 345 678", r"\d{3} \d{3} \d{3}"),
    ("+351-912-345-678", r"\+\d{3}-\d{3}-\d{3}-\d{3}"),
    ("912-345-678", r"\d{3}-\d{3}-\d{3}"),
    ("(21) 91234-5678", r"\d{3} \d{3} \d{3}"),
    ("12 345 678", r"\d{8}"),
    ("+55 12", None),
])
def test_phone_layouts(spark, faker, original, shape):
    out = one(spark, original, faker.phone)
    if shape is None:
        assert out == original.strip()
    else:
        assert re.fullmatch(shape, out), out
        assert out != original and out[out.startswith("+"):][0] != "0"


@pytest.mark.parametrize("value,expected", [(None, None), ("", ""), ("123", "123"), ("  123  ", "123"),
                                            ("   ", ""), ("ext. 123", "ext. 123")])
def test_short_phones_pass_through_trimmed(spark, faker, value, expected):
    assert one(spark, value, faker.phone) == expected


def test_same_phone_key_same_fake(spark, faker):
    assert one(spark, " 912345678 ", faker.phone) == one(spark, "912345678", faker.phone)


def test_secret_changes_fakes(spark):
    assert one(spark, "João Silva", Faker("a").name) != one(spark, "João Silva", Faker("b").name)


def test_redraw_salt_gives_another_fake(spark, faker):
    base = one(spark, "João Silva", lambda c: faker.name_for_key(c))
    salted = one(spark, "João Silva", lambda c: faker.name_for_key(c, F.lit(1)))
    assert base != salted


def test_many_names_rarely_share_a_fake(spark, faker):
    names = spark.range(1_000_000).select(faker.name(F.concat(F.lit("Pessoa "), "id")).alias("fake"))
    assert names.distinct().count() > 998_000


def test_locales_use_their_own_names(spark, sf0001):
    rows = jobs.anonymize_customers_by_locale(spark, sf0001).collect()
    fakes = {}
    originals = {r.id: r for r in jobs.tables_of(spark, sf0001)["customers"].collect()}
    for r in rows:
        old = originals[r.id].customer_name
        if old is None or not old.strip():
            assert r.customer_name == old
        else:
            fakes.setdefault(r.locale, {})[old] = r.customer_name
    assert set(fakes) == {"pt_PT", "pt_BR", "es_ES", "en_US"} and len(rows) == 4 * len(originals)
    assert all(re.fullmatch("[A-Za-z ]+", f) for f in fakes["en_US"].values())
    assert not any(re.search("[ãõç]", f.lower()) for f in fakes["es_ES"].values())
    for one_locale in fakes:
        for other in fakes:
            if one_locale < other:
                assert sum(fakes[one_locale][k] != fakes[other][k] for k in fakes[other]) >= 0.9 * len(fakes[other])
    whole = {(r.id, r.customer_name, r.contact_email) for r in jobs.anonymize_customers(spark, sf0001).collect()}
    assert {(r.id, r.customer_name, r.contact_email) for r in rows if r.locale == "pt_PT"} == whole


def test_digits_of_a_phone_number_are_drawn_once(spark):
    plan = spark.range(1).select(Faker("s").phone(F.col("id").cast("string")).alias("fake"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("conv(") == 4

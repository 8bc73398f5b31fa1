"""Column classification on small tables built in the test."""

import pytest

from veilkit.plans.anonymize import Anonymizer
from veilkit.sources.catalog import DatasetSpec

# Made up for the tests, in the layouts and with the dirt that person fields have.
NAMES = ["Teodora Vilaverde", "Amâncio Quintal", "  Firmina  Rebordosa ", "Ezequiel Torneiro", "LIBÓRIA SEABRA", "n/a"]
EMAILS = ["teodora@quintal.example", "a.rebordosa@mail.test", "ezequiel+x@lojas.example", "-"]
PHONES = ["+351937001254", "(21) 93700-1254", "937-001-254", "+55 937 001 254"]


def detect(spark, columns: dict[str, list]):
    schema = ", ".join(f"{c} string" for c in columns)
    n = max(len(v) for v in columns.values())
    rows = [tuple(v[i] if i < len(v) else None for v in columns.values()) for i in range(n)]
    df = spark.createDataFrame(rows, schema)
    a = Anonymizer(spark, {"t": df}, DatasetSpec(schemas={"t": ""}), "s", document_tables=())
    return {r.column_name: (r.pii_type, r.rule) for r in a.detection().collect()}


@pytest.mark.parametrize("column, values, kind, rule", [
    ("owner_nombre", NAMES, "name", "keyword"), ("Autor", NAMES, "name", "keyword"), ("col_a", NAMES, "name", "content"),
    ("work_email", EMAILS, "email", "keyword"), ("requester_correio", EMAILS, "email", "keyword"),
    ("col_b", EMAILS, "email", "content"), ("telefone", PHONES, "phone", "keyword"),
    ("origin_number", PHONES, "phone", "keyword"), ("col_c", PHONES, "phone", "content"),
    ("status", ["open", "CLOSED", " pending"], "none", "none"), ("stock", ["7", "12", "480"], "none", "none"),
])
def test_kind_and_rule_of_a_column(spark, column, values, kind, rule):
    assert detect(spark, {column: values})[column] == (kind, rule)


def test_exclusion_beats_keyword(spark):
    assert detect(spark, {"user_id": NAMES})["user_id"][0] == "none"


def test_null_only_column_is_not_classified(spark):
    got = detect(spark, {"customer_name": [None, None], "other": ["x", "y"]})
    assert "customer_name" not in got


def test_thresholds_are_strict(spark):
    # exactly half of the distinct values are addresses: not an email column
    assert detect(spark, {"field": ["a@b.pt", "c@d.pt", "x", "y"]})["field"][0] == "none"


def test_email_test_is_anchored_and_untrimmed(spark):
    got = detect(spark, {"field": [" a@b.pt", " c@d.pt", " e@f.pt"]})
    assert got["field"][0] == "none"


def test_sample_is_bounded_and_repeatable(spark):
    from veilkit.operators.fields import column_fields, field_values
    from veilkit.operators.sampling import sample_values
    df = spark.range(5000).selectExpr("cast(id as string) as v")
    vals = field_values({"t": df}, column_fields("t", df.schema))
    s1 = sorted(r.value for r in sample_values(vals, 100).collect())
    s2 = sorted(r.value for r in sample_values(vals.repartition(7), 100).collect())
    assert len(s1) == 100 and s1 == s2
    ranks = sorted(r.sample_rank for r in sample_values(vals, 100).collect())
    assert ranks == list(range(1, 101))


def test_entity_vote_can_veto_the_heuristic(spark):
    from pyspark.sql import functions as F
    from veilkit.operators import detection as det
    from veilkit.operators.fields import column_fields, field_values
    from veilkit.operators.sampling import sample_values
    # made-up place names that look like person names to the heuristic
    df = spark.createDataFrame([(x,) for x in ["Serra Azul", "Vale Fundo", "Monte Alto"]], "field string")
    samples = sample_values(field_values({"t": df}, column_fields("t", df.schema)))
    assert det.detect(samples).first().pii_type == "name"
    places = det.detect(samples, entity_vote=lambda v: F.when(v.isNotNull(), F.lit(0))).first()
    assert places.pii_type == "none"
    unknown = det.detect(samples, entity_vote=lambda v: F.lit(None).cast("int")).first()
    assert unknown.pii_type == "name"

"""Ready-made jobs over an application dataset stored as Parquet under one folder.

Every function takes ``(spark, root)``: the session and the folder holding the
tables. Jobs that rewrite data write to a new folder under the session's
shared work folder (``spark.checkpoint.dir``) and return what they wrote, read
back. The secret comes from ``spark.veilkit.secret``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilkit.config import DEFAULT_RULES, EMAIL, NAME, PHONE
from veilkit.functions.fakes import Faker
from veilkit.functions.locale_words import LOCALES
from veilkit.functions.text import strip_ws
from veilkit.operators import detection as det
from veilkit.operators import inventory, mapping, policy, reports, review, subjects
from veilkit.operators.components import checkpointed
from veilkit.operators.fields import Field, column_fields, field_values, leaf_fields, spread, union_all
from veilkit.operators.scrub import ALL_KINDS, KNOWN_NAME, NEW_NAME, TEXT_KEY_COLS, TextScrubber, text_key, with_known_name_hits
from veilkit.plans import json_documents
from veilkit.plans.anonymize import Anonymizer
from veilkit.plans.writer import folder_state
from veilkit.plans.writer import write_dataset as write_tables
from veilkit.session import fresh_dir, log, secret_fingerprint, session_secret, work_dir
from veilkit.sources.catalog import APP_DATASET, APP_SCHEMAS, CALL_LOG, DOCUMENT_TABLES, FLAT_TABLES
from veilkit.sources.parquet import list_tables, read_config_table, read_dataset

_CACHE: dict = {}

TICKET_KEY = "id"
TICKET_VERSION = "updated_at"

# Person columns of the application and their kinds, for the pass-through report.
KNOWN_PERSON_COLUMNS = {
    ("customers", "customer_name"): NAME, ("employees", "full_name"): NAME,
    ("support_tickets", "requester_nome"): NAME, ("support_tickets", "assigned_to_person"): NAME,
    ("contacts", "pessoa"): NAME, ("reviews", "reviewer"): NAME,
    ("customers", "contact_email"): EMAIL, ("employees", "work_email"): EMAIL,
    ("employees", "personal_mail"): EMAIL, ("support_tickets", "requester_correio"): EMAIL,
    ("contacts", "mail"): EMAIL, ("contacts", "telefone"): PHONE,
}


# -- shared set-up -------------------------------------------------------------------------

def tables_of(spark: SparkSession, root: str, only=None) -> dict[str, DataFrame]:
    return read_dataset(spark, root, APP_DATASET, only)


def flat_tables(spark, root):
    return tables_of(spark, root, FLAT_TABLES)


def anonymizer(spark: SparkSession, root: str, with_policy: bool = False) -> Anonymizer:
    """The dataset's anonymizer; its detection plan is computed once per session and state of the data."""
    secret = session_secret(spark)
    key = (spark.sparkContext.applicationId, root, secret_fingerprint(secret), with_policy, folder_state(spark, root))
    a = _CACHE.get(key)
    if a is None:
        pol = read_config_table(spark, root, "column_policy") if with_policy else None
        detected = anonymizer(spark, root) if with_policy else None
        a = Anonymizer(spark, detected.tables if detected else tables_of(spark, root), APP_DATASET, secret, DEFAULT_RULES,
                       DOCUMENT_TABLES, policy=pol, detected_by=detected)
        _CACHE[key] = a
    return a


def _target(spark, root, mode: str) -> str:
    """Output folder of a run: another one whenever the data, the policy, the rules or the secret change."""
    tag = secret_fingerprint("|".join([session_secret(spark), root, folder_state(spark, root), repr(DEFAULT_RULES),
                                       repr(APP_DATASET)]))
    return work_dir(spark, "anonymized", f"{mode}-{tag}")


def text_columns_of(a: Anonymizer) -> dict[str, list[str]]:
    return {t: a.text_columns(t) for t in a.tables}


def anonymize_customers_by_locale(spark: SparkSession, root: str) -> DataFrame:
    """The customers table once for each locale, with names usual in that country, from one scan."""
    customers = tables_of(spark, root, ["customers"])["customers"]
    fakers = {locale: Faker(session_secret(spark), locale, DEFAULT_RULES.min_phone_digits) for locale in LOCALES}
    copies = F.array(*[F.struct(F.lit(locale).alias("locale"), f.name(F.col("customer_name")).alias("customer_name"),
                                f.email(F.col("contact_email")).alias("contact_email"))
                       for locale, f in fakers.items()])
    return customers.select("id", "created_at", F.explode(copies).alias("copy")).select(
        "copy.locale", "id", "copy.customer_name", "copy.contact_email", "created_at")


def pseudonymize_integer_phones(spark: SparkSession, root: str) -> DataFrame:
    """The call log with its integer phone numbers replaced by fakes of equal length."""
    calls = {"calls": spark.read.parquet(f"{root}/calls.parquet")}
    return Anonymizer(spark, calls, CALL_LOG, session_secret(spark), DEFAULT_RULES, ()).rewrite("calls")


# -- scans and inventories -------------------------------------------------------------------

def scan_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Every data table of the dataset, found by listing the folder, with its row count.

    Names of other tables in the folder are logged, so that a new one is not overlooked.
    """
    others = [t for t in list_tables(spark, root) if t not in APP_SCHEMAS and t not in APP_DATASET.config_tables]
    if others:
        log.warning("tables in %s that the dataset does not declare: %s", root, ", ".join(others))
    return inventory.row_counts(spark, tables_of(spark, root))


def column_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory.column_inventory(spark, tables_of(spark, root), APP_DATASET)


def sample_columns(spark: SparkSession, root: str) -> DataFrame:
    """Up to 100 distinct non-null values of each string or integer column of the flat tables."""
    a = anonymizer(spark, root)
    return a.samples(flat=True, nested=False).select("table_name", "column_name", "sample_rank", "value")


def preview_tables(spark: SparkSession, root: str) -> DataFrame:
    return inventory.preview_tables(spark, flat_tables(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return inventory.column_profile(spark, flat_tables(spark, root))


def approx_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return inventory.approx_column_cardinality(spark, flat_tables(spark, root))


# -- detection -----------------------------------------------------------------------------

def _flat_detection(spark, root) -> DataFrame:
    a = anonymizer(spark, root)
    return a.detection().where(F.col("table_name").isin(*a.flat_tables()))


def detect_email_columns(spark: SparkSession, root: str) -> DataFrame:
    return _flat_detection(spark, root).select(
        "table_name", "column_name", F.col("email_kw").alias("by_keyword"),
        F.col("email_ratio").alias("content_ratio"), "is_email")


def detect_phone_columns(spark: SparkSession, root: str) -> DataFrame:
    return _flat_detection(spark, root).select(
        "table_name", "column_name", F.col("phone_kw").alias("by_keyword"),
        F.col("phone_ratio").alias("content_ratio"), "is_phone")


def detect_name_columns(spark: SparkSession, root: str) -> DataFrame:
    return _flat_detection(spark, root).select(
        "table_name", "column_name", "excluded", F.col("name_kw").alias("by_keyword"), "vote_ratio", "is_name")


def classify_columns(spark: SparkSession, root: str) -> DataFrame:
    return _flat_detection(spark, root).select("table_name", "column_name", "pii_type", "rule")


def detect_columns_sampled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Kind of each column from all its values, and how often the sample leads to the same one."""
    a = anonymizer(spark, root)
    shares = det.exact_shares(field_values(a.tables, [f for f in a.fields(nested=False) if not f.nested]), a.rules)
    exact = det.decide(shares, a.rules).select("table_name", "column_name", "pii_type")
    sampled = classify_columns(spark, root).select("table_name", "column_name", F.col("pii_type").alias("sample_pii_type"))
    both = shares.join(exact, ["table_name", "column_name"]).join(sampled, ["table_name", "column_name"], "left")
    share = F.avg((F.col("pii_type") == F.col("sample_pii_type")).cast("double")).over(Window.partitionBy(F.lit(0)))
    return both.select("table_name", "column_name", "distinct_values", "email_ratio", "phone_ratio",
                       F.col("vote_ratio").alias("name_ratio"), "pii_type", "sample_pii_type", share.alias("match_share"))


def classify_by_column_name(spark: SparkSession, root: str) -> DataFrame:
    tables = tables_of(spark, root)
    meta = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns],
                                 "table_name string, column_name string")
    return det.classify_by_name(meta)


def profile_name_likeness(spark: SparkSession, root: str) -> DataFrame:
    tables = flat_tables(spark, root)
    flds = [f for t, df in tables.items() for f in column_fields(t, df.schema) if f.is_string]
    likeness = det.exact_shares(field_values(tables, flds))
    cols = spark.createDataFrame([(f.table, f.path) for f in flds], "table_name string, column_name string")
    return (cols.join(likeness, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
                    F.coalesce(F.col("name_like"), F.lit(0)).cast("bigint").alias("name_like"))
            .withColumn("share", F.when(F.col("distinct_values") > 0,
                                        F.col("name_like") / F.col("distinct_values"))))


def detect_nested_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every string leaf of the document tables as a path, with its value count and kind."""
    a = anonymizer(spark, root)
    docs = [t for t in a.document_tables]
    flds = [f for t in docs for f in leaf_fields(t, a.tables[t].schema)]
    paths = spark.createDataFrame([(f.table, f.path) for f in flds], "table_name string, column_name string")
    counts = (field_values(a.tables, flds).groupBy("table_name", "column_name")
              .agg(F.count(F.lit(1)).alias("non_null")))
    kinds = a.detection().where(F.col("table_name").isin(*docs)).select("table_name", "column_name", "pii_type")
    return (paths.join(counts, ["table_name", "column_name"], "left")
            .join(kinds, ["table_name", "column_name"], "left")
            .select("table_name", F.col("column_name").alias("path"),
                    F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
                    F.coalesce(F.col("pii_type"), F.lit("none")).alias("pii_type")))


def apply_policy(spark: SparkSession, root: str) -> DataFrame:
    a = anonymizer(spark, root)
    pol = read_config_table(spark, root, "column_policy")
    return policy.effective_plan(spark, a, pol).where(F.col("table_name").isin(*a.flat_tables()))


def policy_detection_diff(spark: SparkSession, root: str) -> DataFrame:
    a = anonymizer(spark, root)
    pol = read_config_table(spark, root, "column_policy")
    text = [(t, c) for t, cols in text_columns_of(a).items() for c in cols]
    return policy.policy_detection_diff(spark, a, pol, text)


# -- column pseudonyms -------------------------------------------------------------------------

def pseudonymize_names(spark: SparkSession, root: str) -> DataFrame:
    a = anonymizer(spark, root)
    return a.tables["customers"].select("id", a.faker.name(F.col("customer_name")).alias("customer_name"))


def pseudonymize_emails(spark: SparkSession, root: str) -> DataFrame:
    a = anonymizer(spark, root)
    return a.tables["customers"].select("id", a.faker.email(F.col("contact_email")).alias("contact_email"))


def pseudonymize_phones(spark: SparkSession, root: str) -> DataFrame:
    a = anonymizer(spark, root)
    return a.tables["contacts"].select("id", a.faker.phone(F.col("telefone")).alias("telefone"))


def email_list_pseudonymize(spark: SparkSession, root: str) -> DataFrame:
    a = anonymizer(spark, root)
    c = F.col("collaborator_emails")
    return a.tables["projects"].select("id", a.scrubber.scrub(c, kinds=(EMAIL,)).alias("collaborator_emails"))


def pseudonym_mapping(spark: SparkSession, root: str) -> DataFrame:
    return mapping.pseudonym_mapping(anonymizer(spark, root))


def collision_free_mapping(spark: SparkSession, root: str) -> DataFrame:
    a = anonymizer(spark, root)
    return mapping.collision_free(mapping.pseudonym_mapping(a), a.faker)


def pseudonym_collisions(spark: SparkSession, root: str) -> DataFrame:
    return mapping.collisions(mapping.pseudonym_mapping(anonymizer(spark, root)))


def mapping_statistics(spark: SparkSession, root: str) -> DataFrame:
    return mapping.statistics(mapping.pseudonym_mapping(anonymizer(spark, root)))


def name_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return anonymizer(spark, root).dictionary()


# -- free text -----------------------------------------------------------------------------

def _scrubbed_tickets(a: Anonymizer, kinds) -> DataFrame:
    tickets, hits = a.tables["support_tickets"], None
    if KNOWN_NAME in kinds:
        tickets, hits = with_known_name_hits(tickets, ["description"], a.known_names()), F.col("_hits")
    else:
        tickets = spread(tickets)
    return tickets.select("id", "updated_at", a.scrubber.scrub(F.col("description"), hits, kinds).alias("description"))


def scrub_text_emails(spark: SparkSession, root: str) -> DataFrame:
    return _scrubbed_tickets(anonymizer(spark, root), (EMAIL,))


def scrub_text_phones(spark: SparkSession, root: str) -> DataFrame:
    return _scrubbed_tickets(anonymizer(spark, root), (PHONE,))


def scrub_new_names(spark: SparkSession, root: str) -> DataFrame:
    return _scrubbed_tickets(anonymizer(spark, root), (NEW_NAME,))


def scrub_known_names(spark: SparkSession, root: str) -> DataFrame:
    return _scrubbed_tickets(anonymizer(spark, root), (KNOWN_NAME,))


def scrub_text(spark: SparkSession, root: str) -> DataFrame:
    return _scrubbed_tickets(anonymizer(spark, root), ALL_KINDS)


def _text_cells_with_hits(a: Anonymizer) -> DataFrame:
    cells = reports.text_cells(a.tables, text_columns_of(a))
    return with_known_name_hits(cells, ["text"], a.known_names())


def known_name_mentions(spark: SparkSession, root: str) -> DataFrame:
    a = anonymizer(spark, root)
    return reports.known_name_mentions(_text_cells_with_hits(a))


def top_new_name_candidates(spark: SparkSession, root: str) -> DataFrame:
    a = anonymizer(spark, root)
    return reports.new_name_candidates(_text_cells_with_hits(a), a.scrubber, a.dictionary())


def text_pii_density(spark: SparkSession, root: str) -> DataFrame:
    a = anonymizer(spark, root)
    return reports.text_pii_density(reports.text_cells(a.tables, text_columns_of(a)), a.rules)


def approx_pii_share_sampled(spark: SparkSession, root: str) -> DataFrame:
    a = anonymizer(spark, root)
    cells = reports.text_cells(a.tables, text_columns_of(a))
    t = F.col("text")
    exact = cells.groupBy("table_name", "column_name").agg(
        F.count_if(t.isNotNull() & ~t.rlike(r"(?U)^\s*$")).alias("cells"))
    return reports.sampled_pii_share(cells, exact, a.rules)


def phone_layout_profile(spark: SparkSession, root: str) -> DataFrame:
    tables = tables_of(spark, root, ["contacts", "reviews", "order_docs"])
    v = F.col("value")
    parts = [
        tables["contacts"].select(F.lit("contacts.telefone").alias("source"), F.col("telefone").alias("value")),
        tables["reviews"].select(F.lit("reviews.reviewer_contact").alias("source"),
                                 F.col("reviewer_contact").alias("value")).where(~v.contains("@")),
        tables["order_docs"].select(F.lit("order_docs.customer.info.phone").alias("source"),
                                    F.col("customer.info.phone").alias("value")),
        tables["order_docs"].select(F.lit("order_docs.shipping.phone").alias("source"),
                                    F.col("shipping.phone").alias("value")),
    ]
    return reports.phone_layout_profile(union_all(parts))


def malformed_value_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.malformed_value_report(tables_of(spark, root), KNOWN_PERSON_COLUMNS)


def flatten_team_members(spark: SparkSession, root: str) -> DataFrame:
    docs = tables_of(spark, root, ["team_docs"])["team_docs"]
    return docs.select("doc_id", F.posexplode("team").alias("pos", "m")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("m.member_name").alias("member_name"), F.col("m.member_email").alias("member_email"),
        F.col("m.role").alias("role"))


# -- people ------------------------------------------------------------------------------------

# Records that describe one person, each with the fields that may identify them.
PERSON_RECORDS = {"contacts": ["mail", "telefone"], "employees": ["work_email", "personal_mail"],
                  "order_docs": ["customer.info.email", "customer.info.phone"]}


def _identifier_fields(a: Anonymizer) -> list[Field]:
    kinds = {(t.table, t.path) for t in a.plan() if t.pii_type in (EMAIL, PHONE)}
    return [f for f in a.fields() if (f.table, f.path) in kinds]


def resolve_data_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Every address and phone number of the dataset with the person it belongs to."""
    a = anonymizer(spark, root)
    fields = _identifier_fields(a)
    kinds = {(f.table, f.path) for f in fields}
    linked = [a.tables[t].select(F.array(*[F.col(c) for c in columns if (t, c) in kinds]).cast("array<string>").alias("values"))
              for t, columns in PERSON_RECORDS.items() if t in a.tables]
    return subjects.group_by_subject(field_values(a.tables, fields), union_all(linked))


def locate_subject_data(spark: SparkSession, root: str) -> DataFrame:
    """Every record that holds a person's addresses or phone numbers, to answer access and erasure requests.

    Columns, document fields and free text are searched. Free text gives hits
    for known identifiers only; it adds none and connects nobody.
    """
    a = anonymizer(spark, root)
    fields = _identifier_fields(a)
    read = {(f.table, f.path) for f in fields}
    texts = {t: [c for c in columns if (t, c) not in read] for t, columns in text_columns_of(a).items()}
    places = subjects.identifier_places(a.tables, fields, texts, a.scrubber)
    return subjects.locate_subjects(places, resolve_data_subjects(spark, root))


def extract_test_copy(spark: SparkSession, root: str) -> DataFrame:
    """A small anonymized copy of the dataset: a sixteenth of the people with all their records.

    People are chosen by a hash, so every run takes the same ones. All versions
    of a record go together, and customers that a taken order refers to come
    along. The copy has every table, empty ones too, and is written to a new
    folder under the work folder.

    Returns:
        table_name, row_key (the record's first column), rows_taken, and
        by_reference, which tells that only an order led to the record.
    """
    a = anonymizer(spark, root)
    places = subjects.identifier_places(a.tables, _identifier_fields(a), {}, a.scrubber)
    people = resolve_data_subjects(spark, root).where(F.sha2("subject", 256).startswith("0"))
    chosen = checkpointed(subjects.locate_subjects(places, people).select("table_name", "row_key").distinct()
                          .withColumn("by_reference", F.lit(False)))

    def taken(table, keys):
        rows = a.tables[table]
        keys = keys.where(F.col("table_name") == table).select(F.col("row_key").alias("_key"), "by_reference")
        return rows.join(keys, rows[rows.columns[0]].cast("string").eqNullSafe(F.col("_key")))

    if {"order_docs", "customers"} <= a.tables.keys():
        referred = taken("order_docs", chosen).where("customer_id IS NOT NULL").select(
            F.lit("customers").alias("table_name"), F.col("customer_id").cast("string").alias("row_key"), F.lit(True).alias("by_reference"))
        chosen = checkpointed(chosen.union(referred).groupBy("table_name", "row_key").agg(F.min("by_reference").alias("by_reference")))
    parts = {t: taken(t, chosen) for t in a.tables}
    copy = {t: a.rewrite(t, df=parts[t].select(*df.columns)) for t, df in a.tables.items()}
    write_tables(spark, copy, fresh_dir(spark, "test_copy"), sources=a.tables)
    return union_all([rows.groupBy(F.lit(t).alias("table_name"), F.col("_key").alias("row_key"), "by_reference")
                      .agg(F.count("*").alias("rows_taken")) for t, rows in parts.items()]).select(
        "table_name", "row_key", "rows_taken", "by_reference")


def scrub_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data scrubbing removes from reviewed texts, what it misses and what it damages."""
    a = anonymizer(spark, root)
    return review.scrub_quality(spark.read.parquet(f"{root}/annotated_texts.parquet"), a.known_names(), a.scrubber)


def missed_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Known people whose names scrubbing leaves in free text because they are written differently."""
    a = anonymizer(spark, root)
    return subjects.missed_variants(reports.text_cells(a.tables, text_columns_of(a)), a.dictionary(), a.known_names(), a.scrubber)


def singling_out_risk(spark: SparkSession, root: str) -> DataFrame:
    """Records of each flat table that the columns left untouched by anonymization still single out."""
    a = anonymizer(spark, root)
    tables = {t: a.tables[t] for t in a.flat_tables()}
    columns = {t: [c for c in df.columns if c != "id" and c not in a.rewritten_columns(t)] for t, df in tables.items()}
    return subjects.singling_out(tables, columns)


def anonymize_document_export(spark: SparkSession, root: str) -> DataFrame:
    """The document store's dump with personal data replaced in every field, whatever its depth."""
    docs = spark.read.parquet(f"{root}/doc_export.parquet").select("doc_id", "collection", "body")
    scrubber = TextScrubber(Faker(session_secret(spark), DEFAULT_RULES.locale, DEFAULT_RULES.min_phone_digits))
    return json_documents.anonymize_documents(docs, scrubber, fresh_dir(spark, "anonymized", "document_export"))


# -- whole-table rewrites ---------------------------------------------------------------------

def anonymized_dataset(spark: SparkSession, root: str, with_policy: bool = True) -> dict[str, DataFrame]:
    """Run both passes (resuming finished tables) and read the written tables back."""
    a = anonymizer(spark, root, with_policy)
    target = _target(spark, root, "policy" if with_policy else "both")
    a.run(target)
    return {t: spark.read.parquet(f"{target}/{t}") for t in a.tables}


def anonymize_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    a = anonymizer(spark, root)
    target = _target(spark, root, "both")
    a.run(target, only=[table])
    return spark.read.parquet(f"{target}/{table}")


def anonymize_customers(spark: SparkSession, root: str) -> DataFrame:
    return anonymize_table(spark, root, "customers")


def anonymize_employees(spark: SparkSession, root: str) -> DataFrame:
    return anonymize_table(spark, root, "employees")


def anonymize_articles(spark: SparkSession, root: str) -> DataFrame:
    return anonymize_table(spark, root, "articles")


def anonymize_support_tickets(spark: SparkSession, root: str) -> DataFrame:
    return anonymize_table(spark, root, "support_tickets")


def anonymize_projects(spark: SparkSession, root: str) -> DataFrame:
    return anonymize_table(spark, root, "projects")


def anonymize_contacts(spark: SparkSession, root: str) -> DataFrame:
    return anonymize_table(spark, root, "contacts")


def anonymize_reviews(spark: SparkSession, root: str) -> DataFrame:
    return anonymize_table(spark, root, "reviews")


def anonymize_order_docs(spark: SparkSession, root: str) -> DataFrame:
    return anonymize_table(spark, root, "order_docs")


def anonymize_team_docs(spark: SparkSession, root: str) -> DataFrame:
    return anonymize_table(spark, root, "team_docs")


def anonymize_structured(spark: SparkSession, root: str) -> DataFrame:
    """First pass only: classified columns rewritten and written; cells per classified column."""
    a = anonymizer(spark, root)
    report = a.run(_target(spark, root, "structured"), passes="structured")
    kinds = spark.createDataFrame([(t.table, t.path, t.pii_type) for t in a.plan()],
                                  "table_name string, column_name string, pii_type string")
    return (report.where(F.col("table_name").isNotNull())
            .join(kinds, ["table_name", "column_name"])
            .select("table_name", "column_name", "pii_type", "cells"))


def anonymize_free_text(spark: SparkSession, root: str) -> DataFrame:
    """Second pass: cells of each free-text column that it changes after the first pass.

    Both passes are one rewrite, so the written tables hold the changes of both.
    """
    report = change_report(spark, root)
    return report.where((F.col("pass") == "free_text") & F.col("table_name").isNotNull()).select(
        "table_name", "column_name", F.col("cells").alias("changed_cells"))


def anonymize_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Both passes with the declared column policy; returns the change report."""
    a = anonymizer(spark, root, with_policy=True)
    return a.run(_target(spark, root, "policy"))


def change_report(spark: SparkSession, root: str) -> DataFrame:
    """Cells processed per column in each pass, with per-pass totals (detected plan)."""
    a = anonymizer(spark, root)
    return a.run(_target(spark, root, "both"))


def write_dataset(spark: SparkSession, root: str) -> DataFrame:
    tables = tables_of(spark, root)
    return write_tables(spark, tables, work_dir(spark, "written", secret_fingerprint(root)))


# -- checks on the anonymized copy ------------------------------------------------------------

def _aligned(orig: DataFrame, out: DataFrame, keys: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Original and output rows paired by key, null keys included, and position within the key."""
    w = Window.partitionBy(*keys).orderBy(*keys)
    o = orig.withColumn("_pos", F.row_number().over(w))
    n = out.select(*[F.col(c).alias("__out__" + c) for c in out.columns])
    n = n.withColumn("_out_pos", F.row_number().over(Window.partitionBy(*["__out__" + k for k in keys]).orderBy(F.lit(0))))
    on = F.col("_pos") == F.col("_out_pos")
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col("__out__" + k))
    return o.join(n, on, how)


def schema_preservation_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each column kept its place and type, and how many of its cells differ.

    A row that only one side has counts as a changed cell in every column.
    """
    a = anonymizer(spark, root, with_policy=True)
    outs = anonymized_dataset(spark, root)
    return union_all([_column_changes(t, orig, outs[t], APP_DATASET.keys[t]) for t, orig in a.tables.items()])


def _column_changes(table: str, orig: DataFrame, out: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    places = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(out.schema.fields)}
    alone = F.col("_pos").isNull() | F.col("_out_pos").isNull()
    counts = []
    for i, f in enumerate(orig.schema.fields):
        place, kind = places.get(f.name, (None, None))
        same = (place, kind) == (i, f.dataType.simpleString())
        before, after = F.col(f.name), F.col("__out__" + f.name)
        if kind != f.dataType.simpleString():
            before, after = before.cast("string"), after.cast("string")
        changed = F.lit(True) if kind is None else alone | ~before.eqNullSafe(after)
        counts.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(same).alias("same_type"),
                               F.count_if(changed).cast("bigint").alias("changed_cells")))
    return _aligned(orig, out, keys, "full").agg(F.array(*counts).alias("a")).select(
        F.lit(table).alias("table_name"), F.inline("a"))


def _cells_before_and_after(orig: DataFrame, out: DataFrame, keys: tuple[str, ...], fields: list[Field]) -> DataFrame:
    """(place of the field, old, new) for every value of these fields, with rows paired by key and position within the key.

    Both tables go through one exchange by key, and only the values of the fields are taken along.
    """
    def side(df, is_new):
        return df.select(F.struct(*keys).alias("key"), F.lit(is_new).alias("is_new"), F.array(*[f.values() for f in fields]).alias("cells"))

    in_key = F.row_number().over(Window.partitionBy("key", "is_new").orderBy(F.lit(0)))
    rows = side(orig, False).union(side(out, True)).repartition("key").withColumn("in_key", in_key).groupBy("key", "in_key").agg(
        *[F.first(F.when(F.col("is_new") == is_new, F.col("cells")), ignorenulls=True).alias(name) for name, is_new in (("old", False), ("new", True))])
    return (rows.where("old IS NOT NULL AND new IS NOT NULL").select(F.posexplode(F.arrays_zip("old", "new")).alias("field", "c"))
            .select("field", F.explode(F.arrays_zip("c.old", "c.new")).alias("c")).select("field", "c.old", "c.new"))


def _key_value_pairs(a: Anonymizer, outs: dict[str, DataFrame]) -> DataFrame:
    """(pii_type, key, new) for every replaced classified cell (flat and nested)."""
    frames = []
    for t, orig in a.tables.items():
        targets, text = a.targets(t), a.text_columns(t)
        fields = [f for f in {f.path: f for f in a.fields() if f.table == t}.values() if f.path in targets]
        if not fields:
            continue
        cells = _cells_before_and_after(orig, outs[t], APP_DATASET.keys[t], fields)
        kinds, is_text = (F.array(*[F.lit(v) for v in values])[F.col("field")]
                          for values in ([targets[f.path] for f in fields], [f.path in text for f in fields]))
        frames.append(cells.select(kinds.alias("pii_type"), is_text.alias("is_text"), "old", "new"))
    kind, old, new = F.col("pii_type"), F.col("old"), F.col("new")
    key = F.coalesce(*[F.when(kind == k, a.faker.key_for_kind(k, old)) for k in (NAME, EMAIL, PHONE)])
    # a cell with several addresses is rewritten address by address
    keys, fakes = (F.regexp_extract_all(c, F.lit("(?U)" + a.rules.email_pattern), F.lit(0)) for c in (old, new))
    cells = union_all(frames).select("pii_type", "old", "new", key.alias("key"), (
        F.col("is_text") & (kind == EMAIL) & a._long_or_multi(EMAIL, old)).alias("as_text"))
    pairs = F.when(F.col("as_text"), F.arrays_zip(keys.alias("key"), fakes.alias("new"))).when(
        F.col("key").isNotNull(), F.array(F.struct("key", "new")))
    return cells.select("pii_type", F.explode(pairs).alias("p")).select("pii_type", "p.key", "p.new")


def consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Each original key must have received exactly one fake across the whole output."""
    a = anonymizer(spark, root, with_policy=True)
    outs = anonymized_dataset(spark, root)
    pairs = _key_value_pairs(a, outs)
    per_key = (pairs.select("pii_type", "key", "new").distinct().groupBy("pii_type", "key")
               .agg(F.count(F.lit(1)).alias("fakes")))
    return per_key.groupBy("pii_type").agg(
        F.count(F.lit(1)).alias("originals"), F.max("fakes").cast("bigint").alias("fakes_per_original_max"),
        F.count_if(F.col("fakes") > 1).alias("violations"))


def residual_pii_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the anonymized output that still hold an original key or a known name."""
    a = anonymizer(spark, root)
    outs = anonymized_dataset(spark, root)
    maps = mapping.mapping_keys(a)
    originals = maps.select(F.col("original").alias("value")).distinct()
    cells = []
    for t, out in outs.items():
        flds = [f for f in a.fields() if f.table == t and f.top in a.rewritten_columns(t)]
        if flds:
            v = field_values(outs, flds).select("table_name", F.col("column_name").alias("path"), "value")
            top = F.regexp_extract(F.col("path"), r"^[^.\[{]+", 0)
            cells.append(v.select("table_name", top.alias("column_name"), "value"))
    cells = union_all(cells).persist()  # read more than once
    values = cells.distinct()
    # from here on a cell goes by the content key of its value, so that long texts are not shuffled with every test
    cell, value = ["table_name", "column_name", *TEXT_KEY_COLS], F.col("value")
    found = F.concat(F.array(strip_ws(value)), *[F.regexp_extract_all(value, F.lit("(?U)" + p), F.lit(0))
                                                 for p in (a.rules.email_pattern, a.rules.phone_pattern)])
    original_hits = (values.select("table_name", "column_name", *text_key(["value"]), F.explode(found).alias("_k"))
                     .join(originals.withColumnRenamed("value", "_k"), "_k", "left_semi").select(*cell))
    name_hits = with_known_name_hits(values, ["value"], a.known_names()).where(F.col("_hits").isNotNull()).where(
        F.exists(a.scrubber.pieces(value, F.col("_hits"), (KNOWN_NAME,)), lambda p: p["kind"].isNotNull())).select(*cell)
    counts = (cells.select("table_name", "column_name", *text_key(["value"]))
              .join(original_hits.unionByName(name_hits).distinct(), cell, "left_semi")
              .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("leaked_cells")))
    cols = spark.createDataFrame(
        [(t, c) for t in a.tables for c in sorted(a.rewritten_columns(t))],
        "table_name string, column_name string")
    result = cols.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce(F.col("leaked_cells"), F.lit(0)).cast("bigint").alias("leaked_cells"))
    rows = result.collect()
    cells.unpersist()
    return spark.createDataFrame(rows, result.schema)


def cross_table_links_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys shared by same-kind columns of different tables, before and after anonymization."""
    a = anonymizer(spark, root)
    outs = anonymized_dataset(spark, root)
    flat = [t for t in a.plan() if not t.nested and t.table in a.flat_tables()]

    def keys(tables):
        frames = [tables[t.table].select(F.lit(t.pii_type).alias("pii_type"),
                                         F.lit(f"{t.table}.{t.path}").alias("col"),
                                         a.faker.key_for_kind(t.pii_type, F.col(t.path).cast("string")).alias("key"))
                  for t in flat]
        return union_all(frames).where(F.col("key").isNotNull()).distinct()

    def shared(k, name):
        left = k.select("pii_type", F.col("col").alias("left_column"), "key")
        right = k.select("pii_type", F.col("col").alias("right_column"), "key")
        return (left.join(right, ["pii_type", "key"])
                .where(F.col("left_column") < F.col("right_column"))
                .where(F.split("left_column", r"\.")[0] != F.split("right_column", r"\.")[0])
                .groupBy("left_column", "right_column", "pii_type").agg(F.count(F.lit(1)).alias(name)))

    cols = [(f"{t.table}.{t.path}", t.pii_type) for t in flat]
    pairs = spark.createDataFrame(
        [(l, r, k) for l, k in cols for r, k2 in cols if k == k2 and l < r and l.split(".")[0] != r.split(".")[0]],
        "left_column string, right_column string, pii_type string")
    return (pairs.join(shared(keys(a.tables), "shared_before"), ["left_column", "right_column", "pii_type"], "left")
            .join(shared(keys(outs), "shared_after"), ["left_column", "right_column", "pii_type"], "left")
            .select("left_column", "right_column", "pii_type",
                    F.coalesce(F.col("shared_before"), F.lit(0)).cast("bigint").alias("shared_before"),
                    F.coalesce(F.col("shared_after"), F.lit(0)).cast("bigint").alias("shared_after")))


# -- arrival checks and ingest ----------------------------------------------------------------

def validate_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    from veilkit.sources.catalog import APP_CONFIG_SCHEMAS
    found = list_tables(spark, root)
    documented = {**APP_SCHEMAS, **APP_CONFIG_SCHEMAS}
    frames = []
    for name, ddl in documented.items():
        if name not in found:
            continue
        expected = T.DataType.fromDDL(ddl)
        frames.append(reports.validate_table(name, spark.read.parquet(found[name]), expected))
    return union_all(frames)


def _checked(df: DataFrame, table: str) -> DataFrame:
    expected = T.DataType.fromDDL(APP_SCHEMAS[table])
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise ValueError(f"{table}: schema {got} differs from the documented {want}")
    return df


def current_tickets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current version per ticket id, quarantined rows with a null id or update time)."""
    bad = F.col(TICKET_KEY).isNull() | F.col(TICKET_VERSION).isNull()
    return reports.latest_versions(df.where(~bad), TICKET_KEY, TICKET_VERSION), df.where(bad)


def ingest_support_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each ticket; rows without id or update time go to quarantine."""
    raw = _checked(tables_of(spark, root, ["support_tickets"])["support_tickets"], "support_tickets")
    current, quarantine = current_tickets(raw)
    quarantine.write.mode("overwrite").parquet(work_dir(spark, "quarantine", secret_fingerprint(root), "support_tickets"))
    return current


def ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews once each: exact repeats dropped, rows without id quarantined."""
    raw = _checked(tables_of(spark, root, ["reviews"])["reviews"], "reviews")
    raw.where(F.col("id").isNull()).write.mode("overwrite").parquet(
        work_dir(spark, "quarantine", secret_fingerprint(root), "reviews"))
    return raw.where(F.col("id").isNotNull()).distinct()


def upsert_anonymized_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Anonymized current tickets up to a cutoff, then a newer batch merged in by id."""
    from veilkit.plans.upsert import MergedTable
    a = anonymizer(spark, root)
    raw = a.tables["support_tickets"]
    cutoff = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    target = MergedTable(spark, _target(spark, root, "current_tickets"))
    before, _ = current_tickets(raw.where(F.col(TICKET_VERSION) < cutoff))
    target.merge_latest(a.rewrite("support_tickets", df=before), TICKET_KEY, TICKET_VERSION)
    batch, _ = current_tickets(raw.where(F.col(TICKET_VERSION) >= cutoff))
    target.merge_latest(a.rewrite("support_tickets", df=batch), TICKET_KEY, TICKET_VERSION)
    return target.read()


def incremental_anonymize_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The anonymized ticket export, extended by runs of up to twelve months until none is pending.

    The copy is kept as tickets arrive; another secret, rule or column plan starts a new one.
    """
    from veilkit.plans.incremental import MonthlyTable
    a = anonymizer(spark, root)
    tag = secret_fingerprint("|".join([session_secret(spark), root, repr(DEFAULT_RULES), repr(APP_DATASET), repr(a.plan())]))
    copy = MonthlyTable(a, "support_tickets", TICKET_VERSION, [TICKET_KEY, TICKET_VERSION],
                        work_dir(spark, "anonymized", f"monthly-{tag}", "support_tickets"))
    while copy.run():
        pass
    return copy.read()


# -- streams ----------------------------------------------------------------------------------

def _stream_dirs(spark, name):
    base = fresh_dir(spark, "streams", name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_scrub_ticket_descriptions(spark: SparkSession, root: str) -> DataFrame:
    from veilkit.streaming import jobs as sj
    a = anonymizer(spark, root)
    target, ckpt = _stream_dirs(spark, "scrub_descriptions")
    return sj.scrub_descriptions_stream(spark, a, sj.table_location(spark, root, "support_tickets"), target, ckpt)


def stream_anonymize_contacts(spark: SparkSession, root: str) -> DataFrame:
    from veilkit.streaming import jobs as sj
    a = anonymizer(spark, root)
    target, ckpt = _stream_dirs(spark, "contacts")
    return sj.anonymize_stream(spark, a, "contacts", sj.table_location(spark, root, "contacts"), target, ckpt)


def stream_current_tickets(spark: SparkSession, root: str) -> DataFrame:
    from veilkit.streaming import jobs as sj
    a = anonymizer(spark, root)
    target, ckpt = _stream_dirs(spark, "current_tickets")
    return sj.current_tickets_stream(spark, a, sj.table_location(spark, root, "support_tickets"), target, ckpt)


def stream_daily_pii_mentions(spark: SparkSession, root: str) -> DataFrame:
    from veilkit.streaming import jobs as sj
    a = anonymizer(spark, root)
    target, ckpt = _stream_dirs(spark, "daily_mentions")
    return sj.daily_mentions_stream(spark, a, sj.table_location(spark, root, "support_tickets"), target, ckpt)

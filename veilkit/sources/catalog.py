"""The application database this library anonymizes by default.

A Parquet folder does not say which strings are short fields (``VARCHAR``) and
which are free text (``TEXT``), nor which of its tables belong to the
application, so the documented schema of the application is declared here. A
different database is described by passing another ``DatasetSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DatasetSpec:
    """Documented shape of a dataset: its tables, their schemas and free-text columns."""

    schemas: dict[str, str]
    free_text: dict[str, tuple[str, ...]] = field(default_factory=dict)
    config_tables: tuple[str, ...] = ()
    keys: dict[str, tuple[str, ...]] = field(default_factory=dict)
    # Columns that hold keys of other rows.
    references: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def key_columns(self, table: str) -> set[str]:
        """Columns that are never rewritten: the table's keys and its references to other rows."""
        return {*self.keys.get(table, ()), *self.references.get(table, ())}

    def is_member(self, table: str) -> bool:
        return table in self.schemas

    def text_columns(self, table: str) -> tuple[str, ...]:
        return self.free_text.get(table, ())


APP_SCHEMAS = {
    "customers": "id bigint, customer_name string, contact_email string, created_at timestamp_ntz",
    "employees": "id bigint, full_name string, work_email string, personal_mail string, "
                 "department string, created_at timestamp_ntz",
    "articles": "id bigint, title string, author_name string, content string, reviewer_email string, "
                "published_at timestamp_ntz",
    "support_tickets": "id bigint, ticket_subject string, requester_nome string, requester_correio string, "
                       "assigned_to_person string, description string, status string, created_at timestamp_ntz, "
                       "updated_at timestamp_ntz",
    "projects": "id bigint, project_name string, owner_nombre string, collaborator_emails string, "
                "notes string, created_at timestamp_ntz",
    "contacts": "id bigint, pessoa string, mail string, telefone string, observacoes string, "
                "created_at timestamp_ntz",
    "reviews": "id bigint, product_name string, reviewer string, review_text string, "
               "reviewer_contact string, rating int, created_at timestamp_ntz",
    "order_docs": "doc_id string, customer_id bigint, "
                  "customer struct<info:struct<full_name:string,email:string,phone:string>,segment:string>, "
                  "shipping struct<recipient:string,phone:string,city:string>, "
                  "lines array<struct<sku:string,qty:int,unit_price:double>>, notes string, "
                  "created_at timestamp_ntz",
    "team_docs": "doc_id string, project_name string, reviewer struct<name:string,email:string>, "
                 "team array<struct<member_name:string,member_email:string,role:string>>, "
                 "metadata struct<hired_by:string,tags:array<string>>, created_at timestamp_ntz",
}

APP_FREE_TEXT = {
    "articles": ("content",),
    "support_tickets": ("description",),
    "projects": ("collaborator_emails", "notes"),
    "contacts": ("observacoes",),
    "reviews": ("review_text",),
    "order_docs": ("notes",),
}

APP_CONFIG_SCHEMAS = {
    "column_policy": "table_name string, column_name string, pii_type string, strategy string",
}

# Keys that align an input row with its anonymized copy.
APP_KEYS = {
    "customers": ("id",),
    "employees": ("id",),
    "articles": ("id",),
    "support_tickets": ("id", "updated_at"),
    "projects": ("id",),
    "contacts": ("id",),
    "reviews": ("id",),
    "order_docs": ("doc_id",),
    "team_docs": ("doc_id",),
}

APP_DATASET = DatasetSpec(
    schemas=APP_SCHEMAS,
    free_text=APP_FREE_TEXT,
    config_tables=tuple(APP_CONFIG_SCHEMAS),
    keys=APP_KEYS,
    references={"order_docs": ("customer_id",)},
)

# The telephone exchange's call log, a system beside the application database.
CALL_LOG = DatasetSpec(
    schemas={"calls": "id bigint, transfer_of bigint, origin_number bigint, destino int, duration_s int, "
                      "started_at timestamp_ntz"},
    keys={"calls": ("id",)},
    references={"calls": ("transfer_of",)},
)

# Tables with only top-level scalar columns.
FLAT_TABLES = ("customers", "employees", "articles", "support_tickets", "projects", "contacts", "reviews")
# Document tables with nested structs and arrays.
DOCUMENT_TABLES = ("order_docs", "team_docs")

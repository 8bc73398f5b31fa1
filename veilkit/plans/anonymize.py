"""Whole-dataset anonymization: detect, plan, rewrite and write every table.

The job runs in three stages:

1. **Detect.** One sampling job over every field of every table, one aggregate
   for all tests. The result, one row per field, is collected to the driver as
   the rewrite plan (its size is the number of columns, not of rows).
2. **Dictionary.** Distinct trimmed values of every name field, read from the
   original tables before any rewrite, kept for the run only.
3. **Rewrite.** Per table one projection: name, email and phone columns get
   their fakes, free-text columns are scrubbed, nested leaves are rewritten in
   place. The only exchange is the known-name join of text columns.

Each table is written to its own folder under the target. A finished table
has Spark's ``_SUCCESS`` marker and a small report file; a rerun skips such
tables, so a stopped run resumes where it left off. Mappings are never
written: fakes are recomputed from the secret.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilkit.config import DEFAULT_RULES, EMAIL, NAME, PHONE, PII_KINDS, Rules
from veilkit.functions.fakes import Faker
from veilkit.functions.text import strip_ws, words
from veilkit.operators import detection as det
from veilkit.operators.fields import INTEGER_TYPES, column_fields, field_values, leaf_fields, spread
from veilkit.operators.nested import leaf_count, rewrite
from veilkit.operators.sampling import sample_values
from veilkit.operators.scrub import NameIndex, TextScrubber, with_known_name_hits
from veilkit.plans.writer import assert_not_source, is_complete, read_small_text, write_small_text, write_table
from veilkit.sources.catalog import DOCUMENT_TABLES, DatasetSpec


@dataclass(frozen=True)
class Target:
    """One rewrite target: a field path and its kind."""

    table: str
    path: str
    pii_type: str
    rule: str
    nested: bool


class Anonymizer:
    """Detection results, plan and rewrites for one set of tables and one secret."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], spec: DatasetSpec,
                 secret, rules: Rules = DEFAULT_RULES, document_tables=DOCUMENT_TABLES,
                 policy: DataFrame | None = None, entity_vote=None, detected_by: Anonymizer | None = None):
        """``detected_by`` has the same tables and rules: its detection is used, not repeated."""
        self.spark = spark
        self.tables = tables
        self.spec = spec
        self.rules = rules
        self.faker = Faker(secret, rules.locale, rules.min_phone_digits)
        self.scrubber = TextScrubber(self.faker, rules)
        self.document_tables = tuple(t for t in document_tables if t in tables)
        self.policy = policy
        self.entity_vote = entity_vote
        self.detected_by = detected_by
        self._detection = None
        self._plan = None
        self._known_names = None
        self._fields = {}

    # -- fields, samples, detection -------------------------------------------------
    def flat_tables(self) -> list[str]:
        return [t for t in self.tables if t not in self.document_tables]

    def fields(self, flat=True, nested=True):
        """Fields of the flat tables, nested leaves included, and of the document tables.

        Schemas are read once; they do not change.
        """
        key = (flat, nested)
        if key not in self._fields:
            out = []
            if flat:
                for t in self.flat_tables():
                    out.extend(column_fields(t, self.tables[t].schema))
                    out.extend(f for f in leaf_fields(t, self.tables[t].schema) if f.nested)
            if nested:
                for t in self.document_tables:
                    out.extend(leaf_fields(t, self.tables[t].schema))
            self._fields[key] = out
        return list(self._fields[key])

    def values(self, flat=True, nested=True) -> DataFrame:
        return field_values(self.tables, self.fields(flat, nested))

    def samples(self, flat=True, nested=True) -> DataFrame:
        return sample_values(self.values(flat, nested), self.rules.sample_size, self.rules.sample_seed)

    def detection(self) -> DataFrame:
        """Detection of every flat column and nested leaf (one row per field with a value).

        Computed once and kept as a small local table: it has one row per field,
        so its size is bounded by the schemas, not by the data.
        """
        if self._detection is None and self.detected_by is not None:
            self._detection = self.detected_by.detection()
        elif self._detection is None:
            result = det.detect(self.samples(), self.rules, self.entity_vote)
            self._detection = self.spark.createDataFrame(result.collect(), result.schema)
        return self._detection

    def plan(self) -> list[Target]:
        """The collected rewrite plan: every field whose kind is name, email or phone, except keys."""
        if self._plan is None:
            nested = {(f.table, f.path) for f in self.fields() if f.nested}
            if self.policy is not None:
                from veilkit.operators.policy import effective_plan
                rows = effective_plan(self.spark, self, self.policy).where(
                    F.col("pii_type").isin(*PII_KINDS)).collect()
                self._plan = [Target(r.table_name, r.column_name, r.pii_type, r.source,
                                     (r.table_name, r.column_name) in nested)
                              for r in rows]
            else:
                rows = self.detection().where(F.col("pii_type") != "none").select(
                    "table_name", "column_name", "pii_type", "rule").collect()
                self._plan = [Target(r.table_name, r.column_name, r.pii_type, r.rule,
                                     (r.table_name, r.column_name) in nested) for r in rows]
            # Long ids look like phone numbers; rewriting them would break every join.
            self._plan = sorted((t for t in self._plan if t.path not in self.spec.key_columns(t.table)),
                                key=lambda x: (x.table, x.path))
        return self._plan

    def text_columns(self, table: str) -> list[str]:
        cols = list(self.spec.text_columns(table))
        if self.policy is not None:
            from veilkit.operators.policy import declared_free_text
            cols = sorted(set(cols) | declared_free_text(self, table))
        return [c for c in cols if c in self.tables[table].columns]

    def targets(self, table: str) -> dict[str, str]:
        return {t.path: t.pii_type for t in self.plan() if t.table == table}

    def rewritten_columns(self, table: str) -> set[str]:
        """Top-level columns that hold a rewritten field or free text."""
        targets = self.targets(table)
        return {f.top for f in self.fields() if f.table == table and f.path in targets} | set(self.text_columns(table))

    # -- dictionary -------------------------------------------------------------
    def name_values(self) -> DataFrame | None:
        """Trimmed values of every field of the original tables that was detected to hold names.

        A policy can have other columns rewritten like names; their values are not known people.
        """
        rows = self.detection().where(F.col("pii_type") == NAME).select("table_name", "column_name").collect()
        by_path = {(r.table_name, r.column_name) for r in rows if r.column_name not in self.spec.key_columns(r.table_name)}
        flds = [f for f in self.fields() if (f.table, f.path) in by_path]
        if not flds:
            return None
        return field_values(self.tables, flds).select(strip_ws(F.col("value")).alias("name"))

    def dictionary(self) -> DataFrame:
        """Known names: distinct trimmed values with a letter, with cell counts and word counts."""
        vals = self.name_values()
        if vals is None:
            return self.spark.createDataFrame([], "name string, cells bigint, word_count int")
        d = (vals.where(F.col("name").rlike(r"\p{L}"))
             .groupBy("name").agg(F.count(F.lit(1)).alias("cells")))
        return d.select("name", "cells", F.size(words(F.col("name"))).cast("int").alias("word_count"))

    def known_names(self) -> NameIndex:
        """The dictionary prepared for search; built once and kept until ``release``."""
        if self._known_names is None:
            self._known_names = NameIndex(self.dictionary().select("name"))
        return self._known_names

    def release(self):
        if self._known_names is not None:
            self._known_names.release()
            self._known_names = None

    # -- rewriting --------------------------------------------------------------
    def _column_rule(self, kind: str, c):
        return self.faker.for_kind(kind, c)

    def _rule_for(self, kind: str):
        return lambda v: self._column_rule(kind, v)

    def _long_or_multi(self, kind: str, c):
        long = F.length(c) > self.rules.long_text_chars
        if kind == EMAIL:
            many = F.size(F.regexp_extract_all(c, F.lit("(?U)" + self.rules.email_pattern), F.lit(0))) > 1
            return long | many
        return long

    def rewrite(self, table: str, passes: str = "both", with_originals: bool = False,
                df: DataFrame | None = None) -> DataFrame:
        """The table with its planned rewrites; ``passes`` is both, structured or free_text.

        With ``with_originals`` the result also holds ``__orig__<col>`` copies of
        rewritten columns, for change counting before the final projection.
        """
        df = self.tables[table] if df is None else df
        schema = df.schema
        targets = self.targets(table)
        text_cols = self.text_columns(table)
        scrub_cols = [c for c in text_cols if passes in ("both", "free_text") or c in targets]
        hits = None
        if scrub_cols and passes != "structured" or any(c in targets for c in text_cols):
            if self.known_names().lengths:
                # the join's exchange spreads the rows; only the candidate side needs spreading
                df = with_known_name_hits(df, scrub_cols, self.known_names())
                hits = F.col("_hits")
            else:
                df = spread(df)
        # Each rule is built once per table and applied to all of its columns
        # through one transform over an array; a separate projection keeps it
        # evaluated once per cell (Catalyst does not inline a costly expression
        # that is used more than once).
        roles = {}
        for f in schema.fields:
            if isinstance(f.dataType, T.StringType):
                kind, is_text = targets.get(f.name), f.name in text_cols
                if kind is not None and is_text:
                    roles[f.name] = ("both", kind)
                elif kind is not None and passes != "free_text":
                    roles[f.name] = ("column", kind)
                elif is_text and passes != "structured":
                    roles[f.name] = ("text", None)
        scrub_cols = [c for c, r in roles.items() if r[0] in ("text", "both")]
        by_kind: dict[str, list[str]] = {}
        for c, (role, kind) in roles.items():
            if role in ("column", "both") and passes != "free_text":
                by_kind.setdefault(kind, []).append(c)
        staged = {}
        if scrub_cols:
            staged["__scrubbed"] = F.transform(F.array(*[self.scrubber.pieces(F.col(c), hits) for c in scrub_cols]),
                                               lambda pieces: self.scrubber.replaced(pieces))
        for kind, cols in by_kind.items():
            staged["__fake_" + kind] = F.transform(F.array(*[F.col(c) for c in cols]), self._rule_for(kind))
        if staged:
            df = df.select("*", *[e.alias(n) for n, e in staged.items()])

        def scrubbed(name):
            return F.col("__scrubbed")[scrub_cols.index(name)]

        def faked(kind, name):
            return F.col("__fake_" + kind)[by_kind[kind].index(name)]

        out_cols = []
        originals = []
        for f in schema.fields:
            c = F.col(f.name)
            new = c
            kind = targets.get(f.name)
            role = roles.get(f.name, (None, None))[0]
            if role == "both":
                key = self.faker.key_for_kind(kind, c)
                long_or_multi = self._long_or_multi(kind, c)
                if passes == "structured":
                    new = F.when(long_or_multi, scrubbed(f.name)).otherwise(faked(kind, f.name))
                elif passes == "free_text":
                    new = F.when(long_or_multi | key.isNotNull(), c).otherwise(scrubbed(f.name))
                else:
                    new = F.when(long_or_multi | key.isNull(), scrubbed(f.name)).otherwise(faked(kind, f.name))
            elif role == "column":
                new = faked(kind, f.name)
            elif role == "text":
                new = scrubbed(f.name)
            elif isinstance(f.dataType, INTEGER_TYPES) and kind == PHONE and passes != "free_text":
                new = self.faker.integer_phone(c, f.dataType)
            elif isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)) and passes != "free_text":
                new = rewrite(c, f.dataType, f.name, targets, lambda v, k: self._column_rule(k, v))
            if new is not c:
                originals.append(f.name)
            out_cols.append(new.alias(f.name))
        if with_originals:
            out_cols += [F.col(n).alias("__orig__" + n) for n in originals]
        return df.select(*out_cols)

    # -- reports ----------------------------------------------------------------
    def structured_cells(self, table: str) -> list:
        """Aggregate expressions counting non-null cells (or leaf values) of classified fields."""
        flds = {f.path: f for f in self.fields() if f.table == table}
        exprs = []
        for t in self.plan():
            if t.table != table or t.path not in flds:
                continue
            if t.nested:
                e = F.sum(leaf_count(flds[t.path].values()))
            else:
                e = F.count(F.col(t.path))
            exprs.append((t.path, t.pii_type, e))
        return exprs

    def run(self, target: str, only=None, passes: str = "both", parallel_tables: int = 8) -> DataFrame:
        """Rewrite and write every table under ``target``; return the change report.

        Tables are submitted from a few driver threads, so the planning of one
        table overlaps the execution of another and small tables do not wait
        for large ones. The plan and the dictionary are built once, before.
        """
        assert_not_source(self.spark, target, self.tables)
        names = [t for t in self.tables if only is None or t in only]
        self.plan()
        if any(self.text_columns(t) for t in names):
            self.known_names()
        workers = max(1, min(parallel_tables, len(names)))
        with ThreadPoolExecutor(max_workers=workers) as pool:
            results = list(pool.map(lambda t: self._run_table(t, target, passes), names))
        rows = [r for rs in results for r in rs]
        self.release()
        schema = "table_name string, column_name string, pass string, cells bigint"
        report = self.spark.createDataFrame(rows, schema)
        return with_totals(report)

    def _run_table(self, table: str, target: str, passes: str) -> list[tuple]:
        out_dir = f"{target.rstrip('/')}/{table}"
        report_file = f"{target.rstrip('/')}/_reports/{passes}/{table}.json"
        if is_complete(self.spark, out_dir):
            done = _parse_report(read_small_text(self.spark, report_file))
            if done is not None:
                return done
        df = self.rewrite(table, passes, with_originals=True)
        metrics = []
        if passes in ("both", "structured"):
            # fakes keep nullness, so non-null counts over the output equal those over the input
            for path, _kind, e in self.structured_cells(table):
                metrics.append((path, "structured", e))
        if passes in ("both", "free_text"):
            targets = self.targets(table)
            for c in self.text_columns(table):
                orig = F.col("__orig__" + c)
                if "__orig__" + c not in df.columns:
                    metrics.append((c, "free_text", F.lit(0)))
                    continue
                changed = ~F.col(c).eqNullSafe(orig)
                kind = targets.get(c)
                if kind is not None and passes == "both":
                    # cells rewritten by the column rule in the first pass are not counted again
                    first_pass = self._long_or_multi(kind, orig) | self.faker.key_for_kind(kind, orig).isNotNull()
                    changed = changed & ~F.coalesce(first_pass, F.lit(False))
                metrics.append((c, "free_text", F.count_if(changed)))
        base_cols = [c for c in df.columns if not c.startswith("__orig__")]
        values = {}
        if metrics:
            obs = Observation(f"report_{table}")
            named = [F.coalesce(e.cast("bigint"), F.lit(0)).alias(f"m{i}") for i, (_, _, e) in enumerate(metrics)]
            write_table(df.observe(obs, *named).select(*base_cols), out_dir)
            values = obs.get
        else:
            write_table(df.select(*base_cols), out_dir)
        rows = [(table, path, p, int(values.get(f"m{i}", 0) or 0)) for i, (path, p, _) in enumerate(metrics)]
        write_small_text(self.spark, report_file, json.dumps(rows))
        return rows


def _parse_report(text: str | None):
    """Report rows of a finished table, or None when the file is missing or cut short."""
    if text is None:
        return None
    try:
        return [tuple(r) for r in json.loads(text)]
    except ValueError:
        return None


def with_totals(report: DataFrame) -> DataFrame:
    """Add one total row per pass with null table and column names."""
    totals = report.groupBy("pass").agg(F.sum("cells").cast("bigint").alias("cells")).select(
        F.lit(None).cast("string").alias("table_name"), F.lit(None).cast("string").alias("column_name"),
        "pass", "cells")
    return report.unionByName(totals)

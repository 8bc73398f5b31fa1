"""Anonymize a growing table in calendar months, each run taking up where the last one stopped.

A run writes the months that are new or have gained rows to a folder of its
own, then records them, with the number and a digest of their rows, in a
small file under ``_finished``. Only recorded folders are ever read, so a run
that stops halfway leaves no trace in the result, and its months come again in
the next run. A month that late rows reach after it was finished is written
anew, and the latest record of a month counts: no row is lost or kept twice.

Names that enter the dataset later are sought in finished months too, and
months whose texts hold one are written anew. For this, records refer to the
names known at their time, which are kept as keyed digests only.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.functions.keyed_hash import as_secret
from veilkit.operators.scrub import NameIndex
from veilkit.plans.anonymize import Anonymizer
from veilkit.plans.writer import read_small_text, write_small_text, write_table
from veilkit.sources.parquet import _fs_and_path, path_exists


class MonthlyTable:
    """The anonymized copy of one table, kept under ``target`` and extended by runs.

    Args:
        anonymizer: plan, secret and known names of the dataset.
        table: the table to anonymize.
        time_col: decides the month of a row; rows without a time form a slice of their own.
        version_cols: columns that tell row versions apart. Only these are read
            to find months with new rows, so a changed row must change one of them.
        target: folder of the copy; one run at a time may write to it.

    Names that have left the dataset stay replaced in the texts of finished months.
    """

    def __init__(self, anonymizer: Anonymizer, table: str, time_col: str, version_cols: list[str], target: str):
        self.anonymizer, self.table, self.version_cols = anonymizer, table, version_cols
        self.spark: SparkSession = anonymizer.spark
        self.target = target.rstrip("/")
        self.month = F.coalesce(F.date_format(time_col, "yyyy-MM"), F.lit("none"))
        self._names_state: str | None = None

    def _records(self) -> list[str]:
        folder = f"{self.target}/_finished"
        if not path_exists(self.spark, folder):
            return []
        fs, path = _fs_and_path(self.spark, folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().endswith(".json"))

    def finished(self) -> dict[str, dict]:
        """For every finished month its rows, their digest and the folder that holds them."""
        months: dict[str, dict] = {}
        for name in self._records():
            try:
                months |= json.loads(read_small_text(self.spark, f"{self.target}/_finished/{name}"))
            except ValueError:  # cut off while it was written: that run does not count
                continue
        return months

    def _known_names(self) -> DataFrame:
        """The known names of the dataset, each with its keyed digest."""
        digest = as_secret(self.anonymizer.faker.secret).digest("known name", F.col("name"))
        return self.anonymizer.known_names().prepared.withColumn("digest", digest)

    def _state_of_names(self) -> str:
        """Tells whether two runs know the same names."""
        if self._names_state is None:
            r = self._known_names().agg(F.count("*").alias("n"),
                                        F.sum(F.xxhash64("digest").cast("decimal(38,0)")).alias("sum")).first()
            self._names_state = f"{r.n}/{r.sum}"
        return self._names_state

    def _record_of_names(self, done: dict[str, dict]) -> dict:
        """State and folder of the digests of all known names; written unless a finished run has done so."""
        state = self._state_of_names()
        for month in done.values():
            if month.get("names", {}).get("state") == state:
                return month["names"]
        folder = f"{self.target}/names-{uuid.uuid4().hex}"
        write_table(self._known_names().select("digest"), folder)
        return {"state": state, "folder": folder}

    def _with_new_names(self, done: dict[str, dict]) -> set[str]:
        """Those of the finished months whose texts hold a name that was not known when they were written."""
        columns = self.anonymizer.text_columns(self.table)
        by_folder: dict[str | None, list[str]] = {}
        for month, state in done.items():
            by_folder.setdefault(state.get("names", {}).get("folder"), []).append(month)
        found = set(by_folder.pop(None, []))
        for folder, months in by_folder.items() if columns else ():
            new = NameIndex(self._known_names().join(self.spark.read.parquet(folder), "digest", "left_anti"))
            if new.lengths:
                texts = self.anonymizer.tables[self.table].where(self.month.isin(*months)).select(
                    self.month.alias("month"), F.explode(F.array_compact(F.array(*columns))).alias("text"))
                found |= {r.month for r in new.names_in(texts, ["month"], "text").select("month").distinct().collect()}
            new.release()
        return found

    def _review(self) -> tuple[dict[str, dict], dict[str, dict]]:
        """Pending months, and records of finished ones in which names that are new since then do not occur."""
        digest = F.sum(F.xxhash64(*self.version_cols).cast("decimal(38,0)")).cast("string")
        found = (self.anonymizer.tables[self.table].groupBy(self.month.alias("month"))
                 .agg(F.count("*").alias("rows"), digest.alias("digest")).orderBy("month").collect())
        done = self.finished()
        months = {r.month: {"rows": r.rows, "digest": r.digest} for r in found}
        same = {month: done[month] for month, state in months.items() if state.items() <= done.get(month, {}).items()}
        older = {month: state for month, state in same.items() if state.get("names", {}).get("state") != self._state_of_names()}
        again = self._with_new_names(older)
        return ({month: state for month, state in months.items() if month not in same or month in again},
                {month: state for month, state in older.items() if month not in again})

    def pending(self) -> dict[str, dict]:
        """Months that have rows which no finished run has seen, or names which it did not know, oldest first."""
        return self._review()[0]

    def run(self, max_months: int = 12) -> list[str]:
        """Anonymize up to ``max_months`` pending months and record them; returns these months."""
        pending, searched = self._review()
        chosen = dict(list(pending.items())[:max_months])
        if not chosen and not searched:
            return []
        names = self._record_of_names(self.finished())
        record = {month: state | {"names": names} for month, state in searched.items()}
        if chosen:
            folder = self._write(chosen)
            record |= {month: state | {"folder": f"{folder}/_month={month}", "names": names} for month, state in chosen.items()}
        write_small_text(self.spark, f"{self.target}/_finished/{len(self._records()) + 1:08d}.json", json.dumps(record))
        return list(chosen)

    def _write(self, months: dict[str, dict]) -> str:
        """Anonymize these months into a new folder."""
        folder = f"{self.target}/run-{uuid.uuid4().hex}"
        rows = self.anonymizer.tables[self.table].where(self.month.isin(*months))
        anonymized = self.anonymizer.rewrite(self.table, df=rows).withColumn("_month", self.month)
        for_month = anonymized.hint("rebalance", F.col("_month"))  # few files a month, large months split
        write_table(for_month, folder, partition_by=["_month"])
        return folder

    def read(self) -> DataFrame:
        """All finished months."""
        schema = self.anonymizer.tables[self.table].schema
        folders = [state["folder"] for state in self.finished().values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

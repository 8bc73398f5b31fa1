"""A stored table that batches are merged into by key, newer versions of a row winning.

Rows lie in buckets by a hash of their key. A merge reads and rewrites only the
buckets that the batch touches, into a new folder, and then records in a small
file where each bucket lies now. Readers follow the newest record. So a merge
that fails leaves the table as it was, and merging a batch twice gives the same
rows. Replaced folders are kept; removing them is left to the table's owner.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.operators.reports import latest_versions
from veilkit.plans.writer import read_small_text, write_small_text, write_table
from veilkit.sources.parquet import _fs_and_path, path_exists


class MergedTable:
    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        """``buckets`` counts for a new table: choose it so that one bucket fits a few tasks."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def _records(self) -> list[str]:
        folder = f"{self.path}/_merges"
        if not path_exists(self.spark, folder):
            return []
        fs, p = _fs_and_path(self.spark, folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().endswith(".json"))

    def state(self) -> dict:
        """Number of buckets, the schema and the folder of each bucket, after the last complete merge."""
        for name in reversed(self._records()):
            try:
                return json.loads(read_small_text(self.spark, f"{self.path}/_merges/{name}"))
            except ValueError:  # cut off while it was written: that merge does not count
                continue
        return {"buckets": self.buckets, "schema": None, "folders": {}}

    def _rows(self, state: dict, folders: list[str]) -> DataFrame:
        from pyspark.sql.types import StructType
        schema = StructType.fromJson(state["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        state = self.state()
        if state["schema"] is None:
            raise FileNotFoundError(f"nothing was merged into {self.path} yet")
        return self._rows(state, list(state["folders"].values()))

    def merge_latest(self, batch: DataFrame, key: str, version: str) -> list[str]:
        """Keep, per key, the newest row of the table and the batch; returns the buckets that were rewritten."""
        state = self.state()
        bucket = F.pmod(F.xxhash64(key), F.lit(state["buckets"]))
        run = f"{self.path}/merge-{uuid.uuid4().hex}"
        # written first: the batch may be costly, and its buckets decide what else is read
        write_table(batch.withColumn("_bucket", bucket), f"{run}/batch", partition_by=["_bucket"])
        fs, p = _fs_and_path(self.spark, f"{run}/batch")
        touched = sorted(s.getPath().getName().split("=")[1] for s in fs.listStatus(p) if "=" in s.getPath().getName())
        record = state | {"schema": json.loads(batch.schema.json())}
        if touched:
            rows = self._rows(record, [f"{run}/batch/_bucket={b}" for b in touched])
            old = [state["folders"][b] for b in touched if b in state["folders"]]
            if old:
                rows = rows.unionByName(self._rows(state, old))
            merged = latest_versions(rows, key, version).withColumn("_bucket", bucket)
            write_table(merged.hint("rebalance", F.col("_bucket")), f"{run}/rows", partition_by=["_bucket"])
            record["folders"] = state["folders"] | {b: f"{run}/rows/_bucket={b}" for b in touched}
        if touched or state["schema"] is None:
            write_small_text(self.spark, f"{self.path}/_merges/{len(self._records()) + 1:08d}.json", json.dumps(record))
        return touched

"""Write tables to a target folder, one folder per table, never over the source.

Spark's file committer moves part files into place only when the whole job
commits and then writes ``_SUCCESS``; a table without that marker is
incomplete and is rewritten on the next run.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from veilkit.sources.parquet import _fs_and_path, path_exists, qualified


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def _inside(child: str, parent: str) -> bool:
    return child == parent or child.startswith(parent + "/")


def assert_not_source(spark: SparkSession, target: str, tables: dict[str, DataFrame]):
    """Refuse a target that holds, or lies inside, a location being read."""
    t = qualified(spark, target)
    for name, df in tables.items():
        for f in df.inputFiles():
            src = f.rstrip("/")
            parent = src.rsplit("/", 1)[0]
            if _inside(src, t) or _inside(t, src) or t == parent:
                raise ValueError(f"target {target} overlaps the source of table {name}")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None):
    df.write.mode(mode).parquet(path, partitionBy=partition_by)


def write_dataset(spark: SparkSession, tables: dict[str, DataFrame], target: str,
                  sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write each table whole to ``target/<table>``; return (table_name, rows_written).

    Row counts are observed while writing, so each table is read once.
    """
    assert_not_source(spark, target, sources or tables)
    rows = []
    for name, df in tables.items():
        obs = Observation(f"rows_{name}")
        write_table(df.observe(obs, F.count(F.lit(1)).alias("n")), f"{target.rstrip('/')}/{name}")
        rows.append((name, int(obs.get["n"])))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def write_small_text(spark: SparkSession, path: str, text: str):
    """Write a small text file (a report, not data) through Hadoop's FileSystem."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def folder_state(spark: SparkSession, path: str) -> str:
    """A digest of names, sizes and modification times of everything under a folder."""
    listed = []
    open_ = [path]
    while open_:
        fs, p = _fs_and_path(spark, open_.pop())
        for status in sorted(s.toString() for s in fs.listStatus(p)):
            listed.append(re.sub(r"access_time=\d+", "", status))
            if "isDirectory=true" in status:
                open_.append(re.search(r"path=(.*?); isDirectory=", status).group(1))
    return hashlib.sha256("\n".join(listed).encode("utf-8")).hexdigest()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()

"""Discover and read the tables of a dataset stored as Parquet under one folder.

Each table is ``<root>/<name>.parquet`` or ``<root>/<name>/`` (a file or a
folder of part files). Listing goes through Hadoop's FileSystem so the same
code works on local disks and on cluster storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from veilkit.sources.catalog import APP_DATASET, DatasetSpec


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(p).isFile())


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, for comparing locations."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toUri()).rstrip("/")


def list_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Map every table found directly under ``root`` to its location."""
    fs, p = _fs_and_path(spark, root)
    found: dict[str, str] = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        table = name[: -len(".parquet")] if name.endswith(".parquet") else name
        if status.isDirectory() or name.endswith(".parquet"):
            found[table.lower()] = str(status.getPath().toUri())
    return dict(sorted(found.items()))


def discover_dataset(spark: SparkSession, root: str, spec: DatasetSpec = APP_DATASET) -> dict[str, str]:
    """Data tables of ``spec`` present under ``root`` (configuration tables excluded)."""
    return {t: loc for t, loc in list_tables(spark, root).items()
            if spec.is_member(t) and t not in spec.config_tables}


def read_table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location)


def read_dataset(spark: SparkSession, root: str, spec: DatasetSpec = APP_DATASET,
                 only=None) -> dict[str, DataFrame]:
    """Read every discovered data table with its own stored schema."""
    tables = discover_dataset(spark, root, spec)
    if only is not None:
        tables = {t: loc for t, loc in tables.items() if t in only}
    with ThreadPoolExecutor(8) as pool:  # each table's schema is read by a small job of its own
        return dict(zip(tables, pool.map(lambda loc: read_table(spark, loc), tables.values())))


def read_config_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    tables = list_tables(spark, root)
    return read_table(spark, tables[name]) if name in tables else None

"""Read and write a relational database through Spark's JDBC source.

Tables are discovered from the database's JDBC metadata (base tables of one
schema). A table with a numeric key is read in parallel ranges of that key.
Free-text columns are told apart from short fields by the declared type:
Spark keeps ``varchar(n)`` / ``char(n)`` in a string field's metadata, and a
string field without it came from an unbounded text type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilkit.sources.catalog import DatasetSpec

CHAR_VARCHAR_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def _props(properties: dict | None) -> dict:
    return dict(properties or {})


def jdbc_tables(spark: SparkSession, url: str, schema: str | None = None,
                properties: dict | None = None) -> list[str]:
    """Names of the base tables of ``schema`` (metadata only, read on the driver)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in _props(properties).items():
        props.setProperty(k, str(v))
    driver = _props(properties).get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        kinds = spark.sparkContext._gateway.new_array(jvm.java.lang.String, 1)
        kinds[0] = "TABLE"
        rs = conn.getMetaData().getTables(None, schema, "%", kinds)
        names = []
        while rs.next():
            names.append(rs.getString("TABLE_NAME"))
        rs.close()
        return sorted(names)
    finally:
        conn.close()


def quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    schema: str | None = None, partition_column: str | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """One table; with ``partition_column`` (numeric), read in ``num_partitions`` ranges."""
    name = quote_identifier(table) if schema is None else f"{quote_identifier(schema)}.{quote_identifier(table)}"
    props = _props(properties)
    if partition_column is None:
        return spark.read.jdbc(url, name, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({quote_identifier(partition_column)}) AS lo, "
             f"MAX({quote_identifier(partition_column)}) AS hi FROM {name}) b", properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, name, properties=props)
    parts = num_partitions or spark.sparkContext.defaultParallelism
    return spark.read.jdbc(url, name, column=quote_identifier(partition_column), lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=parts, properties=props)


def read_jdbc_dataset(spark: SparkSession, url: str, schema: str | None = None, properties: dict | None = None,
                      partition_columns: dict[str, str] | None = None, num_partitions: int | None = None
                      ) -> dict[str, DataFrame]:
    """Every base table of ``schema``, each with its own schema, keyed by lower-case name."""
    out = {}
    for t in jdbc_tables(spark, url, schema, properties):
        col = (partition_columns or {}).get(t.lower())
        out[t.lower()] = read_jdbc_table(spark, url, t, properties, schema, col, num_partitions)
    return out


def text_columns(df: DataFrame) -> tuple[str, ...]:
    """String columns declared with an unbounded text type (no char/varchar length)."""
    return tuple(f.name for f in df.schema.fields
                 if isinstance(f.dataType, T.StringType) and CHAR_VARCHAR_KEY not in (f.metadata or {}))


def dataset_spec(tables: dict[str, DataFrame]) -> DatasetSpec:
    """A dataset description taken from the tables' own JDBC schemas."""
    return DatasetSpec(schemas={t: df.schema.simpleString() for t, df in tables.items()},
                       free_text={t: text_columns(df) for t, df in tables.items()})


def write_jdbc_dataset(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                       properties: dict | None = None, prefix: str = "", mode: str = "errorifexists") -> DataFrame:
    """Write each table to ``<prefix><name>``; by default refuses to overwrite an existing table."""
    rows = []
    for name, df in tables.items():
        target = prefix + name
        if not prefix:
            raise ValueError("a prefix is required so the source tables are never overwritten")
        obs = Observation(f"rows_{target}")
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.jdbc(
            url, quote_identifier(target), mode=mode, properties=_props(properties))
        rows.append((name, int(obs.get["n"])))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")

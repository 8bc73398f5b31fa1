"""Fields of a dataset: top-level columns and string leaves inside documents.

A field is addressed by a path: struct members join with ``.`` and array
elements add ``[]`` (``customer.info.full_name``, ``team[].member_email``,
``metadata.tags[]``), values of a map add ``{}`` (``deliveries{}.phone``).
Keys of maps are structure, not data, and are no fields. Each field knows how to produce its values from a row as
an array, so flat columns and nested leaves share the same sampling,
detection and mapping jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


@dataclass(frozen=True)
class Field:
    table: str
    path: str
    leaf: str
    is_string: bool
    nested: bool
    top: str
    accessor: Callable[[Column], Column]  # top-level column -> array of leaf values (may hold nulls)
    sql: str = ""  # the same accessor as a SQL expression over the top-level column

    def values(self) -> Column:
        return self.accessor(F.col(self.top))

    def values_on(self, column: Column) -> Column:
        """The field's values read from another column of the same type."""
        return self.accessor(column)


def _as_array(c: Column) -> Column:
    return F.array(c)


def _as_text_array(c: Column) -> Column:
    return F.array(c.cast("string"))


def _member(get, name):
    return lambda c: get(c.getField(name))


def _elements(get):
    # flatten gives null if any inner array is null, which would lose its siblings' values
    return lambda c: F.flatten(F.filter(F.transform(c, lambda x: get(x)), lambda a: a.isNotNull()))


def _map_values(get):
    return lambda c: _elements(get)(F.map_values(c))


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _leaves(dtype, depth: int = 0):
    """(path suffix, leaf name or None, accessor, SQL template) for every string leaf inside a type.

    The accessor maps a Column of that type to an array of leaf values; the
    template does the same in SQL, with ``{}`` standing for the value.
    """
    if isinstance(dtype, T.StringType):
        return [("", None, lambda c: F.array(c), "array({})")]
    out = []
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            for suffix, leaf, get, sql in _leaves(f.dataType, depth):
                out.append((f".{f.name}{suffix}", leaf or f.name, _member(get, f.name),
                            sql.replace("{}", "{}." + quote(f.name))))
    elif isinstance(dtype, (T.ArrayType, T.MapType)):
        var = f"e{depth}"
        if isinstance(dtype, T.MapType):
            inner, mark, through, items = dtype.valueType, "{}", _map_values, "map_values(@)"
        else:
            inner, mark, through, items = dtype.elementType, "[]", _elements, "@"
        for suffix, leaf, get, sql in _leaves(inner, depth + 1):
            out.append((mark + suffix, leaf, through(get),
                        "flatten(filter(transform(" + items.replace("@", "{}") + ", " + var + " -> " + sql.replace("{}", var) + "), a -> a IS NOT NULL))"))
    return out


def leaf_fields(table: str, schema: T.StructType) -> list[Field]:
    """String leaves of every top-level column, at any depth (top-level strings included)."""
    out: list[Field] = []
    for f in schema.fields:
        for suffix, leaf, get, sql in _leaves(f.dataType):
            out.append(Field(table, f.name + suffix, leaf or f.name, True, bool(suffix), f.name, get,
                             sql.replace("{}", quote(f.name))))
    return out


def column_fields(table: str, schema: T.StructType) -> list[Field]:
    """Top-level string and integer columns (integers read as decimal text)."""
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            out.append(Field(table, f.name, f.name, True, False, f.name, _as_array, f"array({quote(f.name)})"))
        elif isinstance(f.dataType, INTEGER_TYPES):
            out.append(Field(table, f.name, f.name, False, False, f.name, _as_text_array,
                             f"array(cast({quote(f.name)} as string))"))
    return out


def _sql_string(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def field_values(tables: dict[str, DataFrame], fields: list[Field]) -> DataFrame | None:
    """One row per non-null field value: (table_name, column_name, key_name, is_string, value).

    Each table's fields are unpivoted by one generated SQL expression, so a
    wide schema costs one expression, not hundreds of small ones.
    """
    by_table: dict[str, list[Field]] = {}
    for fld in fields:
        by_table.setdefault(fld.table, []).append(fld)
    frames = []
    for table, flds in by_table.items():
        entries = ", ".join(
            f"named_struct('column_name', {_sql_string(f.path)}, 'key_name', {_sql_string(f.leaf)}, "
            f"'is_string', {str(f.is_string).lower()}, 'vals', {f.sql})" for f in flds)
        frames.append(
            tables[table].selectExpr(f"inline(array({entries}))")
            .selectExpr(f"{_sql_string(table)} AS table_name", "column_name", "key_name", "is_string",
                        "explode(vals) AS value")
            .where("value IS NOT NULL")
        )
    return union_all(frames)


def union_all(frames: list[DataFrame]) -> DataFrame | None:
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a table over at least ``min_partitions`` tasks before CPU-heavy work.

    A small file stored as a single row group is read by one task; regex-heavy
    rewriting of it would then run on one core. Large inputs already have more
    partitions than cores and are left alone (no shuffle is added). The number
    of files read decides, which needs no job.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < want:
        return df.repartition(want)
    return df

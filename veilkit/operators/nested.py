"""Rewrite string leaves inside structs, arrays and map values, keeping every document's shape.

A struct is rebuilt field by field in its original order and stays null when
it was null; an array is mapped element by element with ``transform``, so
lengths, order and empty arrays are kept. Subtrees without a rewritten leaf
are passed through untouched.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _has_target(dtype, path: str, targets: dict[str, object]) -> bool:
    return any(p == path or p.startswith(path + ".") or p.startswith((path + "[]", path + "{}")) for p in targets)


def rewrite(c: Column, dtype, path: str, targets: dict[str, object],
            leaf_rule: Callable[[Column, object], Column]) -> Column:
    """Apply ``leaf_rule(value, target)`` to every string leaf whose path is in ``targets``."""
    if not _has_target(dtype, path, targets):
        return c
    if isinstance(dtype, T.StringType):
        return leaf_rule(c, targets[path]) if path in targets else c
    if isinstance(dtype, T.StructType):
        rebuilt = F.struct(*[
            rewrite(c.getField(f.name), f.dataType, f"{path}.{f.name}", targets, leaf_rule).alias(f.name)
            for f in dtype.fields])
        return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(rebuilt)
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: rewrite(x, dtype.elementType, path + "[]", targets, leaf_rule))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _, x: rewrite(x, dtype.valueType, path + "{}", targets, leaf_rule))
    return c


def leaf_count(values: Column) -> Column:
    """Number of non-null values in an array of leaf values."""
    return F.coalesce(F.size(F.filter(values, lambda x: x.isNotNull())), F.lit(0))

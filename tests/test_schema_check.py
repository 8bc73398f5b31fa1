"""The comparison of a table with its anonymized copy, on small tables."""

from veilkit.plans.jobs import _column_changes


def changes(spark, original, copy, copy_schema="id long, name string"):
    before, after = spark.createDataFrame(original, "id long, name string"), spark.createDataFrame(copy, copy_schema)
    return {r.column_name: (r.same_type, r.changed_cells) for r in _column_changes("t", before, after, ("id",)).collect()}


def test_equal_tables_have_no_changes(spark):
    rows = [(1, "a"), (2, None), (2, None), (None, "c")]
    assert changes(spark, rows, rows) == {"id": (True, 0), "name": (True, 0)}
    assert changes(spark, [], []) == {"id": (True, 0), "name": (True, 0)}


def test_lost_and_added_rows_count_in_every_column(spark):
    assert changes(spark, [(1, "a"), (2, None), (3, "c")], [(1, "x"), (4, None)]) == {"id": (True, 3), "name": (True, 4)}


def test_lost_columns_and_other_types_are_told(spark):
    assert changes(spark, [(1, "a")], [(1,)], "id long") == {"id": (True, 0), "name": (False, 1)}
    assert changes(spark, [(1, "a")], [(1, 5)], "id int, name int") == {"id": (False, 0), "name": (False, 1)}

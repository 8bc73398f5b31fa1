"""Inventory jobs checked against exact computations."""

import json

from veilkit.plans import jobs


def test_cardinality_estimate_within_bounds(spark, sf001, odd):
    for root in (sf001, odd):
        approx = {(r.table_name, r.column_name): r.approx_distinct for r in jobs.approx_column_cardinality(spark, root).collect()}
        exact = {(r.table_name, r.column_name): r.distinct_values for r in jobs.column_profile(spark, root).collect()}
        assert approx.keys() == exact.keys()
        for k, e in exact.items():
            if e < 1000:
                assert approx[k] == e, k
            else:
                assert abs(approx[k] - e) <= 0.05 * e, k


def test_preview_rows_are_real_and_repeatable(spark, sf001):
    first = sorted((r.table_name, r.row_json) for r in jobs.preview_tables(spark, sf001).collect())
    again = sorted((r.table_name, r.row_json) for r in jobs.preview_tables(spark, sf001).collect())
    assert first == again
    tables = jobs.tables_of(spark, sf001)
    per_table = {}
    for t, js in first:
        per_table.setdefault(t, []).append(json.loads(js))
    assert set(per_table) == {"customers", "employees", "articles", "support_tickets", "projects", "contacts", "reviews"}
    for t, rows in per_table.items():
        assert len(rows) == min(5, tables[t].count())
        ids = [r["id"] for r in rows]
        assert tables[t].where(tables[t].id.isin(ids)).count() >= len(set(ids))
        assert list(rows[0].keys()) == tables[t].columns


def test_sample_columns_rules(spark, sf001):
    s = jobs.sample_columns(spark, sf001)
    rows = s.collect()
    by_col = {}
    for r in rows:
        by_col.setdefault((r.table_name, r.column_name), []).append(r)
    for key, rs in by_col.items():
        ranks = sorted(r.sample_rank for r in rs)
        assert ranks == list(range(1, len(rs) + 1)) and len(rs) <= 100
        assert len({r.value for r in rs}) == len(rs)
    assert ("customers", "id") in by_col and ("customers", "created_at") not in by_col

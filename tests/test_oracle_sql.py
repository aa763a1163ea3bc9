"""Queries with SQL that states their result, compared with DuckDB over the same tables."""

import os

import duckdb
import pytest

from brewstream.plans import catalog_reports, topic_reports

CASES = [
    (catalog_reports.catalog_table_count, catalog_reports.CATALOG_TABLE_COUNT_SQL),
    (catalog_reports.catalog_over_200_count, catalog_reports.CATALOG_OVER_200_COUNT_SQL),
    (catalog_reports.milk_label, catalog_reports.MILK_LABEL_SQL),
    (catalog_reports.milk_category_counts, catalog_reports.MILK_CATEGORY_COUNTS_SQL),
    (catalog_reports.catalog_checks, catalog_reports.CATALOG_CHECKS_SQL),
    (catalog_reports.catalog_no_milk_calories, catalog_reports.CATALOG_NO_MILK_CALORIES_SQL),
    (catalog_reports.reconcile_routes, catalog_reports.RECONCILE_ROUTES_SQL),
    (topic_reports.topic_count, topic_reports.TOPIC_COUNT_SQL),
    (topic_reports.topic_union, topic_reports.TOPIC_UNION_SQL),
    (topic_reports.topic_preview, topic_reports.TOPIC_PREVIEW_SQL),
    (topic_reports.raw_input_feed, topic_reports.RAW_INPUT_FEED_SQL),
]


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("drink_catalog", "menu_topic", "drink_topic", "nutrition_topic", "menu_csv"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for row in rel.fetchall():
        out.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in row))
    return cols, out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, scale, query, sql):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip("tables missing")
    cols, expected = _duck(tables, sql)
    got_df = query(spark, tables)
    assert got_df.columns == cols
    got = [tuple(r) for r in got_df.collect()]
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(got, key=key) == sorted(expected, key=key)

"""Reports on the catalogue table and its CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstream.operators import catalog as C
from brewstream.operators import routing
from brewstream.functions.labels import milk_category
from brewstream.plans.published import published_drinks
from brewstream.sources.tables import read_table


def catalog_csv_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of the CSV exports split into its 15 positional text fields."""
    return C.positional_fields(read_table(spark, tables_dir, "menu_csv"))


def catalog_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report: each data line the typed load refuses, with its first reason."""
    return C.line_errors(read_table(spark, tables_dir, "menu_csv"))


def catalog_table_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.table_count(read_table(spark, tables_dir, "drink_catalog").select("id"))


def catalog_over_200_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.over_200_count(read_table(spark, tables_dir, "drink_catalog").select("calories"))


def milk_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.milk_category_counts(read_table(spark, tables_dir, "drink_catalog"))


def milk_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.with_milk_label(read_table(spark, tables_dir, "drink_catalog"))


def catalog_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, rows over 200 kcal and rows over 200 kcal per milk label."""
    return C.catalog_checks(read_table(spark, tables_dir, "drink_catalog").select("milk", "calories"))


def catalog_no_milk_calories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.no_milk_calories(read_table(spark, tables_dir, "drink_catalog"))


def reconcile_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-200 milk categories of the table against what routing the published table yields.

    The topic side publishes every row as a JSON drink record (null integers
    become 0), decodes the records again and routes them, exactly as the
    stream job would see them.
    """
    table = read_table(spark, tables_dir, "drink_catalog")
    drinks = published_drinks(table)
    routed = routing.route_by_milk(drinks)
    topic_side = (routed.groupBy(milk_category(F.col("milk")).alias("category"))
                        .agg(F.count(F.lit(1)).alias("topic_count")))
    return C.reconcile_categories(table, topic_side)


# Oracle SQL (DuckDB) over the tables registered as views under their names.
CATALOG_TABLE_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS row_count FROM drink_catalog"

CATALOG_OVER_200_COUNT_SQL = (
    "SELECT COUNT(*) FILTER (WHERE calories > 200)::BIGINT AS row_count FROM drink_catalog")

MILK_LABEL_SQL = """
SELECT id, milk,
       CASE WHEN milk = 0 THEN 'Без молока' WHEN milk = 5 THEN 'Кокосове молоко'
            ELSE 'Інші типи молока' END AS milk_label
FROM drink_catalog
"""

MILK_CATEGORY_COUNTS_SQL = """
WITH c AS (
  SELECT CASE WHEN milk = 0 THEN 'Без молока' WHEN milk = 5 THEN 'Кокосове молоко'
              ELSE 'Інші типи молока' END AS label, COUNT(*)::BIGINT AS row_count
  FROM drink_catalog WHERE calories > 200 GROUP BY 1)
SELECT label,
       ROW_NUMBER() OVER (ORDER BY CASE label WHEN 'Без молока' THEN 1 WHEN 'Інші типи молока' THEN 2
                                               ELSE 3 END)::INT AS position,
       row_count
FROM c ORDER BY position
"""

CATALOG_CHECKS_SQL = """
WITH t AS (SELECT COUNT(*)::BIGINT AS n, COUNT(*) FILTER (WHERE calories > 200)::BIGINT AS o FROM drink_catalog),
c AS (
  SELECT CASE WHEN milk = 0 THEN 'Без молока' WHEN milk = 5 THEN 'Кокосове молоко'
              ELSE 'Інші типи молока' END AS label, COUNT(*)::BIGINT AS row_count
  FROM drink_catalog WHERE calories > 200 GROUP BY 1)
SELECT 'total' AS check_name, NULL::VARCHAR AS label, NULL::INT AS position, n AS row_count FROM t
UNION ALL SELECT 'over_200', NULL, NULL, o FROM t
UNION ALL SELECT 'by_milk', label,
       ROW_NUMBER() OVER (ORDER BY CASE label WHEN 'Без молока' THEN 1 WHEN 'Інші типи молока' THEN 2
                                               ELSE 3 END)::INT, row_count FROM c
"""

CATALOG_NO_MILK_CALORIES_SQL = """
SELECT 'no_milk_calories_sum' AS total_name, SUM(COALESCE(calories, 0))::BIGINT AS total_value
FROM drink_catalog WHERE COALESCE(milk, 0) = 0
GROUP BY 1
"""

RECONCILE_ROUTES_SQL = """
WITH t AS (
  SELECT CASE WHEN milk = 0 THEN 'no_milk' WHEN milk = 5 THEN 'coconut' ELSE 'other' END AS category,
         COUNT(*) AS table_count
  FROM drink_catalog WHERE calories > 200 GROUP BY 1),
p AS (
  SELECT CASE WHEN COALESCE(milk, 0) = 0 THEN 'no_milk' WHEN milk = 5 THEN 'coconut' ELSE 'other' END AS category,
         COUNT(*) AS topic_count
  FROM drink_catalog WHERE COALESCE(calories, 0) > 200 GROUP BY 1)
SELECT COALESCE(t.category, p.category) AS category,
       COALESCE(table_count, 0)::BIGINT AS table_count, COALESCE(topic_count, 0)::BIGINT AS topic_count,
       (COALESCE(topic_count, 0) - COALESCE(table_count, 0))::BIGINT AS difference
FROM t FULL OUTER JOIN p ON t.category = p.category
"""

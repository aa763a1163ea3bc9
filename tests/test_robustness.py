"""Long and broken values, failing writes, empty results and records that come again or very late."""

import json

import pytest
from pyspark.sql import functions as F

from brewstream import schemas as S
from brewstream.functions.csv_fields import split_fields
from brewstream.functions.json_values import is_json_object, parse_json_value
from brewstream.sources.catalog_table import clear_table, read_catalog, replace_table


def test_a_quoted_field_of_any_length(spark):
    long = 'x,""' * 12_500
    row = spark.createDataFrame([(f'a,"{long}",b',)], "line string").select(split_fields(F.col("line")).alias("f")).first()
    assert row.f == ["a", long.replace('""', '"'), "b"]


@pytest.mark.parametrize(("text", "is_object"), [
    ('{"a":1}', True), (' {"a":{"b":[1]}} \n', True), ('{"a":1}}', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False),
    ("[]", False), ("null", False), ("", False), (None, False), ('{"a":', False), ('{"a":1,"a":2}', True)])
def test_only_whole_objects_count(spark, text, is_object):
    values = spark.createDataFrame([(text,)], "v string")
    assert values.select(is_json_object(F.col("v"), parse_json_value(F.col("v")))).first()[0] is is_object


def test_a_failed_write_keeps_the_table(spark, tmp_path):
    path = str(tmp_path / "catalog")
    rows = spark.createDataFrame([(i, f"p{i}", *[None] * 14) for i in range(5)], S.CATALOG_SCHEMA)
    replace_table(rows, path)
    broken = rows.withColumn("product_name", F.when(F.col("id") > 2, F.raise_error(F.lit("broken row"))).otherwise("x"))
    with pytest.raises(Exception, match="broken row"):
        replace_table(broken, path)
    assert sorted(r.product_name for r in read_catalog(spark, path).collect()) == [f"p{i}" for i in range(5)]
    clear_table(spark, path)
    assert read_catalog(spark, path).count() == 0


def _records(spark, path, topic, rows):
    # Made-up topic records.
    data = [(topic, 0, offset, ts, "p", json.dumps(value) if value else "n/a") for offset, ts, value in rows]
    spark.createDataFrame(data, S.ENVELOPE_SCHEMA).write.mode("append").parquet(path)

"""Mended, paired and raw records against plain Python, and repeated names in JSON values."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from brewstream import schemas as S
from brewstream.functions.json_values import is_json_object, parse_json_value
from brewstream.operators.repair import repaired_names
from brewstream.plans import republishing, topic_reports
from brewstream.sources.kafka import from_kafka
from brewstream.sources.topics import read_topics
from tests import brute_force as B


def _mended(value, field):
    start, end = '{"product_name":"', f'","{field}":'
    if value is None or B.as_object(value) is not None or not value.startswith(start) or end not in value[len(start):]:
        return None
    name, rest = value[len(start):].split(end, 1)
    found = B.as_object(start[:-1] + json.dumps(name) + end[1:] + rest)
    return found and (name, found)


def test_repair_equals_plain_python(spark, odd_dir):
    expected = {}
    for table, field in republishing.FIELD_AFTER_NAME.items():
        for r in B.distinct(B.rows(f"{odd_dir}/{table}.parquet")):
            if found := _mended(r["msg_value"], field):
                expected[r["topic_name"], r["topic_part"], r["msg_offset"]] = (r["msg_key"], *found)
    rows = republishing.repair_rejects(spark, odd_dir).collect()
    assert {tuple(r[:3]): (r.msg_key, r.product_name, json.loads(r.msg_value)) for r in rows} == expected
    assert len(rows) == len(expected) > 0


def test_mended_records_join_their_topic_and_need_no_second_repair(spark, tmp_path):
    # Made-up values: broken names with escapes, anchors and line breaks in them, and some that can't be mended.
    names = ['a "b" c', 'back\\slash "x"', 'line\n"break"', '"', 'trick","size":1,"x":"']
    values = [f'{{"product_name":"{n}","size":"s","milk":1}}' for n in names] + ['{"product_name":"cut "off","si', "", None, '{"size":"s","product_name":"a"b"}',
                                                                               '{"product_name":"fine","size":"s"}']
    rows = [(S.DRINKS_TOPIC, 0, i, datetime(2026, 3, 1), None, v) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, S.ENVELOPE_SCHEMA)
    mended = repaired_names(records, "size")
    assert {r.msg_offset: (r.product_name, json.loads(r.msg_value)) for r in mended.collect()} == {
        i: found for i, v in enumerate(values) if (found := _mended(v, "size"))}
    republishing.append_repaired(mended, records, str(tmp_path / "topics"))
    written = read_topics(spark, str(tmp_path / "topics"))
    assert sorted(r.msg_offset for r in written.collect()) == [len(values) + r.msg_offset for r in mended.orderBy("msg_offset").collect()]
    assert repaired_names(written, "size").count() == 0


def test_every_row_becomes_two_records_of_one_time(spark, odd_dir, tmp_path):
    table = B.rows(f"{odd_dir}/drink_catalog.parquet")
    rows = republishing.publish_pairs(spark, odd_dir).collect()
    assert len({r.msg_ts for r in rows}) == 1
    value = lambda r, fields: {f: r[f] if r[f] is not None or f in S.TEXT_FIELDS else 0 for f in fields}
    expected = {(r["id"], topic): (r["product_name"], value(r, fields)) for r in table
                for topic, fields in ((S.DRINKS_TOPIC, S.DRINK_FIELDS), (S.NUTRITION_TOPIC, S.NUTRITION_FIELDS))}
    assert {(r.id, r.topic_name): (r.msg_key, json.loads(r.msg_value)) for r in rows} == expected
    assert len(rows) == 2 * len(table)
    store = str(tmp_path / "topics")
    for _ in range(2):
        republishing.publish_pairs_job(spark.read.parquet(f"{odd_dir}/drink_catalog.parquet"), store)
    written = read_topics(spark, store)
    assert written.count() == written.select("topic_name", "msg_offset").distinct().count() == 4 * len(table)


def test_raw_rows_read_back_as_they_were(spark, odd_dir):
    raw = republishing.broker_records(spark, odd_dir)
    rows = [r for table in republishing.FIELD_AFTER_NAME for r in B.distinct(B.rows(f"{odd_dir}/{table}.parquet"))]
    text = lambda v: None if v is None else bytes(v)
    assert {(r.topic, r.partition, r.offset): (text(r.key), text(r.value)) for r in raw.collect()} == {
        (r["topic_name"], r["topic_part"], r["msg_offset"]): tuple(v if v is None else v.encode() for v in (r["msg_key"], r["msg_value"])) for r in rows}
    back = from_kafka(raw)
    assert back.exceptAll(topic_reports.topic_union(spark, odd_dir)).count() == 0 and back.count() == len(rows)


@pytest.mark.parametrize(("text", "sound"), [('{"a":1},"end of value"', False), ('{"a":1},"end of value","end of value"', False), ('{"a":1,"a":2}', True)])
def test_no_text_passes_as_an_object_by_its_end(spark, text, sound):
    values = spark.createDataFrame([(text,)], "v string")
    assert values.select(is_json_object(F.col("v"), parse_json_value(F.col("v")))).first()[0] is sound

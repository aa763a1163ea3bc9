"""Spark queries against single-process versions of the same rules, on the odd-rows tables."""

import json
import os

import pytest

from brewstream.plans import catalog_reports, loading, topic_reports
from tests import brute_force as B


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables missing")
    return path


def _t(tables, name):
    return B.rows(os.path.join(tables, f"{name}.parquet"))


def test_line_errors(spark, tables):
    got = {r.line_id: (r.file_name, r.line_no, r.reason, r.column_name, r.field_text)
           for r in catalog_reports.catalog_line_errors(spark, tables).collect()}
    assert got == B.line_errors(_t(tables, "menu_csv"))


def test_csv_fields(spark, tables):
    expected = {}
    for r in _t(tables, "menu_csv"):
        if r["line_no"] == 1:
            continue
        f = B.split_csv(r["line"])
        expected[r["line_id"]] = (len(f), *(f + [None] * 15)[:15])
    cols = ["field_count"] + B.CATALOG_FIELDS
    got = {r.line_id: tuple(r[c] for c in cols) for r in catalog_reports.catalog_csv_fields(spark, tables).collect()}
    assert got == expected


def test_load_catalog(spark, tables):
    got = sorted(tuple(r) for r in loading.load_catalog(spark, tables).collect())
    assert got == B.load_catalog(_t(tables, "menu_csv"))


def test_decode_drinks(spark, tables):
    expected = {}
    for t in ("menu_topic", "drink_topic"):
        for r in B.distinct(_t(tables, t)):
            expected[(r["topic_name"], r["topic_part"], r["msg_offset"])] = B.decode_drink(B.as_object(r["msg_value"]))
    cols = ["is_object", "product_name", "size", "milk", "whip", "serv_size_m_l", "calories"]
    got = {(r.topic_name, r.topic_part, r.msg_offset): tuple(r[c] for c in cols)
           for r in topic_reports.decode_drinks(spark, tables).collect()}
    assert got == expected


def test_bad_records(spark, tables):
    expected = {}
    for t in ("menu_topic", "drink_topic", "nutrition_topic"):
        for r in B.distinct(_t(tables, t)):
            reason = B.reject_reason(t, r)
            if reason:
                expected[(r["topic_name"], r["topic_part"], r["msg_offset"])] = (reason, r["msg_key"], r["msg_value"])
    got = {(r.topic_name, r.topic_part, r.msg_offset): (r.reason, r.msg_key, r.msg_value)
           for r in topic_reports.bad_records(spark, tables).collect()}
    assert got == expected


def test_payload_field_census(spark, tables):
    expected = {}
    for t in ("menu_topic", "drink_topic", "nutrition_topic"):
        for r in B.distinct(_t(tables, t), ("topic_name", "topic_part", "msg_offset")):
            obj = B.as_object(r["msg_value"])
            for k, v in (obj or {}).items():
                c = expected.setdefault((r["topic_name"], k), [0, 0])
                c[0] += 1
                c[1] += v is None
    got = {(r.topic_name, r.field_name): [r.record_count, r.null_count]
           for r in topic_reports.payload_field_census(spark, tables).collect()}
    assert got == expected

"""Jobs that restore, complete or continue what was published, against plain Python."""

import json
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from brewstream import schemas as S
from brewstream.operators.publishing import held_drinks
from brewstream.operators.rebuild import rebuilt_products, unusable_records
from brewstream.operators.spellings import key_spellings, plain_spelling
from brewstream.plans import loading, republishing, topic_reports
from brewstream.sources.catalog_table import read_catalog, replace_table
from brewstream.sources.topics import read_topics
from tests import brute_force as B

AT = datetime(2026, 3, 1)


def _double(found, name):
    value = found.get(name)
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def _field(found, name):
    read = B.str_read if name in S.TEXT_FIELDS else B.int_read if name in S.INT_FIELDS else _double
    return read(found, name)


def _last(records):
    last = {}
    for r in records:
        if r["msg_key"] is not None and (r["msg_value"] is None or B.as_object(r["msg_value"]) is not None):
            order = (r["msg_ts"], r["topic_part"], r["msg_offset"])
            if r["msg_key"] not in last or order > last[r["msg_key"]][0]:
                last[r["msg_key"]] = order, B.as_object(r["msg_value"])
    return {key: found for key, (_, found) in last.items()}


def _rebuilt(drinks, nutrition):
    nutrition = _last(nutrition)
    return {key: (*[_field(found, name) for name in S.DRINK_FIELDS[1:]], *[_field(nutrition.get(key) or {}, name) for name in S.NUTRITION_FIELDS[1:]])
            for key, found in _last(drinks).items() if found is not None}


def _records(spark, rows, topic=S.DRINKS_TOPIC):
    return spark.createDataFrame([(topic, 0, i, AT + timedelta(seconds=at), key, value) for i, (at, key, value) in enumerate(rows)], S.ENVELOPE_SCHEMA)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_the_rebuilt_catalogue_equals_plain_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = loading.rebuild_catalog(spark, folder).collect()
    expected = _rebuilt(B.rows(f"{folder}/drink_topic.parquet"), B.rows(f"{folder}/nutrition_topic.parquet"))
    assert {r.product_name: tuple(r)[2:] for r in rows} == expected
    assert sorted(r.id for r in rows) == list(range(1, len(expected) + 1))


def test_deletions_hold_and_older_records_fill_no_gaps(spark):
    # Made-up records: a product deleted, one deleted and back, one whose last value is broken, one with a gap.
    drinks = _records(spark, [(1, "gone", '{"size":"s"}'), (2, "gone", None), (1, "back", None), (2, "back", '{"milk":"+3","calories":9.9}'),
                              (1, "broken", '{"size":"m"}'), (2, "broken", '{"size"'), (1, "gap", '{"size":"m","milk":1}'), (2, "gap", '{"milk":2}'),
                              (1, None, '{"size":"s"}')])
    nutrition = _records(spark, [(1, "back", '{"sugar_g":1.5,"fiber_g":"2"}'), (1, "gap", '{"sugar_g":1}'), (2, "gap", None)], S.NUTRITION_TOPIC)
    found = {r.product_name: (r.size, r.milk, r.calories, r.sugar_g, r.fiber_g) for r in rebuilt_products(drinks, nutrition).collect()}
    assert found == {"back": (None, 3, 9, 1.5, None), "broken": ("m", None, None, None, None), "gap": (None, 2, None, None, None)}
    assert {(r.msg_offset, r.reason) for r in unusable_records(drinks.union(drinks)).collect()} == {(5, "not_object"), (8, "null_key")}


def test_a_rebuild_that_fails_leaves_the_table(spark, tmp_path):
    paths = loading.RunPaths(str(tmp_path))
    before = _records(spark, [(1, "a", "{}")])
    replace_table(rebuilt_products(before, before.limit(0)).withColumn("id", F.lit(1)), paths.catalog)
    failing = _records(spark, [(1, "b", "{}")]).withColumn("msg_key", F.when(F.raise_error(F.lit("made-up failure")).isNull(), "b"))
    with pytest.raises(Exception, match="made-up failure"):
        loading.rebuild_catalog_job(failing, before.limit(0), paths)
    assert [r.product_name for r in read_catalog(spark, paths.catalog).collect()] == ["a"]


def _held(value):
    found = B.as_object(value)
    if found is None or sorted(found) != sorted(S.DRINK_FIELDS):
        return None
    if any(isinstance(found[f], bool) or not isinstance(found[f], (int, float)) for f in S.DRINK_FIELDS if f not in S.TEXT_FIELDS):
        return None
    return tuple(found[f] for f in S.DRINK_FIELDS)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_only_unpublished_drinks_are_appended(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    held = {(r["msg_key"], _held(r["msg_value"])) for r in B.rows(f"{folder}/menu_topic.parquet")}
    expected = {}
    for r in B.rows(f"{folder}/drink_catalog.parquet"):
        drink = tuple(r[f] if f in S.TEXT_FIELDS or r[f] is not None else 0 for f in S.DRINK_FIELDS)
        if (drink[0], drink) not in held:
            expected[drink] = min(r["id"], expected.get(drink, r["id"]))
    run = lambda: republishing.publish_changes_job(spark.read.parquet(f"{folder}/drink_catalog.parquet"), topic_reports.all_topics(spark, folder, ["menu_topic"]),
                                                   str(tmp_path / "topics")).collect()
    rows = run()
    assert {(r.id, r.msg_key, tuple(json.loads(r.msg_value).values())) for r in rows} == {(i, d[0], d) for d, i in expected.items()}
    assert len(rows) == len(expected) > 0
    assert run() == [] and read_topics(spark, str(tmp_path / "topics")).count() == len(rows)


def test_which_values_hold_a_drink(spark):
    # Made-up values around one drink: reordered, with other number forms, and with fields that don't match.
    rest = '"whip":0,"serv_size_m_l":1,"calories":'
    values = {f'{{"size":null,"product_name":"\\u0061","milk":5.0,{rest}2.1e2}}': True, f'{{"product_name":"a","size":null,"milk":5,{rest}"210"}}': False,
              f'{{"product_name":"a","size":null,"milk":5,{rest}210.5}}': False, f'{{"product_name":"a","size":null,"milk":5,{rest}210,"x":1}}': False,
              f'{{"product_name":"a","milk":5,{rest}210}}': False, f'{{"product_name":"a","size":1,"milk":5,{rest}210}}': False,
              f'{{"product_name":"b","product_name":"a","size":null,"milk":5,{rest}210}}': True, f'{{"product_name":"a","size":null,"milk":null,{rest}210}}': False}
    for value, holds in values.items():
        assert [tuple(r) for r in held_drinks(_records(spark, [(1, "a", value)])).collect()] == [("a", "a", None, 5, 0, 1, 210)] * holds, value


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_spellings_equal_plain_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    counts, products = defaultdict(Counter), defaultdict(set)
    for table in topic_reports.TOPIC_TABLES:
        for r in B.distinct(B.rows(f"{folder}/{table}.parquet")):
            if r["msg_key"] is not None:
                counts[r["msg_key"]][table] += 1
                products[" ".join(unicodedata.normalize("NFC", r["msg_key"]).lower().split())].add(r["msg_key"])
    expected = {(key, min(keys, key=lambda k: (-counts[k].total(), k)), *[counts[key][t] for t in topic_reports.TOPIC_TABLES])
                for keys in products.values() if len(keys) > 1 for key in keys}
    rows = topic_reports.key_spellings(spark, folder).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0


def test_spelling_rules(spark):
    assert plain_spelling(" Café \t LATTE ") == "café latte"
    assert plain_spelling("cafe_latte") != plain_spelling("cafe latte") and plain_spelling("a​b") != plain_spelling("a b")
    keys = _records(spark, [(1, k, None) for k in ("b", "B", "B ", None, "c", "b́")])
    assert {tuple(r) for r in key_spellings(keys.union(keys), {S.DRINKS_TOPIC: "n"}).collect()} == {("b", "B", 1), ("B", "B", 1), ("B ", "B", 1)}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_complete_records_equal_the_last_loaded_rows(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected, sides = {}, defaultdict(Counter)
    for r in loading.load_catalog(spark, folder).orderBy("id").collect():
        expected[r.product_name] = tuple(r[f] for f in ("id", *S.CATALOG_FIELDS[1:]))
        sides[r.product_name][r.calories >= 200] += 1
    rows = loading.catalog_flow_complete_info(spark, folder).collect()
    assert {r.product_name: tuple(r)[1:] for r in rows} == {name: (*row, sides[name][True], sides[name][False]) for name, row in expected.items()}
    assert len(rows) == len(expected) > 0

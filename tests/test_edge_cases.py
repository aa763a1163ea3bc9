"""Hand-worked routing, totals and join cases on small rows built here."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from brewstream import schemas as S
from brewstream.operators import catalog as C
from brewstream.operators import joins
from brewstream.plans.published import published_drinks


def _catalog(spark, rows):
    data = [(i + 1, name, "tall", milk, 0, 300, cal) + (None,) * 9 for i, (name, milk, cal) in enumerate(rows)]
    return spark.createDataFrame(data, S.CATALOG_SCHEMA)


ROUTING_ROWS = [("A", 0, 201), ("B", 0, 200), ("C", 5, 350), ("D", 3, 250), ("E", 0, 50), ("F", 5, 199),
                ("G", None, 300), ("H", 1, None)]


def _records(spark, rows):
    # Made-up drink or nutrition records for the join cases.
    return spark.createDataFrame(rows, S.ENVELOPE_SCHEMA)


def test_join_bounds_and_latest(spark):
    t0 = datetime(2026, 3, 1, 10, 0, 0)
    def drink(off, key, ts):
        return ("drinks-info", 0, off, ts, key, json.dumps({"product_name": key or "null", "calories": 100}))
    def nut(off, key, ts):
        return ("nutrition-info", 0, off, ts, key, json.dumps({"product_name": key or "null", "sodium_mg": off}))
    drinks = _records(spark, [drink(1, "a", t0), drink(2, "b", t0), drink(3, "c", t0), drink(4, None, t0),
                              drink(5, "x_y", t0)])
    nutrition = _records(spark, [nut(1, "a", t0 - timedelta(minutes=5)), nut(2, "a", t0 + timedelta(minutes=5)),
                                 nut(3, "b", t0 + timedelta(minutes=5, milliseconds=1)), nut(4, None, t0),
                                 nut(5, "x_y", t0 + timedelta(minutes=1)), nut(6, "x_y", t0 + timedelta(minutes=2))])
    pairs = joins.interval_join(joins.drink_side(drinks, True), joins.nutrition_side(nutrition, True))
    got = sorted((r.msg_key, r.nutrition_offset) for r in pairs.collect())
    assert got == [("a", 1), ("a", 2), ("x_y", 5), ("x_y", 6)]
    latest = {r.product_name: r.nutrition_offset for r in joins.latest_pairs(pairs).collect()}
    assert latest == {"a": 2, "x_y": 6}


def test_hot_key_pairs_are_exact(spark):
    """A key holding most rows pairs only within the window, never all with all."""
    t0 = datetime(2026, 3, 1, 0, 0, 0)
    drinks = _records(spark, [("drinks-info", 0, i, t0 + timedelta(minutes=4 * i), "hot",
                               '{"product_name":"hot","calories":1}') for i in range(300)])
    nutrition = _records(spark, [("nutrition-info", 0, i, t0 + timedelta(minutes=4 * i + 2), "hot", "{}")
                                 for i in range(300)])
    pairs = joins.interval_join(joins.drink_side(drinks), joins.nutrition_side(nutrition))
    expected = sum(1 for i in range(300) for j in range(300) if abs(4 * i - (4 * j + 2)) <= 5)
    assert pairs.count() == expected


def test_publishing_twice_appends_again(spark, tmp_path):
    from brewstream.plans.loading import publish_table_job
    from brewstream.sources.topics import read_topics
    store = str(tmp_path / "topics")
    table = _catalog(spark, ROUTING_ROWS)
    first = publish_table_job(spark, table, store)
    second = publish_table_job(spark, table, store)
    records = read_topics(spark, store, [S.CATALOG_TOPIC])
    assert (first, second) == (0, len(ROUTING_ROWS))
    assert records.count() == 2 * len(ROUTING_ROWS)
    assert records.select("msg_offset").distinct().count() == 2 * len(ROUTING_ROWS)
    drinks = published_drinks(table)
    assert drinks.count() * 2 == records.where(F.col("msg_value").isNotNull()).count()

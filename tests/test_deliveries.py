"""Jobs over a consumer's deliveries against plain Python: counts, history, lateness, readers and coalesced updates."""

import json
from datetime import datetime, timedelta
from pyspark.sql.types import LongType, StructField, StructType

from brewstream import schemas as S
from brewstream.operators import deliveries as D
from brewstream.operators.numbering import with_maximum_before
from brewstream.sources.tables import stream_topic_dump
from brewstream.streaming.sinks import drain_new_records, files_per_batch

FEED = StructType([*S.ENVELOPE_SCHEMA.fields, StructField("arrival_no", LongType()), StructField("batch_id", LongType())])


def _latest(rows):
    return {r.product_name: (r.drink_offset, r.nutrition_offset, json.loads(r.merged_value)) for r in rows}


def test_a_record_on_time_may_find_its_partner_given_up(spark):
    # Made-up deliveries: another product's record moves the clock on before the second record arrives.
    start = datetime(2026, 3, 1)
    rows = [(S.DRINKS_TOPIC, 1, 0, "p"), (S.DRINKS_TOPIC, 2, 16, "q"), (S.NUTRITION_TOPIC, 3, 5, "p"), (S.NUTRITION_TOPIC, 4, 0, "p")]
    feed = spark.createDataFrame([(topic, 0, n, start + timedelta(minutes=at), key, f'{{"product_name":"{key}","calories":1}}', n, 1)
                                  for topic, n, at, key in rows], FEED)
    got = D.late_pairs(feed).orderBy("nutrition_offset").collect()
    assert [(r.nutrition_offset, r.status, r.reason, r.delay_ms) for r in got] == [
        (3, "dropped", "partner_expired", 60_000), (4, "dropped", "arrived_late", 60_000)]


def test_running_maximum(spark):
    values = [(i, (i * 7919) % 1000 + i // 4) for i in range(3000)]
    rows = with_maximum_before(spark.createDataFrame(values, "at int, v int").repartition(5), ["at"], "v", "most").orderBy("at").collect()
    assert [r.most for r in rows] == [None, *[max(v for _, v in values[:i]) for i in range(1, 3000)]]


def _append(spark, path, topic, rows):
    # Made-up records of product p.
    data = [(topic, 0, offset, datetime(2026, 3, 1) + timedelta(seconds=at), "p", json.dumps({"product_name": "p", "calories": offset})) for offset, at in rows]
    spark.createDataFrame(data, S.ENVELOPE_SCHEMA).write.mode("append").parquet(path)


def test_each_reader_drains_what_is_new_to_it(spark, tmp_path):
    topic = str(tmp_path / "topic")
    drain = lambda reader: sorted(r.msg_offset for r in drain_new_records(stream_topic_dump(spark, topic), str(tmp_path / reader)).collect())
    _append(spark, topic, S.DRINKS_TOPIC, [(1, 0), (2, 0)])
    assert drain("a") == [1, 2]
    assert drain("a") == []
    _append(spark, topic, S.DRINKS_TOPIC, [(3, 0)])
    assert drain("a") == [3]
    assert drain("b") == [1, 2, 3]


def test_replays_take_few_batches_however_many_files(spark, tmp_path):
    path = str(tmp_path / "files")
    spark.range(40).repartition(40).write.parquet(path)
    files = len(spark.read.parquet(path).inputFiles())
    at_once = files_per_batch(spark, path, "id long", 8)
    assert files > 8 and files / 8 <= at_once < files / 8 + 1
    assert files_per_batch(spark, path, "id long", 1000) == 1

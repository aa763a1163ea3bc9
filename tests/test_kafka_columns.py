from datetime import datetime

from brewstream.schemas import ENVELOPE_COLUMNS
from brewstream.sources.kafka import from_kafka, to_kafka


def test_records_keep_their_content_both_ways(spark):
    at = datetime(2026, 3, 1, 10)
    rows = [("Café".encode(), b'{"milk":0}', "drinks-info", 2, 7, at, 0), (None, None, "drinks-info", 0, 8, at, 0)]
    source = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    records = from_kafka(source)
    assert records.columns == ENVELOPE_COLUMNS
    assert [tuple(r) for r in records.collect()] == [
        ("drinks-info", 2, 7, at, "Café", '{"milk":0}'), ("drinks-info", 0, 8, at, None, None)]
    written = to_kafka(records)
    assert written.columns == ["topic", "key", "value"]
    assert written.collect() == source.select("topic", "key", "value").collect()

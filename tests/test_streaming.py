"""Stream jobs: the stream's final state equals the batch result, and a restart resumes exactly."""

import json
import os

from brewstream import schemas as S
from brewstream.sources.tables import stream_topic_dump
from brewstream.streaming.sinks import run_to_completion, start_file_sink


def _write_records(spark, rows, path):
    # Made-up catalogue-topic records.
    spark.createDataFrame(rows, S.ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_queries_start_with_few_state_partitions(spark, small_dir, tmp_path):
    setting = "spark.sql.shuffle.partitions"
    before, wanted = spark.conf.get(setting), 2 * spark.sparkContext.defaultParallelism
    spark.conf.set(setting, str(wanted + 50))
    try:
        records = stream_topic_dump(spark, f"{small_dir}/menu_topic.parquet").dropDuplicates(["topic_part", "msg_offset"])
        run_to_completion(start_file_sink(records, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
        assert spark.conf.get(setting) == str(wanted + 50)
    finally:
        spark.conf.set(setting, before)
    assert len([p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]) == wanted

"""Jobs give right results with Spark's default settings, on rows made up for the tests."""

import pytest

from claimlake.functions import json as J
from claimlake.functions.text import map_last_wins
from claimlake.operators import failures, feed
from claimlake.sources import sinks
from pyspark.sql import functions as F


@pytest.fixture()
def plain(spark):
    before = spark.conf.get("spark.sql.mapKeyDedupPolicy")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "EXCEPTION")
    yield spark
    spark.conf.set("spark.sql.mapKeyDedupPolicy", before)


def test_a_repeated_key_keeps_its_last_value(plain):
    df = plain.createDataFrame([([("a", "1"), ("b", "2"), ("a", "3")],), ([],), (None,)], "e array<struct<key:string,value:string>>")
    assert [r[0] for r in df.select(map_last_wins(F.col("e"))).collect()] == [{"a": "3", "b": "2"}, {}, None]
    headers = plain.createDataFrame([([("k", b"1"), ("k", b"2"), (None, b"3")],), (None,)], "h array<struct<key:string,value:binary>>")
    assert [r[0] for r in headers.select(feed.header_map(F.col("h"))).collect()] == [{"k": "2"}, {}]


def test_replayed_tasks_reset_a_stored_count(plain):
    df = plain.createDataFrame([("t.dlq", 0, 5, "x", "t", '{"a": 1, "retry_count": 3}')],
                               "topic string, partition int, offset long, trace_id string, target string, task string")
    df = df.withColumn("_task", F.parse_json("task")).withColumn("_l", F.struct(F.col("target").alias("original_topic")))
    task = failures.replayed_tasks(df).first().task
    assert sorted(task.strip("{}").split(",")) == ['"a":1', '"replayed_from_dlq":true', '"retry_count":0']


def test_only_whole_objects_are_json_objects(plain):
    df = plain.createDataFrame([('{"a":1}',), ('\n {"a":1}\t',), ('{"a":1} junk',), ("[1]",), (None,)], "s string")
    assert [r[0] for r in df.select(J.parse_object("s").isNotNull()).collect()] == [True, True, False, False, False]


def test_merges_at_a_uri_keep_all_rows(spark, tmp_path):
    path = f"file://{tmp_path}/merged"
    for key in ("a", "b", "c"):
        sinks.merge_into(spark, path, spark.createDataFrame([(key, 1)], "id string, seq int"), ["id"], ["seq"]).collect()
    assert sorted(r.id for r in sinks.read_merged(spark, path).collect()) == ["a", "b", "c"]

"""Sinks: aligned appends, merges by bucket, topic files."""

import os
import tempfile

from pyspark.sql import functions as F

from claimlake.sources import sinks


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merge_into_is_idempotent_and_keeps_untouched_buckets(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="claimlake-merge-"), "projects")
    changes = spark.createDataFrame([(f"p{i}", "open", 1) for i in range(40)] + [("p1", None, 3), ("p40", None, 2)],
                                    "project_id string, status string, seq int")
    first = sinks.merge_into(spark, path, changes, ["project_id"], ["seq"], buckets=8).first()
    assert (first.inserted, first.updated) == (41, 0)
    rows = sorted(map(tuple, sinks.read_merged(spark, path).collect()))
    again = sinks.merge_into(spark, path, changes, ["project_id"], ["seq"]).first()
    assert (again.inserted, again.updated) == (0, 41)
    assert sorted(map(tuple, sinks.read_merged(spark, path).collect())) == rows
    assert ("p1", "open") in rows and ("p40", None) in rows and len(rows) == 41
    before = _files(path)
    one = spark.createDataFrame([("p7", "closed", "new", 1)], "project_id string, status string, note string, seq int")
    sinks.merge_into(spark, path, one, ["project_id"], ["seq"])
    replaced = {os.path.dirname(f) for f in before ^ _files(path)}
    assert len(replaced) == 1 and len({os.path.dirname(f) for f in before}) > 1
    after = {r.project_id: (r.status, r.note) for r in sinks.read_merged(spark, path).collect()}
    assert after["p7"] == ("closed", "new") and after["p8"] == ("open", None) and len(after) == 41


def test_merge_by_version_changes_only_new_versions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="claimlake-merge-"), "templates")
    columns = "task_id int, name string, modified string, seq int"
    stored = [(1, "a", "v1", 0), (2, "b", None, 0), (3, "c", "v1", 0)]
    sinks.merge_into(spark, path, spark.createDataFrame(stored, columns), ["task_id"], ["seq"], version="modified")
    later = [(1, "A", "v1", 0), (2, "B", None, 0), (3, "C", "v2", 0), (4, "D", None, 0)]
    counts = sinks.merge_into(spark, path, spark.createDataFrame(later, columns), ["task_id"], ["seq"],
                              version="modified").first()
    assert (counts.inserted, counts.updated) == (1, 2)
    assert sorted(r.name for r in sinks.read_merged(spark, path).collect()) == ["B", "C", "D", "a"]


def test_append_aligns_adds_columns_and_keeps_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="claimlake-append-"), "events")
    a = spark.createDataFrame([("e1", 5, 2025, 1)], "id string, size bigint, year int, day int")
    b = spark.createDataFrame([("e2", "n", "7", "2025", "2"), ("e3", None, "many", "2025", "2")],
                              "id string, note string, size string, year string, day string")
    sinks.append(a, path, ["year", "day"])
    sinks.append(b, path)
    sinks.append(b.limit(0), path)
    rows = sinks.read_stored(spark, path).orderBy("id").collect()
    assert [(r.id, r.size, r.note, r.year, r.day) for r in rows] == [
        ("e1", 5, None, 2025, 1), ("e2", 7, "n", 2025, 2), ("e3", None, None, 2025, 2)]
    assert os.path.isdir(os.path.join(path, "year=2025", "day=2"))


def test_topic_files(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="claimlake-topic-"), "out")
    msgs = spark.createDataFrame([("t.a", b"k", b"{}", [("h", b"v")])],
                                 "topic string, key binary, value binary, headers array<struct<key:string,value:binary>>")
    sinks.write_topic_files(msgs, path)
    back = spark.read.parquet(path).select("topic", F.col("key").cast("string").alias("k")).collect()
    assert [(r.topic, r.k) for r in back] == [("t.a", "k")]

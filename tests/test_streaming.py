"""The streaming ingest writes the same rows as the batch jobs, and a restart repeats nothing."""

import os
import shutil
import tempfile

from claimlake.plans.common import estimate_event_rows
from claimlake.streaming import ingest


def _staged(folder, run):
    """A stream source folder holding a copy of the small sample feed."""
    src = os.path.join(run, "source")
    os.makedirs(src)
    shutil.copy(os.path.join(folder, "estimate_messages.parquet"), os.path.join(src, "part-0.parquet"))
    return src


def test_event_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    run = tempfile.mkdtemp(prefix="claimlake-stream-")
    source = _staged(folder, run)
    sink, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    ingest.estimate_event_stream(spark, source, sink, ckpt).awaitTermination()
    # A restart from the same checkpoint finds no new input and writes nothing more.
    ingest.estimate_event_stream(spark, source, sink, ckpt).awaitTermination()
    streamed = spark.read.parquet(os.path.join(sink, "events")).select("trace_id", "ingested_at", "raw_json")
    batch = estimate_event_rows(spark, folder).select("trace_id", "ingested_at", "raw_json")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_ingest_stream_equals_batch(spark, data_dir):
    from claimlake.plans.estimate import estimate_ingest

    folder = os.path.join(data_dir, "sf0.001")
    run = tempfile.mkdtemp(prefix="claimlake-stream-")
    source = _staged(folder, run)
    sink, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    ingest.estimate_ingest_stream(spark, source, sink, ckpt).awaitTermination()
    streamed = spark.read.parquet(os.path.join(sink, "tasks")).select("partition", "offset", "trace_id")
    batch = estimate_ingest(spark, folder).select("partition", "offset", "trace_id")
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_replayed_batch_writes_the_same_tasks(spark, data_dir):
    run = tempfile.mkdtemp(prefix="claimlake-stream-")
    source = _staged(os.path.join(data_dir, "sf0.001"), run)
    sink, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")

    def tasks():
        ingest.estimate_ingest_stream(spark, source, sink, ckpt).awaitTermination()
        return sorted(spark.read.parquet(os.path.join(sink, "tasks")).select("partition", "offset", "trace_id").collect())

    first = tasks()
    # As after a crash between the writes of the batch and its commit.
    commits = os.path.join(ckpt, "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    assert first and tasks() == first


def test_project_stream_equals_batch(spark, data_dir):
    from claimlake.plans.project import project_ingest

    folder = os.path.join(data_dir, "sf0.001")
    run = tempfile.mkdtemp(prefix="claimlake-stream-")
    src = os.path.join(run, "source")
    os.makedirs(src)
    shutil.copy(os.path.join(folder, "project_messages.parquet"), os.path.join(src, "part-0.parquet"))
    sink, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    ingest.project_event_stream(spark, src, sink, ckpt).awaitTermination()
    cols = ["trace_id", "event_type", "project_id", "ingested_at"]
    streamed = spark.read.parquet(os.path.join(sink, "events")).select(*cols)
    batch = project_ingest(spark, folder).select(*cols)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_entity_tables_of_a_stream_equal_the_batch_and_survive_a_replay(spark, data_dir):
    from claimlake.plans.entities import project_entity_load
    from claimlake.sources import entity_tables, sinks

    folder = os.path.join(data_dir, "sf0.001")
    run = tempfile.mkdtemp(prefix="claimlake-stream-")
    src = os.path.join(run, "source")
    os.makedirs(src)
    shutil.copy(os.path.join(folder, "project_messages.parquet"), os.path.join(src, "part-0.parquet"))
    sink, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")

    def load():
        lookups = os.path.join(folder, "api_responses.parquet")
        ingest.project_entity_stream(spark, src, lookups, sink, ckpt).awaitTermination()
        return {name: sorted(map(str, sinks.read_merged(spark, os.path.join(sink, name)).collect()))
                for name in entity_tables.TABLES}

    first = load()
    assert {r.table: r.rows for r in project_entity_load(spark, folder).collect()} == {n: len(r) for n, r in first.items()}
    commits = os.path.join(ckpt, "commits")  # as after a crash between the writes of the batch and its commit
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    assert first["projects"] and load() == first

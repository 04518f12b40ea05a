"""The 24-hour dedup follows the chain of kept rows exactly, in batches and in streams."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone
from claimlake.streaming.repeats import keep_first, mark_repeats
from pyspark.sql import functions as F

START = datetime(2025, 5, 1, tzinfo=timezone.utc)


def expected(rows, ttl=timedelta(days=1)):
    """Each row's (kept, kept_at), going through the rows of a key in order."""
    out, last = {}, {}
    for key, at, p, o in sorted(rows, key=lambda r: r[1:]):
        new = key not in last or at - last[key] >= ttl
        last[key] = at if new else last[key]
        out[p, o] = (new, last[key])
    return out


def test_late_events_are_new_unless_one_was_kept_within_a_day():
    kept = [100]
    assert list(keep_first(kept, [70, 85, 100, 123, 130, 76], 24)) == [True, False, False, False, True, False]
    assert kept == [70, 100, 130]


def test_stream_keeps_late_events_and_forgets_idle_traces(spark):
    run = tempfile.mkdtemp(prefix="claimlake-stream-")
    source, sink = os.path.join(run, "in"), os.path.join(run, "out")
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"

    def arrive(first, idle, *events):
        rows = [("t", 0, first + i, START + timedelta(hours=h), None, trace.encode()) for i, (trace, h) in enumerate(events)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        stream = mark_repeats(spark.readStream.schema(schema).parquet(source), F.nullif(F.col("value").cast("string"), F.lit("")), 86_400, idle)
        stream.writeStream.option("checkpointLocation", f"{run}/state").trigger(availableNow=True).start(sink, format="parquet").awaitTermination()
        found = spark.read.parquet(sink).filter(F.col("offset") >= first).orderBy("offset").collect()
        return [r.kept for r in found]

    assert arrive(0, None, ("a", 50), ("a", 60), ("a", 75), ("", 50)) == [True, False, True, False]
    assert arrive(10, None, ("a", 20), ("a", 30), ("a", 98), ("b", 50)) == [True, False, False, True]
    assert arrive(20, 0, ("b", 51)) == [False]
    assert arrive(30, 0, ("c", 0)) == [True]  # the state of b is dropped in this run, as b has been idle
    assert arrive(40, 0, ("b", 52)) == [True]

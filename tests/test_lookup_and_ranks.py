"""The snapshot lookup and the unlimited ranking against plain Python, on rows made up for these tests."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from claimlake.operators import rules, tables

START = datetime(2025, 5, 1)


def test_latest_valid_snapshot(spark):
    rng = random.Random(4)
    hours = [rng.choice(range(0, 120, 3)) for _ in range(60)]
    snaps = [(f"p{rng.randrange(3)}", START + timedelta(hours=h), i, rng.choice([200, 200, 500]), f"b{i}") for i, h in enumerate(hours)]
    snaps += [("p9", START, 100, 200, "first"), ("p9", START, 101, 200, "second")]  # fetched at one time
    times = [(START + timedelta(hours=rng.randrange(0, 170))).isoformat() + "Z" for _ in range(200)]
    events = [(f"e{i}", i, t, rng.choice(["p0", "p1", "p2", "p3"])) for i, t in enumerate(times)]
    events += [("x1", 1, None, "p1"), ("x2", 2, times[0], None), ("x3", 3, times[0], ""), ("x4", 4, "2025-05-01T01:00:00Z", "p9"), ("x4", 4, "2025-05-01T01:00:00Z", "p9")]

    def expected(event):
        name, _, time, project = event
        if not time or not project:
            return name, "failed", None
        at = datetime.fromisoformat(time[:-1])
        valid = [s for s in snaps if s[0] == project and s[1] <= at < s[1] + timedelta(days=1)]
        if not valid:
            return name, "miss", None
        best = max(valid, key=lambda s: (s[1], s[2]))
        return (name, "failed", None) if best[3] >= 400 else (name, "ok", best[4])

    got = rules.lookup_join(
        spark.createDataFrame(events, "event_id string, assignment_id long, timestamp string, project_id string"),
        spark.createDataFrame(snaps, "request_key string, fetched_at timestamp, response_id long, status_code int, body string"), 86_400)
    key = lambda row: tuple(map(str, row))
    assert sorted(((r.event_id, r.status, r.result) for r in got.collect()), key=key) == sorted(map(expected, events), key=key)


def test_unlimited_ranking_numbers_every_row(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("size"), "id").repartition(7)
    got = tables.top_rows(rows, F.col("size") >= 10, ["size", "id"], "size", True, 0, ["id"]).orderBy("rank").collect()
    want = sorted(((i * 7919 % 1000, i) for i in range(5000) if i * 7919 % 1000 >= 10), key=lambda r: (-r[0], r[1]))
    assert [(r.rank, r.size, r.id) for r in got] == [(k + 1, *row) for k, row in enumerate(want)]

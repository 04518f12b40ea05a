"""Retries and dead letters, on messages made up for these tests."""

import json
from datetime import datetime, timedelta

from claimlake.operators import failures

NOW = datetime(2025, 5, 31)
MESSAGE = "topic string, partition int, offset long, key binary, value binary, headers array<struct<key:string,value:binary>>, timestamp timestamp"


def _messages(spark, rows):
    data = [(topic, 0, i, key, value, [(k, v.encode()) for k, v in headers], NOW - timedelta(days=1)) for i, (topic, key, value, headers) in enumerate(rows)]
    return spark.createDataFrame(data, MESSAGE)


def test_retry_labels(spark):
    def headers(count="1", time="2025-05-30T00:00:00Z", target="estimate.downloads.pending"):
        return [("retry_count", count), ("scheduled_retry_time", time), ("target_topic", target)]

    cases = [(headers(), "due"), (headers()[:2], "missing_header"), (headers("-1"), "bad_count"), (headers("1.5"), "bad_count"),
             (headers("5"), "exhausted"), (headers("99999999999999"), "exhausted"), (headers(time="soon"), "bad_time"),
             (headers(time="2025-06-01T00:00:00Z"), "waiting"), (headers(time="2025-05-31T00:00:00Z"), "due"),
             (headers(target="elsewhere"), "unknown_target"), (headers("9") + [("retry_count", "2")], "due"), ([], "missing_header")]
    labels = failures.retry_labels(_messages(spark, [("t.retry", b"k", b"{}", h) for h, _ in cases]), NOW)
    assert [r.label for r in labels.orderBy("offset").collect()] == [label for _, label in cases]
    assert failures.released(labels, labels.filter("offset = 0")).count() == 2  # the first was released before


def test_dead_letter_reports(spark):
    letter = lambda trace, **more: json.dumps({"trace_id": trace, "original_topic": "t", "original_value": {"id": trace, "retry_count": 3}} | more).encode()
    rows = [("t.dlq", b"k", letter("a", error_category="auth", original_headers={"retry_count": "4"}), []),
            ("t.dlq", b"k", b"no json", []), ("t.dlq", b"k", letter("b", error_category="auth", original_headers={"retry_count": "x"}), []),
            ("t.dlq", None, None, []), ("u.dlq", b"k", letter("c", error_category="permanent"), [])]
    letters = _messages(spark, rows)
    counts = {r.topic: (r.messages, r.partitions, r.by_category) for r in failures.dlq_counts(letters).collect()}
    assert counts == {"t.dlq": (4, 1, {"auth": 2, "unparseable": 2}), "u.dlq": (1, 1, {"permanent": 1})}
    seen = failures.inspect(letters, "t.dlq", 10).collect()
    assert [(r.offset, r.trace_id, r.retry_count) for r in seen] == [(0, "a", 4), (2, "b", None)]

    actions = spark.createDataFrame(
        [("replay", "t.dlq", None, None, "a", NOW), ("replay", "t.dlq", None, None, "b", NOW - timedelta(days=2)),  # b: asked for before it came
         ("acknowledge", "t.dlq", 0, 1, None, NOW), ("purge", "u.dlq", None, None, None, NOW)],
        "action string, topic string, partition int, offset long, trace_id string, requested_at timestamp")
    replayed = failures.replayed_tasks(failures.replay_matches(failures.replay_candidates(letters), actions)).collect()
    assert [(r.dlq_offset, json.loads(r.task)) for r in replayed] == [(0, {"id": "a", "retry_count": 0, "replayed_from_dlq": True})]
    left = {r.topic: (r.total, r.acknowledged, r.replayed, r.purged, r.open) for r in failures.open_backlog(letters, actions).collect()}
    assert left == {"t.dlq": (4, 1, 1, 0, 2), "u.dlq": (1, 0, 0, 1, 0)}

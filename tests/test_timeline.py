"""Trace histories on small made-up events."""

import datetime as dt

from claimlake.operators import timeline


def at(seconds):
    return dt.datetime(2025, 5, 1, 23, 59, 50) + dt.timedelta(seconds=seconds)


def test_steps_of_all_kinds_in_order(spark):
    labels = spark.createDataFrame(
        [("a", at(0), True), ("a", at(20.5), False), (" ", at(1), True), (None, at(1), True)],
        "trace_id string, timestamp timestamp, kept boolean")
    transfers = spark.createDataFrame(
        [("a", "m1", at(5), "failed"), ("a", "m1", at(5), "failed"), ("a", "m2", at(5), "failed"), ("late", "m3", at(9), "completed")],
        "trace_id string, media_id string, created_at timestamp, status string")
    letter = b'{"trace_id": "a", "error_category": "permanent"}'
    headers = [("trace_id", b" a "), ("error_category", b"auth"), ("error_category", b"transient")]
    messages = spark.createDataFrame(
        [("x.retry", at(5), None, headers), ("x.retry", at(5), None, [("trace_id", b"a")]), ("x.retry", at(6), None, None),
         ("x.dlq", at(20.5), letter, None), ("x.dlq", at(21), b"cut {", None)],
        "topic string, timestamp timestamp, value binary, headers array<struct<key string, value binary>>")
    actions = spark.createDataFrame(
        [("a", "replay", at(90), "ops"), ("a", "purge", at(91), "ops"), (None, "replay", at(92), "ops")],
        "trace_id string, action string, requested_at timestamp, requested_by string")

    steps = timeline.trace_steps(labels, transfers, messages, actions)
    rows = [tuple(r) for r in timeline.numbered(steps).orderBy("trace_id", "step").collect()]
    assert rows == [
        ("a", 1, at(0), "received", "kept", 0),
        ("a", 2, at(5), "transfer", "failed", 5),
        ("a", 3, at(5), "transfer", "failed", 5),
        ("a", 4, at(5), "retry", None, 5),
        ("a", 5, at(5), "retry", "transient", 5),
        ("a", 6, at(20.5), "received", "duplicate", 20),
        ("a", 7, at(20.5), "dead_letter", "permanent", 20),
        ("a", 8, at(90), "replay", "ops", 90),
        ("late", 1, at(9), "transfer", "completed", 0),
    ]

"""Claim lookups, task requests and the claim overview, on rows made up for these tests."""

import json
from datetime import datetime, timedelta

from claimlake.operators import claims, enrich

DAY = datetime(2025, 5, 1)


def _lookups(spark, rows):
    data = [(i, claim, status, body, DAY + timedelta(days=day)) for i, (claim, status, body, day) in enumerate(rows)]
    return spark.createDataFrame(data, "lookup_id long, claim_number string, status_code int, body string, fetched_at timestamp")


def test_latest_answer_with_a_project_wins(spark):
    rows = [("A", 200, "10", 1), ("A", 200, '{"projectId": 11}', 2), ("A", 503, "upstream error", 3), ("A", 200, "null", 4),
            ("B", 200, '{"projectId": 0, "id": 12}', 1), ("B", 200, '{"projectId": null, "id": 13}', 1),
            ("C", 404, "not found", 1), ("D", 200, '"pending"', 1), ("D", 200, "[]", 2), ("D", 200, None, 3), ("E", 500, "14", 1)]
    got = {r.claim_number: r.project_id for r in claims.resolved_projects(_lookups(spark, rows)).collect()}
    assert got == {"A": "11", "B": "13"}  # B: equal times, so the larger lookup id


def test_task_requests(spark):
    actions = [(1, "10", None, "T", '{"a": 1}', None, None), (2, " 0 ", " a ", "T", '{"a": 1}', "me", False), (3, None, "Z", "T", '{"a": 1}', "", True),
               (4, "10", "A", " ", '{"a": 1}', None, True), (5, "10", None, "T", "{}", None, True), (6, None, None, "T", None, None, True)]
    actions = spark.createDataFrame([(*a, "t", DAY) for a in actions], (
        "action_id long, project_id string, claim_number string, task_type string, task_data string, sender_username string, "
        "use_primary_contact boolean, trace_id string, requested_at timestamp"))
    got = {r.action_id: r for r in claims.task_requests(actions, _lookups(spark, [("A", 200, "11", 1)])).collect()}
    assert {k: (r.project_id, r.status) for k, r in got.items()} == {
        1: ("10", "ready"), 2: ("11", "ready"), 3: (None, "no_project"), 4: ("10", "no_type"), 5: ("10", "no_data"), 6: (None, "no_project")}
    assert json.loads(got[1].request) == {"projectId": 10, "usePrimaryContactAsSender": True, "type": "T", "data": {"a": 1}}
    assert json.loads(got[2].request) == {
        "projectId": 11, "usePrimaryContactAsSender": False, "type": "T", "data": {"a": 1}, "senderUserName": "me"}
    assert got[3].request is None


def test_overview_counts_repeats_once(spark):
    at = lambda n: DAY + timedelta(hours=n)
    events = spark.createDataFrame(
        [("A", "t1", at(1), "new"), ("A", "t1", at(1), "new"), ("A", "t2", at(3), "done"), ("A", "t3", at(3), None),
         ("B", "t4", at(2), "new"), ("", "t5", at(2), "new"), (None, "t6", at(2), "new")],
        "claim_number string, trace_id string, ingested_at timestamp, status_subtype string")
    resolved = spark.createDataFrame([("A", "10")], "claim_number string, project_id string")
    projects = spark.createDataFrame([("10", "open", "file")], "project_id string, status string, master_file_name string")
    tasks = spark.createDataFrame([("10", "COMPLETED"), ("10", "completed"), ("10", None), ("11", "COMPLETED")], "project_id string, status string")
    stored = spark.createDataFrame([("t1", "m1"), ("t1", "m1"), ("t2", "m1"), ("t2", "m2"), ("t9", "m3")], "trace_id string, media_id string")
    got = sorted(map(tuple, claims.overview(events, resolved, projects, tasks, stored).collect()))
    assert got == [("A", 3, at(1), at(3), None, "10", "open", "file", 3, 1, 2), ("B", 1, at(2), at(2), "new", None, None, None, 0, 0, 0)]


def test_only_policyholder_updates_need_a_project(spark):
    types = ["POLICYHOLDER_INVITED", "POLICYHOLDER_JOINED", "PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL"]
    events = spark.createDataFrame([(0, i, t, f"p{i}") for i, t in enumerate(types)], "partition int, offset long, event_type string, project_id string")
    media = spark.createDataFrame([], "partition int, offset long, outcome string")
    tasks = spark.createDataFrame([], "partition int, offset long, outcome string, assignment_id long")
    known = spark.createDataFrame([("p0",)], "project_id string")
    row = enrich.handler_stats(events, media, tasks, known).collect()
    assert list(map(tuple, row)) == [("project_update", 3, 2, 1, 0, 2)]

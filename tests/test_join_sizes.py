"""Tables that grow with the input are joined by sorted merges, never sent whole to every task."""

import re
from datetime import datetime, timedelta, timezone

import pytest
from claimlake.operators.entities import rows_of_events
from claimlake.plans import claims, estimate, failures, project, rules, transfers
from claimlake.sources.tables import ENVELOPE_SCHEMA, read_table

AT = datetime(2025, 5, 1, tzinfo=timezone.utc)
SCHEMAS = {
    "api_responses": "response_id long, endpoint string, request_key string, status_code int, body string, fetched_at timestamp",
    "claim_lookups": "lookup_id long, claim_number string, status_code int, body string, fetched_at timestamp",
    "consumer_checkpoints": "topic string, consumer_group string, partition int, offset long, committed_at timestamp",
    "dlq_actions": "action_id long, topic string, partition int, offset long, trace_id string, action string, "
                   "requested_at timestamp, requested_by string",
    "transfer_results": "trace_id string, media_id string, attachment_url string, blob_path string, status_subtype string, "
                        "file_type string, assignment_id string, status string, http_status int, bytes_downloaded long, "
                        "retry_count int, error_message string, created_at timestamp, expires_at timestamp, "
                        "expired_at_ingest boolean, domain string, project_id string",
    "trigger_rules": "rule_id long, name string, kind string, domain string, stage string, priority int, "
                     "event_types array<string>, task_id long, status_subtype string, on_event string, actions string, "
                     "conditions string, terminate boolean, enabled boolean",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: two messages in each feed, one rule, and no other rows."""
    path = str(tmp_path_factory.mktemp("tables"))
    estimate_value = '{"type": "a.b.c", "traceId": "t%d", "data": "{\\"assignmentId\\": \\"7\\"}"}'
    project_value = '{"event_type": "PROJECT_CREATED", "project_id": "%d"}'
    for name, value in (("estimate_messages", estimate_value), ("project_messages", project_value), ("retry_messages", None)):
        rows = [(name, 0, i, AT, None, (value % i).encode(), None) for i in (1, 2)] if value else []
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{path}/{name}.parquet")
    rule = (1, "r", "status", "estimate", "s", 1, None, None, "*", None, '[{"type": "log", "message": "m"}]', None, False, True)
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([rule] if name == "trigger_rules" else [], schema).write.parquet(f"{path}/{name}.parquet")
    return path


def entity_rows(spark, folder):
    return rows_of_events(project.project_kept(spark, folder), read_table(spark, folder, "api_responses"))["tasks"]


JOBS = [
    transfers.max_timestamp,
    project.project_enrichment_tasks,
    entity_rows,
    project.project_ingest,
    estimate.dedup_events,
    failures.trace_timeline,
    estimate.estimate_download_tasks,
    estimate.estimate_ingest,
    rules.status_triggers,
    estimate.encode_messages,
    claims.claim_overview,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_growing_table_is_broadcast(spark, folder, job, capsys):
    job(spark, folder).explain()
    plan = capsys.readouterr().out
    keys = re.findall(r"BroadcastHashJoin \[([^]]*)", plan)
    assert "SortMergeJoin" in plan and all(k.startswith("response_id#") for k in keys)  # ids of snapshots: eight bytes each

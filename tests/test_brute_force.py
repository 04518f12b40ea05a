"""Jobs without SQL checked against plain-Python versions over the small sample."""

import datetime as dt
import json
import os
import uuid

import pyarrow.parquet as pq

from claimlake.functions.ids import EVENT_ID_NAMESPACE
from claimlake.plans import estimate


def _valid_estimate_rows(folder):
    rows = pq.read_table(os.path.join(folder, "estimate_messages.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        try:
            v = json.loads(r["value"].decode("utf-8"))
        except (AttributeError, UnicodeDecodeError, ValueError):
            continue
        if not isinstance(v, dict):
            continue
        typ = v.get("type")
        trace = v["traceId"] if "traceId" in v else v.get("trace_id")
        if not isinstance(typ, str) or not typ.strip() or not isinstance(trace, str) or not trace.strip():
            continue
        out.append((r["partition"], r["offset"], trace.strip(), r["timestamp"]))
    return out


def test_dedup_matches_sequential_fold(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = sorted(_valid_estimate_rows(folder), key=lambda x: (x[2], x[3], x[0], x[1]))
    expected, last = {}, {}
    for p, o, trace, ts in rows:
        if trace not in last or ts >= last[trace] + dt.timedelta(hours=24):
            last[trace] = ts
            expected[(p, o)] = (True, ts)
        else:
            expected[(p, o)] = (False, last[trace])
    got = {(r.partition, r.offset): (r.kept, r.kept_at) for r in estimate.dedup_events(spark, folder).collect()}
    norm = {k: (v[0], v[1].astimezone(dt.timezone.utc).replace(tzinfo=None)) for k, v in expected.items()}
    assert got == norm


def test_event_ids_are_uuid5_of_trace(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    expected = {(p, o): str(uuid.uuid5(EVENT_ID_NAMESPACE, t)) for p, o, t, _ in _valid_estimate_rows(folder)}
    got = {(r.partition, r.offset): r.derived_id for r in estimate.assign_ids(spark, folder).collect()
           if r.topic == "estimate.events.raw" and r.derived_id is not None}
    assert {k: got.get(k) for k in expected} == expected


def _iso(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    return (t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_batches_match_python(spark, data_dir):
    from claimlake.plans.failures import batch_records

    folder = os.path.join(data_dir, "sf0.01")
    rows = pq.read_table(os.path.join(folder, "task_events.parquet")).to_pylist()
    by_project = {}
    for r in rows:
        by_project.setdefault(r["project_id"], []).append(r)
    expected = {}
    for pid, rs in by_project.items():
        rs.sort(key=lambda r: (_iso(r["timestamp"]) is None, _iso(r["timestamp"]) or dt.datetime.min,
                               r["event_id"] is None, r["event_id"] or "", r["assignment_id"] is None,
                               r["assignment_id"] or 0))
        for i in range(0, len(rs), 10):
            chunk = rs[i:i + 10]
            expected[(pid, i // 10 + 1)] = [r["event_id"] for r in chunk]
    got = {(r.project_id, r.batch_no): list(r.event_ids) for r in batch_records(spark, folder).collect()}
    assert got == expected

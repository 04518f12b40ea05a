"""Both feed parsers agree with plain-Python readings of the raw JSON, row by row."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from claimlake.plans import estimate, project


def txt(v):
    if v is None: return None
    if isinstance(v, bool): return "true" if v else "false"
    if isinstance(v, (dict, list)): return json.dumps(v, separators=(",", ":"))
    return str(v)

def est(r):
    try:
        v = json.loads(r["value"].decode("utf-8"))
    except Exception:
        return ("bad_json",) + (None,) * 7
    if not isinstance(v, dict): return ("bad_json",) + (None,) * 7
    t = v.get("type")
    if not isinstance(t, str) or not t.strip(): return ("blank_type",) + (None,) * 7
    tr = v["traceId"] if "traceId" in v else v.get("trace_id")
    if tr is None or not str(tr).strip(): return ("blank_trace",) + (None,) * 7
    d = v.get("data")
    if isinstance(d, str):
        try: d = json.loads(d)
        except Exception: d = {}
    if not isinstance(d, dict): d = {}
    att = d.get("attachments")
    cnt = len([a for a in att if isinstance(a, str) and a]) if isinstance(att, list) else 0
    ev = v["eventId"] if "eventId" in v else v.get("event_id")
    ver = txt(v["version"]) if "version" in v else "1"
    return ("ok", str(tr).strip(), t.strip(), t.strip().split(".")[-1], ver, txt(ev), txt(d.get("assignmentId")), cnt)


def falsy(x): return x is None or x == "" or x == 0 or x is False or x == [] or x == {}
def idt(x):
    if x is None: return None
    if isinstance(x, bool): return "true" if x else "false"
    if isinstance(x, (int, float)) and float(x).is_integer(): return str(int(x))
    return txt(x)
def iso(s):
    if not isinstance(s, str): return None
    try: t = dt.datetime.fromisoformat(s.strip().replace("Z", "+00:00"))
    except ValueError: return None
    return (t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc).replace(tzinfo=None)
PAIRS = [("event_type","eventType"),("project_id","projectId"),("ingested_at","ingestedAt"),("media_id","mediaId"),
         ("task_assignment_id","taskAssignmentId"),("video_collaboration_id","videoCollaborationId"),("master_file_name","masterFileName")]
def proj(r):
    try: v = json.loads(r["value"].decode("utf-8"))
    except Exception: return ("bad_json",) + (None,)*7
    if not isinstance(v, dict): return ("bad_json",) + (None,)*7
    f = {a: (v.get(a) if not falsy(v.get(a)) else v.get(b)) for a, b in PAIRS}
    if falsy(f["event_type"]): return ("no_type",) + (None,)*7
    if falsy(f["project_id"]): return ("no_project",) + (None,)*7
    return ("ok", idt(f["event_type"]), idt(f["project_id"]), iso(idt(f["ingested_at"])), idt(f["media_id"]), idt(f["task_assignment_id"]), idt(f["video_collaboration_id"]), idt(f["master_file_name"]))


def test_estimate_parse_matches_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = pq.read_table(os.path.join(folder, "estimate_messages.parquet")).to_pylist()
    expected = {(r["partition"], r["offset"]): est(r) for r in rows}
    got = {(r.partition, r.offset): (r.verdict, r.trace_id, r.event_type, r.status_subtype, r.version, r.event_id,
                                     r.assignment_id, r.attachment_count)
           for r in estimate.parse_estimate_events(spark, folder).collect()}
    assert got == expected


def test_project_parse_matches_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = pq.read_table(os.path.join(folder, "project_messages.parquet")).to_pylist()
    expected = {(r["partition"], r["offset"]): proj(r) for r in rows}
    got = {(r.partition, r.offset): (r.verdict, r.event_type, r.project_id, r.ingested_at, r.media_id,
                                     r.task_assignment_id, r.video_collaboration_id, r.master_file_name)
           for r in project.parse_project_events(spark, folder).collect()}
    assert got == expected

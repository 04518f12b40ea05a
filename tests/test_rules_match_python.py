"""Rules that run, their outbox rows and trigger actions agree with a plain-Python evaluation."""

import json
import os

import pyarrow.parquet as pq

from claimlake.plans import rules


def txt(x):
    if x is None: return None
    if isinstance(x, bool): return "true" if x else "false"
    if isinstance(x, float) and x.is_integer(): return str(int(x))
    return str(x)
def val(e, f):
    if f in ("event_id", "event_type", "project_id", "task_status", "task_name"): return e.get(f)
    if f in ("task_id", "assignment_id"): return None if e.get(f) is None else str(e[f])
    return None
def cond(e, c):
    v = val(e, c.get("field")); op = c.get("op"); x = c.get("value")
    if op in ("equals", "not_equals"):
        hit = v is not None and x is not None and v == txt(x)
        return hit if op == "equals" else not hit
    if op in ("in", "not_in"):
        xs = [txt(y) for y in (x if isinstance(x, list) else [x]) if y is not None]
        hit = v is not None and v in xs
        return hit if op == "in" else not hit
    return False
def conds(e, spec):
    if spec is None: return True
    spec = json.loads(spec)
    if "any" in spec: return any(cond(e, c) for c in spec["any"] or [])
    return all(cond(e, c) for c in spec.get("all") or [])


def test_rule_outputs_match_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    ev = pq.read_table(os.path.join(folder, "task_events.parquet")).to_pylist()
    rr = [r for r in pq.read_table(os.path.join(folder, "trigger_rules.parquet")).to_pylist() if r["kind"] == "task"]
    enabled = sorted([r for r in rr if r["enabled"]], key=lambda r: (r["priority"], r["rule_id"]))
    exp_runs, exp_out = [], []
    for e in ev:
        ran = []
        for r in enabled:
            if not (r["domain"] == "project" and r["stage"] == "enrichment" and r["task_id"] is not None): continue
            if r["event_types"] is not None and e["event_type"] not in r["event_types"]: continue
            if r["task_id"] != e["task_id"] or not conds(e, r["conditions"]): continue
            ran.append(r)
            if r["terminate"]: break
        acc = {}
        for n, r in enumerate(ran, 1):
            exp_runs.append((e["event_id"], e["assignment_id"], e["timestamp"], r["rule_id"], n, bool(r["terminate"])))
            for pos, a in enumerate(json.loads(r["actions"]) or []):
                h = {str(k): txt(v) for k, v in (a.get("headers") or {}).items()}
                merged = {**acc, **h}
                if a.get("type") == "add_header": acc = {**acc, **h}
                dest = a.get("topic") if a.get("type") == "publish" else a.get("url") if a.get("type") == "webhook" else None
                exp_out.append((e["event_id"], r["rule_id"], pos, a.get("type"), dest, a.get("key") or e["event_id"], tuple(sorted(merged.items()))))
    got = [tuple(r) for r in rules.apply_rules(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(exp_runs, key=repr)
    got = [(r.event_id, r.rule_id, r.action_pos, r.action_type, r.destination, r.message_key, tuple(sorted(r.headers.items()))) for r in rules.action_outbox(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(exp_out, key=repr)
    PH = {"CUSTOM_TASK_ASSIGNED": "on_assigned", "CUSTOM_TASK_COMPLETED": "on_completed"}
    exp = []
    for e in ev:
        ph = PH.get(e["event_type"])
        if ph is None: continue
        cands = [r for r in sorted(enabled, key=lambda r: r["rule_id"]) if r["task_id"] == e["task_id"]]
        used = [r for r in cands if r["on_event"] == ph] or [r for r in cands if r["on_event"] == "on_any"]
        for r in used:
            for pos, a in enumerate(json.loads(r["actions"]) or []):
                msg = None
                if a.get("type") == "log":
                    msg = a.get("message")
                    for k, v in (("task_id", e["task_id"]), ("project_id", e["project_id"]), ("task_status", e["task_status"]), ("assignment_id", e["assignment_id"])):
                        msg = msg.replace("{" + k + "}", "" if v is None else str(v))
                exp.append((e["event_id"], r["rule_id"], pos, a.get("type"), a.get("topic") or a.get("url"), msg))
    got = [(r.event_id, r.rule_id, r.action_pos, r.action_type, r.target, r.message) for r in rules.task_triggers(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)

"""Declarative rules over task and status events.

Trigger rules are configuration (a few dozen rows that do not grow with the data), so a
rule set is read once and compiled into Column expressions: conditions, eligibility,
priority order and termination become array functions evaluated on every event row.
No join or shuffle is needed, and evaluation stays in generated code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from ..functions.text import map_last_wins, parse_iso

TEXT_FIELDS = ["event_id", "event_type", "project_id", "task_status", "task_name"]
NUMBER_FIELDS = ["task_id", "assignment_id"]
PHASES = {"CUSTOM_TASK_ASSIGNED": "on_assigned", "CUSTOM_TASK_COMPLETED": "on_completed"}

ACTION_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
])


@dataclass
class Rule:
    rule_id: int
    name: str
    kind: str
    domain: str
    stage: str
    priority: int
    event_types: list | None
    task_id: int | None
    status_subtype: str | None
    on_event: str | None
    actions: list = field(default_factory=list)
    conditions: dict | None = None
    terminate: bool = False
    enabled: bool = True


def _json(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def load_rules(rules_df: DataFrame, kind: str, enabled_only: bool = True) -> list[Rule]:
    """Read a (small, fixed) rule table into rule objects."""
    df = rules_df.filter(F.col("kind") == kind)
    if enabled_only:
        df = df.filter(F.col("enabled"))
    rows = df.collect()  # configuration: it does not grow with the events
    out = []
    for r in rows:
        acts = _json(r["actions"])
        out.append(Rule(
            rule_id=r["rule_id"], name=r["name"], kind=r["kind"], domain=r["domain"], stage=r["stage"],
            priority=r["priority"], event_types=list(r["event_types"]) if r["event_types"] is not None else None,
            task_id=r["task_id"], status_subtype=r["status_subtype"], on_event=r["on_event"],
            actions=acts if isinstance(acts, list) else [], conditions=_json(r["conditions"]),
            terminate=bool(r["terminate"]), enabled=bool(r["enabled"])))
    return sorted(out, key=lambda x: x.rule_id)


def _as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def field_value(name: str) -> Column:
    """Event field as text for condition tests; numbers as decimal text; unknown fields null."""
    if name in TEXT_FIELDS:
        return F.col(name)
    if name in NUMBER_FIELDS:
        return F.col(name).cast("string")
    return F.lit(None).cast("string")


def condition(cond: dict) -> Column:
    """One {field, op, value} test with two-valued null logic (null not_equals x is true)."""
    v = field_value(str(cond.get("field")))
    op = cond.get("op")
    x = cond.get("value")
    if op in ("equals", "not_equals"):
        hit = F.coalesce(v == F.lit(_as_text(x)), F.lit(False)) if x is not None else F.lit(False)
        return hit if op == "equals" else ~hit
    if op in ("in", "not_in"):
        values = [_as_text(e) for e in (x if isinstance(x, list) else [x]) if e is not None]
        hit = F.coalesce(v.isin(values), F.lit(False)) if values else F.lit(False)
        return hit if op == "in" else ~hit
    return F.lit(False)


def conditions(spec) -> Column:
    """'any' (empty is false) or 'all' (empty is true); null conditions pass."""
    if spec is None:
        return F.lit(True)
    if not isinstance(spec, dict):
        return F.lit(False)
    if "any" in spec:
        items = spec.get("any") or []
        out = F.lit(False)
        for c in items:
            out = out | condition(c)
        return out
    items = spec.get("all") or []
    out = F.lit(True)
    for c in items:
        out = out & condition(c)
    return out


def _actions_literal(actions: list) -> Column:
    elems = []
    for a in actions:
        a = a if isinstance(a, dict) else {}
        headers = a.get("headers") if isinstance(a.get("headers"), dict) else {}
        hmap = F.create_map(*[F.lit(x) for kv in headers.items() for x in (str(kv[0]), _as_text(kv[1]))]) \
            if headers else F.create_map().cast("map<string,string>")
        elems.append(F.struct(
            F.lit(_as_text(a.get("type"))).cast("string").alias("type"),
            F.lit(_as_text(a.get("topic"))).cast("string").alias("topic"),
            F.lit(_as_text(a.get("url"))).cast("string").alias("url"),
            F.lit(_as_text(a.get("message"))).cast("string").alias("message"),
            F.lit(_as_text(a.get("key"))).cast("string").alias("key"),
            hmap.cast("map<string,string>").alias("headers")))
    if not elems:
        return F.array().cast(T.ArrayType(ACTION_TYPE))
    return F.array(*elems)


def evaluate(events: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``passed`` per rule with conditions: one row per (event row, rule)."""
    with_cond = [r for r in rules if r.conditions is not None or False]
    checks = F.array(*[F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), conditions(r.conditions).alias("passed"))
                       for r in with_cond]) if with_cond else F.array().cast("array<struct<rule_id:bigint,passed:boolean>>")
    return events.select("*", F.inline(checks))


def run_order(events: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rules that run per event: eligible ones by (priority, rule_id), up to the first terminator."""
    eligible = []
    for r in sorted(rules, key=lambda x: (x.priority, x.rule_id)):
        gate = F.lit(r.domain == "project" and r.stage == "enrichment" and r.task_id is not None)
        if r.event_types is not None:
            gate = gate & F.col("event_type").isin(r.event_types)
        if r.task_id is not None:
            gate = gate & (F.col("task_id") == F.lit(r.task_id))
        gate = gate & conditions(r.conditions)
        eligible.append(F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                                 F.lit(r.terminate).alias("terminated"),
                                 F.coalesce(gate, F.lit(False)).alias("_ok"),
                                 _actions_literal(r.actions).alias("actions")))
    if not eligible:
        return events.limit(0).select("*", F.lit(None).cast("bigint").alias("rule_id"),
                                      F.lit(None).cast("int").alias("run_order"), F.lit(None).cast("boolean").alias("terminated"),
                                      F.lit(None).cast(T.ArrayType(ACTION_TYPE)).alias("actions"))
    ran = F.filter(F.array(*eligible), lambda x: x["_ok"])
    stop = F.array_position(F.transform(ran, lambda x: x["terminated"]), F.lit(True))
    ran = F.when(stop > 0, F.slice(ran, 1, stop.cast("int"))).otherwise(ran)
    out = events.select("*", F.posexplode(ran).alias("_pos", "_rule"))
    return out.select(*events.columns, F.col("_rule.rule_id").alias("rule_id"),
                      (F.col("_pos") + 1).cast("int").alias("run_order"),
                      F.col("_rule.terminated").alias("terminated"), F.col("_rule.actions").alias("actions"))


def _fill(template: Column, values: dict[str, Column]) -> Column:
    out = template
    for name, value in values.items():
        out = F.replace(out, F.lit("{" + name + "}"), F.coalesce(value, F.lit("")))
    return out


def task_trigger_actions(events: DataFrame, rules: list[Rule]) -> DataFrame:
    """Actions of task trigger rules matched by task id and phase (on_any when no phase rule)."""
    phase_map = F.create_map(*[F.lit(x) for kv in PHASES.items() for x in kv])
    phase = phase_map[F.col("event_type")]
    cands = F.array(*[F.struct(F.lit(r.task_id).cast("bigint").alias("task_id"),
                               F.lit(r.on_event).cast("string").alias("on_event"),
                               F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                               _actions_literal(r.actions).alias("actions")) for r in rules])
    mine = F.filter(cands, lambda x: x["task_id"] == F.col("task_id"))
    by_phase = F.filter(mine, lambda x: x["on_event"] == phase)
    any_phase = F.filter(mine, lambda x: x["on_event"] == "on_any")
    used = F.when(phase.isNull(), F.slice(mine, 1, 0)).when(F.size(by_phase) > 0, by_phase).otherwise(any_phase)
    per_rule = events.select("*", F.explode(used).alias("_r"))
    per_action = per_rule.select("*", F.posexplode("_r.actions").alias("action_pos", "_a"))
    values = {"task_id": F.col("task_id").cast("string"), "project_id": F.col("project_id"),
              "task_status": F.col("task_status"), "assignment_id": F.col("assignment_id").cast("string")}
    return per_action.select(
        "event_id", "assignment_id", "timestamp", F.col("_r.rule_id").alias("rule_id"),
        F.col("action_pos").cast("int"), F.col("_a.type").alias("action_type"),
        F.coalesce(F.col("_a.topic"), F.col("_a.url")).alias("target"),
        F.when(F.col("_a.type") == "log", _fill(F.col("_a.message"), values)).alias("message"))


def status_trigger_actions(events: DataFrame, rules: list[Rule]) -> DataFrame:
    """Actions of the status rule chosen per event: the largest rule id for the exact subtype,
    else the largest wildcard ('*') rule."""
    exact: dict[str, Rule] = {}
    wildcard = None
    for r in rules:
        if r.status_subtype == "*":
            wildcard = r if wildcard is None or r.rule_id > wildcard.rule_id else wildcard
        elif r.status_subtype is not None:
            if r.status_subtype not in exact or r.rule_id > exact[r.status_subtype].rule_id:
                exact[r.status_subtype] = r

    def entry(r: Rule) -> Column:
        return F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), _actions_literal(r.actions).alias("actions"))

    if exact:
        lookup = F.create_map(*[x for k, r in exact.items() for x in (F.lit(k), entry(r))])
        chosen = lookup[F.col("status_subtype")]
        if wildcard is not None:
            chosen = F.coalesce(chosen, entry(wildcard))
    elif wildcard is not None:
        chosen = entry(wildcard)
    else:
        return events.limit(0).select("partition", "offset", F.lit(None).cast("bigint").alias("rule_id"),
                                      F.lit(None).cast("int").alias("action_pos"), F.lit(None).cast("string").alias("action_type"),
                                      F.lit(None).cast("string").alias("target"), F.lit(None).cast("string").alias("message"))
    df = events.withColumn("_r", chosen).filter(F.col("_r").isNotNull())
    per_action = df.select("*", F.posexplode("_r.actions").alias("action_pos", "_a"))
    values = {"status_subtype": F.col("status_subtype"), "assignment_id": F.col("assignment_id"),
              "trace_id": F.col("trace_id")}
    return per_action.select(
        "partition", "offset", F.col("_r.rule_id").alias("rule_id"), F.col("action_pos").cast("int"),
        F.col("_a.type").alias("action_type"), F.coalesce(F.col("_a.topic"), F.col("_a.url")).alias("target"),
        F.when(F.col("_a.type") == "log", _fill(F.col("_a.message"), values)).alias("message"))


def outbox(ran: DataFrame, payload_cols: list[str]) -> DataFrame:
    """Outbox rows for the actions of rules that ran, with keys, merged headers and an idempotency key."""
    ev_key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in payload_cols])
    df = ran.withColumn("_ev", ev_key)
    if "_row" not in df.columns:
        df = df.withColumn("_row", F.col("_ev"))
    per_action = df.select("*", F.posexplode("actions").alias("action_pos", "_a"))
    per_action = per_action.withColumn("_seq", F.struct("run_order", "action_pos"))
    # Headers added by earlier add_header actions of the same event row.
    from pyspark.sql import Window

    w = (Window.partitionBy("_row").orderBy("run_order", "action_pos")
         .rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.collect_list(F.when(F.col("_a.type") == "add_header", F.col("_a.headers"))).over(w)
    own = F.coalesce(F.col("_a.headers"), F.create_map().cast("map<string,string>"))
    added = F.transform(F.concat(earlier, F.array(own)), F.map_entries)
    per_action = per_action.withColumn("_headers", F.flatten(added))
    headers = map_last_wins(F.col("_headers"))
    destination = (F.when(F.col("_a.type") == "publish", F.col("_a.topic"))
                   .when(F.col("_a.type") == "webhook", F.col("_a.url")))
    payload = F.to_json(F.struct(*[F.col(c) for c in payload_cols]))
    return per_action.select(
        "event_id", "assignment_id", "timestamp", "rule_id", F.col("action_pos").cast("int"),
        F.col("_a.type").alias("action_type"), destination.alias("destination"),
        F.coalesce(F.col("_a.key"), F.col("event_id")).alias("message_key"),
        headers.alias("headers"), payload.alias("payload"),
        F.sha2(F.concat_ws("|", F.col("_ev"), F.col("rule_id").cast("string"), F.col("action_pos").cast("string")), 256)
        .alias("idempotency_key"))


def row_steps(events: DataFrame) -> DataFrame:
    """Task events through a skip / map / validate pipeline; each row stops at its first skip or failure."""
    from . import steps

    pipeline = [
        steps.skip_if({"task_status": "CANCELLED"}),
        steps.map_fields({"assignee": "task.assigned_to_user_id", "completed_at": "task.completed_at"},
                         {"source": "task_events"}),
        steps.validate(["event_id", "project_id", "timestamp"],
                       {"task_status": {"allowed": ["ASSIGNED", "IN_PROGRESS", "COMPLETED"],
                                        "message": "invalid task_status"},
                        "assignee": {"min": 10000, "min_message": "assignee below minimum"}}),
    ]
    out = steps.run(events, pipeline)
    return out.select("event_id", "assignment_id", "timestamp", "status", "error",
                      F.col("assignee").cast("bigint"), "completed_at", "source")


def lookup_join(events: DataFrame, snapshots: DataFrame, ttl_seconds: int) -> DataFrame:
    """Attach the latest snapshot valid at each event's time (fetched_at <= t < fetched_at + ttl).

    A snapshot ends where the next one of its key starts, so an event meets one at most and needs no
    regrouping.  The join is on (key, day), and the next snapshot is found inside a day first, which
    both split a hot key across tasks.
    """
    ttl = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))
    snaps = snapshots.select(F.col("request_key").alias("_key"), "fetched_at", "response_id", "status_code", "body",
                             F.to_date("fetched_at").alias("_made"))
    days = snaps.groupBy("_key", "_made").agg(F.min("fetched_at").alias("_first"))
    days = days.select("_key", "_made", F.lead("_first").over(Window.partitionBy("_key").orderBy("_made")).alias("_later"))
    within = F.lead("fetched_at").over(Window.partitionBy("_key", "_made").orderBy("fetched_at", "response_id"))
    snaps = snaps.withColumn("_next", within).join(days, ["_key", "_made"])
    snaps = snaps.withColumn("_until", F.least(F.coalesce("_next", "_later"), F.col("fetched_at") + ttl)).filter("fetched_at < _until")
    snaps = snaps.select("_key", "fetched_at", "_until", "status_code", "body",
                         F.explode(F.sequence(F.to_date("fetched_at"), F.to_date("_until"))).alias("_day"))
    ev = events.withColumn("_t", parse_iso(F.col("timestamp")))
    out = ev.withColumn("_eday", F.to_date("_t")).join(
        snaps, (F.col("project_id") == F.col("_key")) & (F.col("_eday") == F.col("_day"))
        & (F.col("fetched_at") <= F.col("_t")) & (F.col("_t") < F.col("_until")), "left")
    failed = (F.col("project_id").isNull() | (F.col("project_id") == "") | F.col("_t").isNull()
              | F.coalesce(F.col("status_code") >= 400, F.lit(False)))
    status = F.when(failed, "failed").when(F.col("fetched_at").isNull(), "miss").otherwise("ok")
    return out.select("event_id", "assignment_id", "timestamp", "project_id", status.alias("status"),
                      F.when(status == "ok", F.col("body")).alias("result"), "fetched_at")

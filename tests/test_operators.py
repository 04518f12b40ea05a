"""Operator tests on small rows built here, checked against brute-force Python versions."""

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.functions import urls
from claimlake.functions.ids import EVENT_ID_NAMESPACE, uuid5
from claimlake.operators import rules, tables

UTC = dt.timezone.utc


def _ts(hours):
    return dt.datetime(2025, 5, 1, tzinfo=UTC) + dt.timedelta(hours=hours)


def brute_ttl(times, ttl_hours=24):
    kept_at, last = [], None
    for t in sorted(times):
        if last is None or t >= last + dt.timedelta(hours=ttl_hours):
            last = t
        kept_at.append((t, last))
    return kept_at


def test_uuid5_matches_python(spark):
    names = ["4a4683ca-c4d7-4a19-ac04-db3cbf649da1", "x", "ünïcode"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.u for r in df.select(uuid5(F.col("n"), EVENT_ID_NAMESPACE).alias("u")).collect()]
    assert got == [str(uuid.uuid5(EVENT_ID_NAMESPACE, n)) for n in names]


def test_url_checks(spark):
    cases = {
        "": "empty",
        "not a url": "no_host",
        "ftp://claimdocs.blob-store.example/a.pdf": "bad_scheme",
        "http://claimdocs.blob-store.example/a.pdf": "not_https",
        "https://localhost/x": "blocked_host",
        "https://10.20.3.14/att/doc.docx": "private_address",
        "https://[::1]/a": "private_address",
        "https://evil.example/a.pdf": "not_allowed",
        "https://claimdocs.blob-store.example/att/1/doc.pdf?sig=1": "ok",
    }
    df = spark.createDataFrame([(k,) for k in cases], "u string")
    got = {r.u: r.c for r in df.select("u", urls.url_check(F.col("u")).alias("c")).collect()}
    assert got == cases


def test_blob_path_rules(spark):
    df = spark.createDataFrame([
        ("firstNoticeOfLossReceived", "A1", "T1", None, "https://h.example/x/report.PDF?x=1"),
        ("estimatePackageReceived", "A1", "T1", None, "https://h.example/x/est.pdf"),
        ("documentsReceived", "A1", "T1", "3", "https://h.example/x/noext"),
    ], "s string, a string, t string, v string, u string")
    got = [r.p for r in df.select(urls.blob_path("s", "a", "t", "v", "u").alias("p")).collect()]
    assert got == ["firstNoticeOfLossReceived/A1/T1/A1_FNOL_report.pdf",
                   "estimatePackageReceived/A1/T1/A1_unknown_est.pdf",
                   "documentsReceived/A1/T1/A1_noext"]


def test_collapse_last_non_null(spark):
    df = spark.createDataFrame([("k", "a", None, 1), ("k", None, "b", 2), (None, "x", None, 3), (None, "y", None, 4)],
                               "k string, c1 string, c2 string, seq int")
    got = {r.k: (r.c1, r.c2, r.rows) for r in tables.collapse_by_key(df, ["k"], ["c1", "c2"], ["seq"]).collect()}
    assert got == {"k": ("a", "b", 2), None: ("y", None, 2)}


def test_merge_is_idempotent(spark):
    target = spark.createDataFrame([("1", "old", "2025-01-01")], "id string, v string, created_at string")
    changes = spark.createDataFrame([("1", "new", "x", 1), ("2", "two", "y", 2), (None, "n", "z", 3)],
                                    "id string, v string, created_at string, seq int")
    once, counts = tables.merge(target, changes, ["id"], ["seq"])
    once = once.drop("_action")
    twice, _ = tables.merge(once, changes, ["id"], ["seq"])
    # Null keys never match, so only keyed rows are compared for idempotence.
    a = sorted(map(tuple, once.filter("id is not null").collect()), key=str)
    b = sorted(map(tuple, twice.drop("_action").filter("id is not null").collect()), key=str)
    assert a == b
    row1 = [r for r in once.collect() if r.id == "1"][0]
    assert row1.v == "new" and row1.created_at == "2025-01-01"
    c = counts.collect()[0]
    assert (c.inserted, c.updated) == (2, 1)


def test_conditional_latest_matches_fold(spark):
    seq = [("t", "d1", 1), ("t", "d1", 2), ("t", "d2", 3), ("t", None, 4), ("t", None, 5), ("t", "d2", 6),
           ("u", "x", 1), ("u", "x", 2)]
    df = spark.createDataFrame(seq, "k string, md string, rid long")
    got = {r.k: (r.md, r.first_rid, r.last_rid) for r in
           tables.conditional_latest(df, "k", "md", ["rid"], "rid").collect()}
    expected = {}
    for k, md, rid in seq:
        stored = expected.get(k)
        if stored is None or stored[0] is None or stored[0] != md:
            expected[k] = (md, stored[1] if stored else rid, rid)
    assert got == expected


def test_lenient_filter_null_counts_as_zero(spark):
    df = spark.createDataFrame([(None, 1, "failed"), (500, 1, "failed"), (200, 0, "failed"), (None, 2, None)],
                               "h int, r int, s string")
    out = tables.lenient_filter(df, [("h", "<", 400), ("r", ">=", 1), ("s", "=", "failed")]).collect()
    assert [(x.h, x.r) for x in out] == [(None, 1)]


def test_rule_conditions_two_valued_logic(spark):
    ev = spark.createDataFrame([("e1", "X", None, "COMPLETED", "n", 1, 10)],
                               "event_id string, event_type string, project_id string, task_status string, "
                               "task_name string, task_id long, assignment_id long")
    specs = [{"any": []}, {"all": []}, {"all": [{"field": "project_id", "op": "not_equals", "value": "1"}]},
             {"any": [{"field": "task_id", "op": "in", "value": [1, 2]}]},
             {"all": [{"field": "nope", "op": "equals", "value": "x"}]}]
    got = ev.select(*[rules.conditions(s).alias(f"c{i}") for i, s in enumerate(specs)]).collect()[0]
    assert list(got) == [False, True, True, True, False]
    assert json.dumps(specs)


def test_ordered_positions_match_global_order(spark):
    import random

    random.seed(7)
    rows = []
    for i in range(300):
        key = "hot" if i % 3 else f"k{i % 5}"
        hours = None if i % 37 == 0 else random.randint(0, 24 * 10)
        rows.append((key, _ts(hours) if hours is not None else None, f"e{i:04d}"))
    df = spark.createDataFrame(rows, "k string, t timestamp, e string")
    order = [F.col("t").asc_nulls_last(), F.col("e").asc_nulls_last()]
    got = {(r.k, r.e): r.position for r in tables.ordered_positions(df, "k", "t", order).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is None, r[1] or _ts(0), r[2]))
        for pos, r in enumerate(mine, 1):
            expected[(key, r[2])] = pos
    assert got == expected


def test_top_rows_without_limit_ranks_everything(spark):
    rows = [(f"m{i}", i % 7 if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "m string, b long").repartition(5)
    out = tables.top_rows(df, None, ["m", "b"], "b", True, 0, ["m"]).collect()
    expected = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))
    assert sorted((r.rank, r.m) for r in out) == [(i + 1, r[0]) for i, r in enumerate(expected)]

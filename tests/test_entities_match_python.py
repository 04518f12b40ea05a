"""Project, task, media and video rows agree with a plain-Python reading of the current snapshots."""

import json
import os

import pyarrow.parquet as pq

from claimlake.plans import entities


def test_entity_rows_match_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    api = pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist()
    cur = {}
    for r in api:
        k = (r["endpoint"], r["request_key"])
        if k not in cur or (r["fetched_at"], r["response_id"]) > (cur[k]["fetched_at"], cur[k]["response_id"]):
            cur[k] = r
    def ok_docs(ep):
        for (e, key), r in cur.items():
            if e != ep or not (200 <= r["status_code"] <= 399): continue
            try: yield key, json.loads(r["body"])
            except Exception: pass
    def s(v):
        if v is None: return None
        if isinstance(v, bool): v = "true" if v else "false"
        elif isinstance(v, (dict, list)): v = json.dumps(v, separators=(",", ":"))
        t = str(v).strip(); return t or None
    def sid(v):
        if isinstance(v, bool): return s(v)
        if isinstance(v, (int, float)): return str(int(v))
        return s(v)
    def i(v):
        if v is None: return None
        if isinstance(v, bool): return int(v)
        if isinstance(v, (int, float)): return int(v)
        if isinstance(v, str):
            t = v.strip()
            try: return int(t) if t.lstrip("+-").isdigit() else None
            except ValueError: return None
        return None
    def date(v):
        return s(v).replace("Z", "+00:00") if isinstance(v, str) and s(v) else None
    def b(v):
        if v is None: return None
        if isinstance(v, bool): return v
        if isinstance(v, str): return v.lower() in ("true", "1", "yes")
        if isinstance(v, (int, float)): return v != 0
        return None
    def obj(v): return v if isinstance(v, dict) else {}
    # projects
    exp = []
    for key, d in ok_docs("project"):
        doc = d["data"] if isinstance(d, dict) and "data" in d else d
        doc = obj(doc); p = obj(doc.get("project")); c = obj(p.get("customerInformation")); a = obj(p.get("address"))
        emails = [obj(e) for e in (c.get("emails") or [])] if isinstance(c.get("emails"), list) else []
        prim = [e for e in emails if b(e.get("primary"))]
        em = (prim or emails or [{}])[0].get("emailAddress")
        phones = c.get("phones") if isinstance(c.get("phones"), list) else []
        ph = obj(phones[0]).get("phoneNumber") if phones else None
        pid = sid(p.get("projectId"))
        if pid is None: continue
        yb, sq = i(p.get("yearBuilt")), i(p.get("squareFootage"))
        exp.append((pid, s(p.get("projectNumber")), s(p.get("mfn")), s(p.get("secondaryNumber")), s(p.get("status")), date(p.get("createdDate")), date(p.get("dateOfLoss")), s(p.get("typeOfLoss")), s(p.get("causeOfLoss")), s(p.get("lossDescription")), s(c.get("firstName")), s(c.get("lastName")), yb, sq, s(a.get("street1")), s(a.get("city")), s(a.get("stateProvince")), s(a.get("zipPostcode")), s(a.get("country")), s(em), s(ph), s(doc.get("companyName"))))
    got = [tuple(r) for r in entities.project_rows(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)
    # tasks
    exp = []
    for key, t in ok_docs("custom_task"):
        t = obj(t); aid = i(t.get("assignmentId"))
        if aid is None: continue
        exp.append((aid, i(t.get("taskId")), s(t.get("taskName")), s(t.get("formId")), sid(t.get("projectId")), i(t.get("assigneeId")), i(t.get("assignorId")), date(t.get("dateAssigned")), date(t.get("dateCompleted")), s(t.get("status")), s(t.get("formResponseId")), b(t.get("stpEnabled")), s(t.get("mfn"))))
    got = [tuple(r) for r in entities.task_rows(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)
    # media
    def items(d):
        if isinstance(d, list): return d
        if isinstance(d, dict):
            for k in ("data", "media", "collaborations", "videoCollaboration"):
                if k in d:
                    v = d[k]; return v if isinstance(v, list) else [v] if isinstance(v, dict) else []
            return [d]
        return []
    exp = []
    for key, d in ok_docs("project_media"):
        for m in items(d):
            m = obj(m); mid = sid(m.get("mediaID"))
            if mid is None: continue
            exp.append((mid, key, sid(m.get("taskAssignmentId")), s(m.get("mediaType")), s(m.get("mediaName")), s(m.get("mediaDescription")), s(m.get("mediaComment")), s(m.get("latitude")), s(m.get("longitude")), s(m.get("gpsSource")), s(m.get("takenDate")), s(m.get("fullDownloadLink")), s(m.get("expiresAt"))))
    got = [tuple(r) for r in entities.media_rows(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)
    # video
    exp = []
    for key, d in ok_docs("video_collaboration"):
        its = [obj(x) for x in items(d)]
        if not its: continue
        match = [x for x in its if sid(x.get("claimId")) == key]
        v = (match or its)[0]
        vid = i(v.get("videoCollaborationId")); vid = vid if vid is not None else i(v.get("id"))
        fn, ln = s(v.get("claimRepFirstName")), s(v.get("claimRepLastName"))
        full = s(v.get("claimRepFullName")) or (s(" ".join(x for x in (fn, ln) if x)) if (fn or ln) else None)
        exp.append((key, vid, i(v.get("claimId")), s(v.get("mfn")), s(v.get("claimNumber")), s(v.get("policyNumber")), s(v.get("emailUserName")), fn, ln, full, i(v.get("numberOfVideos")), i(v.get("numberOfPhotos")), i(v.get("numberOfViewers")), i(v.get("sessionCount")), s(v.get("totalTimeSeconds")), s(v.get("totalTime")), s(v.get("createdDate")), s(v.get("liveCallFirstSession")), s(v.get("liveCallLastSession")), i(v.get("companyId")), s(v.get("companyName")), s(v.get("guid"))))
    got = [tuple(r) for r in entities.video_rows(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)

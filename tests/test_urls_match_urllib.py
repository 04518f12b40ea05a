"""URL checks, file types and link expiry agree with Python's urllib on every link in the sample."""

import datetime as dt
import ipaddress
import os
from urllib.parse import parse_qs, urlparse

from claimlake.plans import estimate, transfers

BLOCKED = {"localhost", "127.0.0.1", "0.0.0.0", "metadata.google.internal", "metadata.aws.internal",
           "169.254.169.254"}
ALLOWED = {"claimdocs.blob-store.example", "files.estimating-hub.example", "media.fieldphoto-store.example",
           "share.fieldphoto.example"}
NETS = [ipaddress.ip_network(n) for n in ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "169.254.0.0/16",
                                          "127.0.0.0/8", "::1/128", "fe80::/10", "fc00::/7"]]


def check(u):
    if u == "":
        return None, "empty"
    p = urlparse(u)
    h = p.hostname
    if not h:
        return None, "no_host"
    s = (p.scheme or "").lower()
    if s not in ("http", "https"):
        return h, "bad_scheme"
    if s != "https":
        return h, "not_https"
    if h in BLOCKED:
        return h, "blocked_host"
    try:
        if any(ipaddress.ip_address(h) in n for n in NETS):
            return h, "private_address"
    except ValueError:
        pass
    if h not in ALLOWED:
        return h, "not_allowed"
    return h, "ok"


def _ext_of(seg):
    if "." not in seg:
        return None
    return seg.rsplit(".", 1)[1].lower() or None


def ext(u):
    p = urlparse(u)
    seg = p.path.rsplit("/", 1)[-1]
    if "." in seg:
        return _ext_of(seg)
    q = parse_qs(p.query)
    for k in ("filename", "file", "name"):
        if q.get(k):
            e = _ext_of(q[k][0].rsplit("/", 1)[-1])
            if e:
                return e
    return None


def expiry(u):
    q = {k.lower(): v for k, v in parse_qs(urlparse(u).query, keep_blank_values=True).items()}
    if "x-amz-date" in q and "x-amz-expires" in q:
        try:
            start = dt.datetime.strptime(q["x-amz-date"][0], "%Y%m%dT%H%M%SZ")
            return "s3", start + dt.timedelta(seconds=int(q["x-amz-expires"][0]))
        except ValueError:
            return "s3", None
    if "systemdate" in q and "expires" in q:
        try:
            ms = int(q["systemdate"][0]) + int(q["expires"][0])
            return "vendor", dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        except ValueError:
            return "vendor", None
    return "none", None


def _folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_audit_urls(spark, data_dir):
    got = {r.url: (r.host, r.reason) for r in estimate.audit_urls(spark, _folder(data_dir)).collect()}
    assert got
    assert {u: v for u, v in got.items() if v != check(u)} == {}


def test_file_types(spark, data_dir):
    got = {r.url: r.extension for r in transfers.audit_file_types(spark, _folder(data_dir)).collect()}
    assert got
    assert {u: v for u, v in got.items() if v != ext(u)} == {}


def test_expiry(spark, data_dir):
    got = {r.url: (r.url_type, r.expires_at) for r in transfers.audit_url_expiry(spark, _folder(data_dir)).collect()}
    assert got
    assert {u: v for u, v in got.items() if v != expiry(u)} == {}

"""Copies, sends and lookups with injected functions and made-up local inputs."""

import datetime as dt
import os
import tempfile

from claimlake.operators import delivery


def test_transfer_copies_and_classifies(spark):
    root = tempfile.mkdtemp(prefix="claimlake-transfer-")
    src = os.path.join(root, "src")
    os.makedirs(src)
    # Made-up attachment files for the test.
    with open(os.path.join(src, "a.pdf"), "wb") as fh:
        fh.write(b"x" * 1000)
    with open(os.path.join(src, "empty.pdf"), "wb"):
        pass
    with open(os.path.join(src, "big.pdf"), "wb") as fh:
        fh.write(b"y" * 5000)
    rows = [("m1", f"file://{src}/a.pdf", "s/a/t/a.pdf"),
            ("m2", f"file://{src}/missing.pdf", "s/a/t/missing.pdf"),
            ("m3", f"file://{src}/empty.pdf", "s/a/t/empty.pdf"),
            ("m4", f"file://{src}/big.pdf", "s/a/t/big.pdf"),
            ("m5", f"file://{src}/a.exe", "s/a/t/a.exe"),
            ("m6", f"file://{src}/a.pdf", "../escape.pdf")]
    plan = spark.createDataFrame(rows, "media_id string, attachment_url string, blob_path string")
    target = os.path.join(root, "lake")
    out = {r.media_id: (r.status, r.bytes_downloaded) for r in
           delivery.transfer(plan, target, check_links=False, max_bytes=4096, concurrency=2).collect()}
    assert {k: v[0] for k, v in out.items()} == {"m1": "completed", "m2": "failed", "m3": "failed",
                                                 "m4": "failed_permanent", "m5": "failed_permanent",
                                                 "m6": "failed_permanent"}
    assert out["m1"][1] == 1000 and out["m4"][1] > 4096
    assert os.path.getsize(os.path.join(target, "s/a/t/a.pdf")) == 1000
    assert not os.path.exists(os.path.join(target, "s/a/t/big.pdf"))
    assert not os.path.exists(os.path.join(root, "escape.pdf"))


def test_transfer_rejects_expired_links(spark):
    url = "https://claimdocs.blob-store.example/a.pdf?X-Amz-Date=20250101T000000Z&X-Amz-Expires=60"
    plan = spark.createDataFrame([("m", url, "p/a.pdf")], "media_id string, attachment_url string, blob_path string")
    out = delivery.transfer(plan, tempfile.mkdtemp(), now=dt.datetime(2025, 5, 31, tzinfo=dt.timezone.utc)).collect()
    assert [(r.status, r.error_message) for r in out] == [("failed_permanent", "link expired")]


def test_deliver_and_archive(spark):
    sent = []

    def send(row):  # a made-up endpoint for the test
        sent.append(row["idempotency_key"])
        return (200, "ok") if row["destination"].startswith("https://") else (404, "no route")

    outbox = spark.createDataFrame(
        [("k1", "https://hooks.example/a", "e1", {"x": "1"}, "{}"), ("k2", "topic.a", "e2", {}, "{}")],
        "idempotency_key string, destination string, message_key string, headers map<string,string>, payload string")
    outcomes = delivery.deliver(outbox, send, concurrency=2)
    root = tempfile.mkdtemp(prefix="claimlake-outbox-")
    delivery.archive_outcomes(outcomes, root)
    ok = spark.read.parquet(os.path.join(root, "success")).collect()
    bad = spark.read.parquet(os.path.join(root, "error")).collect()
    assert [r.idempotency_key for r in ok] == ["k1"] and [r.status_code for r in bad] == [404]


def test_fetch_documents(spark):
    keys = spark.createDataFrame([("1",), ("2",), ("1",)], "request_key string")

    def fetch(endpoint, key):  # a made-up service for the test
        return (200, '{"projectId": %s}' % key) if key == "1" else (404, "not found")

    out = sorted((r.request_key, r.status_code) for r in delivery.fetch_documents(keys, "project", fetch, 2).collect())
    assert out == [("1", 200), ("2", 404)]

"""Work with side effects, run on executors: lookups, attachment copies and outbox delivery.

Each takes an injected function (fetcher, reader or sender), so the same plan runs against
a live service, a mounted folder or a test double.  The calls run inside ``mapInArrow``
on a bounded number of partitions (the concurrency limit).  Spark may retry a task, so
every side effect is keyed: copies overwrite a deterministic target path and sends carry
an idempotency key.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import errors, urls

_ARROW_TYPES = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
                T.TimestampType: pa.timestamp("us", tz="UTC")}


def _batch(columns: dict, schema: T.StructType) -> pa.RecordBatch:
    """A record batch with exactly the Arrow types Spark expects for ``schema``."""
    fields = [pa.field(f.name, _ARROW_TYPES[type(f.dataType)]) for f in schema.fields]
    return pa.RecordBatch.from_pydict(columns, schema=pa.schema(fields))


MAX_BYTES = 50 * 1024 * 1024
CHUNK = 8 * 1024 * 1024

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("endpoint", T.StringType()), T.StructField("request_key", T.StringType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def fetch_documents(keys: DataFrame, endpoint: str, fetch: Callable[[str, str], tuple[int, str]],
                    concurrency: int = 20) -> DataFrame:
    """Distinct request keys to snapshot rows (endpoint, request_key, status_code, body, fetched_at)."""
    distinct = keys.select(F.col("request_key").cast("string")).distinct().repartition(concurrency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {f.name: [] for f in SNAPSHOT_SCHEMA.fields}
            for key in batch.column("request_key").to_pylist():
                try:
                    status, body = fetch(endpoint, key)
                except Exception as exc:  # a failed call is recorded as a 5xx snapshot
                    status, body = 599, str(exc)
                out["endpoint"].append(endpoint)
                out["request_key"].append(key)
                out["status_code"].append(int(status))
                out["body"].append(body)
                out["fetched_at"].append(dt.datetime.now(dt.timezone.utc))
            yield _batch(out, SNAPSHOT_SCHEMA)

    return distinct.mapInArrow(run, SNAPSHOT_SCHEMA)


TRANSFER_SCHEMA = T.StructType([
    T.StructField("media_id", T.StringType()), T.StructField("attachment_url", T.StringType()),
    T.StructField("blob_path", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("bytes_downloaded", T.LongType()), T.StructField("error_message", T.StringType()),
])


def file_reader(url: str) -> Iterator[bytes]:
    """Reads ``file://`` links and plain paths (mounted sources) in chunks."""
    path = url[len("file://"):] if url.startswith("file://") else url
    with open(path, "rb") as fh:
        while True:
            chunk = fh.read(CHUNK)
            if not chunk:
                return
            yield chunk


def _safe_target(root: str, blob_path: str) -> str | None:
    if not blob_path or blob_path.startswith(("/", "\\")) or ".." in blob_path.split("/"):
        return None
    target = os.path.normpath(os.path.join(root, blob_path))
    return target if target.startswith(os.path.normpath(root) + os.sep) else None


def transfer(plan: DataFrame, target_root: str, read: Callable[[str], Iterator[bytes]] = file_reader,
             now: dt.datetime | None = None, allowed_hosts=None, check_links: bool = True,
             max_bytes: int = MAX_BYTES, concurrency: int = 25) -> DataFrame:
    """Copy each planned attachment (media_id, attachment_url, blob_path) to ``target_root``.

    Link, expiry and file-type checks run first as Columns; their failures are permanent.
    The copies run with at most ``concurrency`` tasks; a copy over ``max_bytes`` is permanent,
    an empty or failed read is transient (``failed``).  Error texts are redacted.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    df = plan.select("media_id", "attachment_url", "blob_path")
    if check_links:
        df = urls.with_url_check(df, "attachment_url", allowed_hosts, "_link").drop("host")
    else:
        df = df.withColumn("_link", F.lit("ok"))
    exp = urls.s3_expiry(F.col("attachment_url"))["expires_at"]
    ext = urls.extension(F.col("attachment_url"))
    reason = (F.when(F.col("_link") != "ok", F.concat(F.lit("invalid link: "), F.col("_link")))
              .when(exp.isNotNull() & (F.lit(now) >= exp), F.lit("link expired"))
              .when(ext.isNull() | ~ext.isin(urls.ALLOWED_EXTENSIONS), F.lit("file type not allowed")))
    df = df.withColumn("_reason", reason)
    rejected = df.filter(F.col("_reason").isNotNull()).select(
        "media_id", "attachment_url", "blob_path", F.lit("failed_permanent").alias("status"),
        F.lit(0).cast("bigint").alias("bytes_downloaded"), F.col("_reason").alias("error_message"))
    todo = df.filter(F.col("_reason").isNull()).select("media_id", "attachment_url", "blob_path").repartition(concurrency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {f.name: [] for f in TRANSFER_SCHEMA.fields}
            for media_id, url, blob in zip(*[batch.column(c).to_pylist() for c in ("media_id", "attachment_url", "blob_path")]):
                status, size, error = "completed", 0, None
                target = _safe_target(target_root, blob)
                if target is None:
                    status, error = "failed_permanent", "target path escapes the storage root"
                else:
                    try:
                        os.makedirs(os.path.dirname(target), exist_ok=True)
                        with open(target, "wb") as fh:  # a retried task overwrites the same path
                            for chunk in read(url):
                                size += len(chunk)
                                if size > max_bytes:
                                    raise OverflowError(f"File exceeds max size {max_bytes} bytes")
                                fh.write(chunk)
                        if size == 0:
                            status, error = "failed", "empty download"
                    except OverflowError as exc:
                        status, error = "failed_permanent", str(exc)
                    except Exception as exc:
                        status, error = "failed", f"{type(exc).__name__}: {exc}"
                    if status != "completed" and os.path.exists(target):
                        os.remove(target)  # the partial file this task wrote
                for name, value in zip(out, (media_id, url, blob, status, size, error)):
                    out[name].append(value)
            yield _batch(out, TRANSFER_SCHEMA)

    copied = todo.mapInArrow(run, TRANSFER_SCHEMA)
    result = rejected.unionByName(copied)
    return result.withColumn("error_message", errors.redact_error(F.col("error_message")))


DELIVERY_SCHEMA = T.StructType([
    T.StructField("idempotency_key", T.StringType()), T.StructField("destination", T.StringType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("response", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])


def deliver(outbox: DataFrame, send: Callable[[dict], tuple[int, str]], concurrency: int = 20) -> DataFrame:
    """Send each outbox row (destination, payload, headers, idempotency_key) and record the outcome."""
    rows = outbox.select("idempotency_key", "destination", "message_key", "headers", "payload").repartition(concurrency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {f.name: [] for f in DELIVERY_SCHEMA.fields}
            for row in batch.to_pylist():
                headers = dict(row["headers"] or [])
                try:
                    status, response = send({**row, "headers": headers})
                except Exception as exc:  # a failed call is an error outcome, not a failed task
                    status, response = 599, f"{type(exc).__name__}: {exc}"
                out["idempotency_key"].append(row["idempotency_key"])
                out["destination"].append(row["destination"])
                out["status_code"].append(int(status))
                out["response"].append(response)
                out["sent_at"].append(dt.datetime.now(dt.timezone.utc))
            yield _batch(out, DELIVERY_SCHEMA)

    return rows.mapInArrow(run, DELIVERY_SCHEMA)


def archive_outcomes(outcomes: DataFrame, root: str) -> None:
    """Split outcomes into success (< 400) and error tables, archived under result/yyyy/MM/dd."""
    dated = outcomes.withColumns({"yyyy": F.date_format("sent_at", "yyyy"), "MM": F.date_format("sent_at", "MM"),
                                  "dd": F.date_format("sent_at", "dd")})
    for name, cond in (("success", F.col("status_code") < 400), ("error", F.col("status_code") >= 400)):
        (dated.filter(cond).write.mode("append").partitionBy("yyyy", "MM", "dd")
         .parquet(os.path.join(root, name)))

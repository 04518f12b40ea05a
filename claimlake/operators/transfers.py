"""Attachment transfer outcomes: contract checks, routing, inventory, failures, retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import errors, urls
from ..functions.text import cut_message, strip

STATUSES = ["completed", "failed", "failed_permanent"]
# Back-off before retry N+1, by the current retry count.
RETRY_DELAYS_SECONDS = [300, 600, 1200, 2400]
MAX_RETRIES = 4
TARGET_TOPICS = {"estimate": "estimate.downloads.pending", "project": "project.downloads.pending"}
# Error texts that point at an expired or refused link.
REFRESH_MARKERS = ["403", "forbidden", "expired", "access denied", "unauthorized"]


def check_contract(results: DataFrame) -> DataFrame:
    """Every result row with ``accepted`` and the first failing ``reason``; accepted rows are
    trimmed and their error text cut, rejects keep their raw values."""
    text_cols = [f.name for f in results.schema.fields if isinstance(f.dataType, T.StringType)]
    trimmed = {c: strip(F.col(c)) for c in text_cols}

    def blank(c):
        return trimmed[c].isNull() | (trimmed[c] == "")

    reason = (F.when(blank("trace_id"), "blank_trace_id")
              .when(blank("media_id"), "blank_media_id")
              .when(blank("attachment_url"), "blank_attachment_url")
              .when(blank("blob_path"), "blank_blob_path")
              .when(trimmed["status"].isNull() | ~trimmed["status"].isin(STATUSES), "bad_status")
              .when(F.col("bytes_downloaded") < 0, "negative_bytes")
              .when(F.col("retry_count") < 0, "negative_retry_count"))
    df = results.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    cols = []
    for f in results.schema.fields:
        c = f.name
        if c in trimmed:
            value = trimmed[c]
            if c == "error_message":
                value = cut_message(value, 500)
            cols.append(F.when(F.col("accepted"), value).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, "accepted", "reason")


def route(checked: DataFrame) -> DataFrame:
    """Route per row: rejected, inventory (completed), failure_table (failed_permanent), retry (failed)."""
    r = (F.when(~F.col("accepted"), "rejected").when(F.col("status") == "completed", "inventory")
         .when(F.col("status") == "failed_permanent", "failure_table").otherwise("retry"))
    return checked.withColumn("route", r)


def route_counts(routed: DataFrame) -> DataFrame:
    return routed.groupBy("domain", "route").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_distinct("media_id").cast("bigint").alias("media_ids"),
        F.coalesce(F.sum(F.when(F.col("route") == "inventory", F.col("bytes_downloaded"))), F.lit(0))
        .cast("bigint").alias("bytes"))


def accepted(checked: DataFrame, domain: str, status: str | list[str]) -> DataFrame:
    statuses = [status] if isinstance(status, str) else status
    return checked.filter(F.col("accepted") & (F.col("domain") == domain) & F.col("status").isin(statuses))


def inventory_rows(completed: DataFrame, write_time=None) -> DataFrame:
    """Append-only inventory rows of completed estimate transfers, partitioned by write date."""
    write_time = write_time if write_time is not None else F.current_timestamp()
    return completed.select(
        "media_id", "trace_id", "attachment_url", "blob_path", "file_type", "status_subtype", "assignment_id",
        "bytes_downloaded", F.col("created_at").alias("downloaded_at"), write_time.alias("created_at"),
        F.to_date(write_time).alias("event_date"))


def latest_per_media(rows: DataFrame) -> DataFrame:
    """Latest row per media id by (created_at, retry_count) as a partial ``max_by`` aggregate."""
    order = F.struct("created_at", "retry_count")
    return rows.groupBy("media_id").agg(F.max_by(F.struct(*rows.columns), order).alias("_r")).select("_r.*")


def failed_attachment_rows(permanent: DataFrame) -> DataFrame:
    latest = latest_per_media(permanent)
    msg = F.when(F.col("error_message").isNull() | (F.col("error_message") == ""), "Unknown error") \
        .otherwise(F.col("error_message"))
    return latest.select("media_id", "trace_id", "attachment_url", msg.alias("error_message"), "status",
                         F.col("created_at").alias("failed_at"), F.col("retry_count").cast("bigint"),
                         F.col("http_status").cast("bigint"))


def project_attachment_rows(completed: DataFrame, write_time=None) -> DataFrame:
    write_time = write_time if write_time is not None else F.current_timestamp()
    latest = latest_per_media(completed)
    return latest.select("media_id", "project_id", F.substring_index("blob_path", "/", -1).alias("file_name"),
                         "file_type", "blob_path", F.col("bytes_downloaded").alias("bytes"), "trace_id",
                         write_time.alias("created_at"), write_time.alias("updated_at"))


def refresh_decisions(failed: DataFrame, media: DataFrame) -> DataFrame:
    """Fresh link (from current media) for failures that point at an expired or refused link."""
    lower = F.lower(F.col("error_message"))
    hit = F.lit(False)
    for m in REFRESH_MARKERS:
        hit = hit | lower.contains(m)
    rows = failed.withColumn("needs_refresh", F.coalesce(hit, F.lit(False)))
    links = (media.filter(F.col("full_download_link").isNotNull())
             .groupBy("project_id", "media_id")
             .agg(F.min_by("full_download_link", "_pos").alias("new_link")))
    joined = rows.join(links, ["project_id", "media_id"], "left")
    new_url = F.when(F.col("needs_refresh"), F.col("new_link"))
    action = F.when(~F.col("needs_refresh"), "retry").when(new_url.isNotNull(), "refresh").otherwise("dead_letter")
    return joined.select("media_id", "project_id", "retry_count", "created_at", "needs_refresh",
                         new_url.alias("new_url"), action.alias("action"))


def failure_routes(failed: DataFrame) -> DataFrame:
    """Retry after back-off, or dead-letter as permanent / exhausted."""
    category = F.when(F.col("status") == "failed_permanent", "permanent").otherwise(
        errors.classify(F.col("http_status"), F.col("error_message")))
    df = failed.withColumn("category", category)
    delays = F.array(*[F.lit(d) for d in RETRY_DELAYS_SECONDS])
    delay = F.try_element_at(delays, F.col("retry_count") + 1)
    retry = (F.col("category") != "permanent") & (F.col("retry_count") < MAX_RETRIES)
    decision = F.when(retry, "retry").otherwise("dlq")
    reason = F.when(F.col("category") == "permanent", "permanent").when(~retry, "exhausted")
    topics = F.create_map(*[F.lit(x) for kv in TARGET_TOPICS.items() for x in kv])
    return df.select(
        "media_id", "trace_id", "domain", "retry_count", "created_at", "category",
        decision.alias("decision"), reason.alias("reason"),
        F.when(retry, F.col("retry_count") + 1).cast("int").alias("new_retry_count"),
        F.when(retry, F.timestamp_micros(F.unix_micros("created_at") + delay.cast("bigint") * 1_000_000)).alias("retry_at"),
        topics[F.col("domain")].alias("target_topic"))


def retry_headers(routes: DataFrame) -> DataFrame:
    """The nine retry headers of retry rows, as a text map."""
    r = routes.filter(F.col("decision") == "retry")
    return r.withColumn("headers", F.create_map(
        F.lit("trace_id"), F.col("trace_id"),
        F.lit("retry_count"), F.col("new_retry_count").cast("string"),
        F.lit("scheduled_retry_time"), F.date_format("retry_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"),
        F.lit("retry_delay_seconds"), (F.unix_seconds("retry_at") - F.unix_seconds("created_at")).cast("string"),
        F.lit("target_topic"), F.col("target_topic"),
        F.lit("worker_type"), F.lit("download_worker"),
        F.lit("original_key"), F.col("trace_id"),
        F.lit("error_category"), F.col("category"),
        F.lit("domain"), F.col("domain")))


def classify_counts(failed: DataFrame) -> DataFrame:
    cat = errors.classify(F.col("http_status"), F.col("error_message"))
    return (failed.withColumn("category", cat).groupBy("domain", "category")
            .agg(F.count("*").cast("bigint").alias("rows"),
                 F.count_distinct("media_id").cast("bigint").alias("media_ids")))


def url_expiry(links: DataFrame, now) -> DataFrame:
    e = urls.s3_expiry(F.col("url"))
    df = links.withColumn("_e", e)
    exp = F.col("_e.expires_at")
    return df.select("url", F.col("_e.url_type").alias("url_type"), exp.alias("expires_at"),
                     (exp.isNotNull() & (F.lit(now) >= exp)).alias("expired"),
                     F.when(exp.isNotNull(), ((F.unix_micros(exp) - F.unix_micros(F.lit(now))) / 1_000_000)
                            .cast("bigint")).alias("seconds_left"))


def file_types(links: DataFrame) -> DataFrame:
    ext = urls.extension(F.col("url"))
    allowed = ext.isin(urls.ALLOWED_EXTENSIONS)
    return links.select("url", ext.alias("extension"), F.coalesce(allowed, F.lit(False)).alias("allowed"),
                        F.when(ext.isNull(), "no_extension").when(~allowed, "not_allowed").otherwise("ok").alias("reason"))

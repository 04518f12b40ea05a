"""Estimate feed stages after parsing: ingest tasks, download plans, dead letters, batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions import urls
from ..functions.ids import MEDIA_ID_NAMESPACE, uuid5
from ..functions.text import map_last_wins, parse_iso, utf8_replace
from .dedup import ttl_dedup

DEDUP_TTL_SECONDS = 24 * 3600
# Back-off of a failed write batch before its first retry.
FIRST_RETRY_DELAY_SECONDS = 300


def with_assignment(valid: DataFrame) -> DataFrame:
    """Valid events that carry an assignment id (others are skipped before dedup)."""
    return valid.filter(F.col("assignment_id").isNotNull() & (F.col("assignment_id") != ""))


def dedup_valid(valid: DataFrame) -> DataFrame:
    """24-hour non-extending dedup per trace in (timestamp, partition, offset) order."""
    rows = valid.select("trace_id", "timestamp", "partition", "offset")
    return ttl_dedup(rows, "trace_id", "timestamp", ["partition", "offset"], DEDUP_TTL_SECONDS)


def enrichment_tasks(valid: DataFrame, labels: DataFrame) -> DataFrame:
    """One enrichment task per kept event."""
    kept = labels.filter("kept").select("partition", "offset")
    return (valid.join(kept.hint("merge"), ["partition", "offset"], "left_semi")
            .select("partition", "offset", "trace_id", "event_id", "event_type", "status_subtype",
                    "assignment_id", "estimate_version", F.col("attachment_list").alias("attachments"),
                    F.col("timestamp").alias("ingested_at"), F.lit(0).cast("int").alias("retry_count"),
                    *([F.col("topic")] if "topic" in valid.columns else [])))


def project_enrichment_tasks(kept: DataFrame) -> DataFrame:
    """One lookup task per kept project event, with the ids that its lookups need."""
    return kept.select("partition", "offset", "trace_id", "event_type", "project_id", "media_id", "task_assignment_id",
                       "video_collaboration_id", "master_file_name", F.col("timestamp").alias("created_at"),
                       F.lit(0).alias("retry_count"))


def ingest_counts(parsed: DataFrame, labels: DataFrame) -> DataFrame:
    """accepted / rejected / skipped / duplicate counts that sum to the distinct input."""
    ok = F.col("verdict") == "ok"
    has_assignment = F.col("assignment_id").isNotNull() & (F.col("assignment_id") != "")
    tagged = parsed.select("partition", "offset", "verdict", "assignment_id").join(
        labels.select("partition", "offset", "kept"), ["partition", "offset"], "left")
    outcome = (F.when(~ok, "rejected").when(~has_assignment, "skipped")
               .when(F.col("kept"), "accepted").otherwise("duplicate"))
    return tagged.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("rows"))


def attachment_rows(valid: DataFrame) -> DataFrame:
    """One row per non-empty attachment of each event, with its 0-based position."""
    return valid.select("*", F.posexplode("attachment_list").alias("position", "attachment_url"))


def blob_plan(valid: DataFrame) -> DataFrame:
    """Storage path and file type of every attachment of events with an assignment."""
    rows = attachment_rows(with_assignment(valid))
    parts = urls.file_name_parts(F.col("attachment_url"))
    return rows.select(
        "partition", "offset", F.col("position").cast("int"), "trace_id", "attachment_url",
        urls.blob_path("status_subtype", "assignment_id", "trace_id", "estimate_version", "attachment_url").alias("blob_path"),
        parts["file_type"].alias("file_type"))


def download_tasks(tasks: DataFrame, allowed_hosts=None) -> DataFrame:
    """Download tasks from enrichment tasks: links failing the URL checks are skipped."""
    rows = tasks.select("*", F.posexplode("attachments").alias("position", "attachment_url"))
    rows = urls.with_url_check(rows, "attachment_url", allowed_hosts, "_check").drop("host")
    ok = rows.filter(F.col("_check") == "ok")
    parts = urls.file_name_parts(F.col("attachment_url"))
    return ok.select(
        "trace_id",
        F.col("ingested_at").alias("original_timestamp"),
        F.col("position").cast("int"),
        uuid5(F.concat(F.col("trace_id"), F.lit(":"), F.col("attachment_url")), MEDIA_ID_NAMESPACE).alias("media_id"),
        "attachment_url",
        urls.blob_path("status_subtype", "assignment_id", "trace_id", "estimate_version", "attachment_url").alias("blob_path"),
        "status_subtype",
        parts["file_type"].alias("file_type"),
        "assignment_id",
        "estimate_version",
        F.lit(0).cast("int").alias("retry_count"),
    )


def skipped_link_counts(tasks: DataFrame, allowed_hosts=None) -> DataFrame:
    """How many links the URL checks skipped, per reason."""
    rows = tasks.select(F.explode("attachments").alias("attachment_url"))
    return (urls.with_url_check(rows, "attachment_url", allowed_hosts)
            .filter(F.col("reason") != "ok").groupBy("reason").agg(F.count("*").alias("links")))


def header_map(headers) -> Column:
    """Header pairs as a text map; a repeated key keeps its last value; null gives an empty map."""
    h = F.filter(F.coalesce(headers, F.array()), lambda x: x["key"].isNotNull())
    entries = F.transform(h, lambda x: F.struct(x["key"].alias("key"), utf8_replace(x["value"]).alias("value")))
    return map_last_wins(entries)


def dead_letter_rows(rejected: DataFrame, error_col: str = "verdict", category: str = "permanent") -> DataFrame:
    """Wrap failed envelopes as dead letters carrying position, payload, headers and error."""
    key_text = utf8_replace(F.col("key"))
    return rejected.select(
        F.concat(F.col("topic"), F.lit(".dlq")).alias("dlq_topic"),
        F.coalesce(key_text, F.concat(F.lit("dlq-"), F.col("offset").cast("string"))).alias("dlq_key"),
        F.col("topic").alias("original_topic"),
        F.col("partition").alias("original_partition"),
        F.col("offset").alias("original_offset"),
        utf8_replace(F.col("value")).alias("original_value"),
        header_map(F.col("headers")).alias("original_headers"),
        F.col("timestamp").alias("original_timestamp"),
        F.col(error_col).alias("error_message"),
        F.lit(category).alias("error_category"),
    )


def write_batches(valid: DataFrame) -> DataFrame:
    """Valid events tagged with their write batch (partition, broker hour) and time verdict."""
    hour = F.date_format(F.date_trunc("hour", "timestamp"), "yyyyMMddHH")
    return valid.withColumns({
        "batch_id": F.concat(F.col("partition").cast("string"), F.lit("-"), hour),
        "bad_time": parse_iso(F.col("utc_text")).isNull(),
    })


def failed_batches(tagged: DataFrame, sample: int = 3) -> DataFrame:
    """Summary per failed batch (any row with a bad time) with a retry decision."""
    stats = tagged.groupBy("batch_id").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.min("timestamp").alias("first_failure_at"),
        F.count_if("bad_time").cast("bigint").alias("bad_rows"))
    failed = stats.filter(F.col("bad_rows") > 0)
    distinct = tagged.select("batch_id", "trace_id").distinct().join(failed.select("batch_id"), "batch_id", "left_semi")
    w = Window.partitionBy("batch_id").orderBy("trace_id")
    samples = (distinct.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= sample)
               .groupBy("batch_id")
               .agg(F.array_sort(F.collect_list("trace_id")).alias("sample_traces")))
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(FIRST_RETRY_DELAY_SECONDS))
    return failed.join(samples, "batch_id", "left").select(
        "batch_id", "rows", "first_failure_at",
        F.coalesce("sample_traces", F.array().cast("array<string>")).alias("sample_traces"),
        "bad_rows", F.lit("retry").alias("decision"), F.lit(0).cast("int").alias("retry_count"),
        (F.col("first_failure_at") + delay).alias("retry_at"))


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    """Rows of failed batches, kept with their batch id."""
    failed = tagged.groupBy("batch_id").agg(F.max(F.col("bad_time").cast("int")).alias("_f")).filter("_f = 1")
    return tagged.join(failed.select("batch_id"), "batch_id", "left_semi")


def sample_per_partition(envelopes: DataFrame, starting_time: datetime, count: int) -> DataFrame:
    """The ``count`` lowest offsets per partition at or after ``starting_time``."""
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    rows = envelopes.filter(F.col("timestamp") >= F.lit(starting_time))
    return (rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= count)
            .select("partition", "offset", "timestamp", utf8_replace(F.col("key")).alias("key"),
                    utf8_replace(F.col("value")).alias("value")))


def offsets_at(envelopes: DataFrame, at: datetime) -> DataFrame:
    """First offset at or after ``at`` per partition, the next offset to be written, and the start."""
    return (envelopes.groupBy("topic", "partition")
            .agg(F.min(F.when(F.col("timestamp") >= F.lit(at), F.col("offset"))).alias("first_offset_at"),
                 (F.max("offset") + 1).alias("latest_offset"))
            .withColumn("start_offset", F.coalesce("first_offset_at", "latest_offset")))


def encode_messages(rows: DataFrame, topic: str, key_col: str) -> DataFrame:
    """Rows as broker messages: UTF-8 key, JSON value of all columns, string headers as bytes."""
    value = F.to_json(F.struct(*[F.col(c) for c in rows.columns]),
                      {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "ignoreNullFields": "false"})
    headers = F.array(
        F.struct(F.lit("content-type").alias("key"), F.encode(F.lit("application/json"), "UTF-8").alias("value")),
        F.struct(F.lit("trace_id").alias("key"), F.encode(F.col(key_col), "UTF-8").alias("value")),
    )
    return rows.select(F.lit(topic).alias("topic"), F.encode(F.col(key_col), "UTF-8").alias("key"),
                       F.encode(value, "UTF-8").alias("value"), headers.alias("headers"))

"""Named jobs of the estimate feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import urls
from ..functions.ids import EVENT_ID_NAMESPACE, uuid5
from ..operators import estimate as est
from ..operators import feed
from ..operators import project as proj
from ..sources.tables import distinct_envelopes, read_envelopes
from .common import estimate_event_rows, estimate_parsed, utc


def parse_estimate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse verdict and fields of every raw estimate envelope."""
    return est.verdict_rows(estimate_parsed(spark, folder))


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Kept or duplicate, per valid event, under the 24-hour non-extending window."""
    valid = est.valid_events(estimate_parsed(spark, folder))
    return feed.dedup_valid(valid).select("partition", "offset", "trace_id", "kept", "kept_at")


def kept_events(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment tasks of the events the ingest accepts (assignment present, not a repeat)."""
    valid = feed.with_assignment(est.valid_events(estimate_parsed(spark, folder)))
    labels = feed.dedup_valid(valid)
    return feed.enrichment_tasks(valid, labels)


def estimate_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One enrichment task per accepted estimate event."""
    return kept_events(spark, folder).select(
        "partition", "offset", "trace_id", "event_id", "event_type", "status_subtype", "assignment_id",
        "estimate_version", "attachments", "ingested_at", "retry_count")


def estimate_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened 29-column event table rows, duplicates included."""
    return estimate_event_rows(spark, folder)


def plan_blob_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Storage path and file type per attachment of valid events with an assignment."""
    return feed.blob_plan(est.valid_events(estimate_parsed(spark, folder)))


def audit_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The first failed URL check of every distinct attachment text."""
    parsed = est.valid_events(estimate_parsed(spark, folder))
    texts = F.filter(parsed["_d"]["attachments"], lambda x: F.schema_of_variant(x) == "STRING")
    links = (parsed.select(F.explode(F.transform(texts, lambda x: F.try_variant_get(x, "$", "string"))).alias("url"))
             .distinct())
    checked = urls.with_url_check(links, "url")
    return checked.select("url", "host", "reason", (F.col("reason") == "ok").alias("valid"))


def estimate_download_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Download tasks of accepted events' links that pass the URL checks."""
    return feed.download_tasks(kept_events(spark, folder))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Download tasks serialised as broker messages."""
    return feed.encode_messages(feed.download_tasks(kept_events(spark, folder)), "estimate.downloads.pending", "trace_id")


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected estimate envelopes wrapped as permanent dead letters."""
    parsed = estimate_parsed(spark, folder)
    return feed.dead_letter_rows(parsed.filter(F.col("verdict") != "ok"))


def quarantine_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of write batches that fail on an unparseable event time."""
    return feed.failed_batches(feed.write_batches(est.valid_events(estimate_parsed(spark, folder))))


def sample_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Five lowest offsets per partition from 2025-05-15 on."""
    env = distinct_envelopes(read_envelopes(spark, folder, "estimate_messages"))
    return feed.sample_per_partition(env, utc(2025, 5, 15), 5)


def offsets_at_time(spark: SparkSession, folder: str) -> DataFrame:
    """Replay start per partition of both feeds for 2025-05-15."""
    both = read_envelopes(spark, folder, "estimate_messages").unionByName(read_envelopes(spark, folder, "project_messages"))
    return feed.offsets_at(both.select("topic", "partition", "offset", "timestamp"), utc(2025, 5, 15))


def _project_parsed(spark, folder):
    return proj.with_trace(proj.parse_project_events(distinct_envelopes(read_envelopes(spark, folder, "project_messages"))))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stable event ids of estimate events and trace ids of project events."""
    e = estimate_parsed(spark, folder)
    e_ids = e.filter(F.col("verdict") != "bad_json").select(
        "topic", "partition", "offset", uuid5(F.col("trace_text"), EVENT_ID_NAMESPACE).alias("derived_id"))
    p = _project_parsed(spark, folder)
    p_ids = p.filter(F.col("verdict") != "bad_json").select("topic", "partition", "offset",
                                                             F.col("trace_id").alias("derived_id"))
    return e_ids.unionByName(p_ids)


def approx_hourly_uniques(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct traces per feed and broker hour."""
    from ..operators import audit

    e = est.valid_events(estimate_parsed(spark, folder)).select(F.lit("estimate").alias("feed"), "timestamp", "trace_id")
    p = proj.ok_events(_project_parsed(spark, folder)).select(F.lit("project").alias("feed"), "timestamp", "trace_id")
    return audit.approx_hourly_uniques(e.unionByName(p))

"""Enrichment of project events from entity rows: media, tasks, links, handler outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as js
from ..functions import urls
from .project import handler

# Hosts of the object store: links there are fetched as they are, others may redirect.
STORE_HOST_SUFFIXES = ["blob-store.example", "fieldphoto-store.example"]
# Project updates that need a project lookup; the others carry all they need.
POLICYHOLDER_EVENTS = ["POLICYHOLDER_INVITED", "POLICYHOLDER_JOINED"]
REDIRECT_STATUSES = [301, 302, 303, 307, 308]


def first_media(media: DataFrame) -> DataFrame:
    """First media row (list order) per (project_id, media_id)."""
    cols = [c for c in media.columns if c not in ("project_id", "media_id", "_pos")]
    return (media.groupBy("project_id", "media_id")
            .agg(F.min_by(F.struct(*cols), F.col("_pos")).alias("_m")).select("project_id", "media_id", "_m.*"))


def enrich_media(events: DataFrame, media: DataFrame) -> DataFrame:
    ev = events.filter(F.col("event_type") == "PROJECT_FILE_ADDED")
    m = first_media(media).select("project_id", "media_id", "full_download_link", "file_name",
                                  F.lit(True).alias("_hit"))
    joined = ev.join(m, ["project_id", "media_id"], "left")
    outcome = (F.when(F.col("media_id").isNull() | (F.col("media_id") == ""), "no_media_id")
               .when(F.col("_hit").isNull(), "not_found").otherwise("matched"))
    return joined.select("partition", "offset", "project_id", "media_id", outcome.alias("outcome"),
                         "full_download_link", "file_name")


def _assignment(text_col) -> F.Column:
    s = F.trim(F.col(text_col))
    return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("bigint"))


def enrich_tasks(events: DataFrame, tasks: DataFrame) -> DataFrame:
    ev = events.filter(F.col("event_type").isin("CUSTOM_TASK_ASSIGNED", "CUSTOM_TASK_COMPLETED"))
    ev = ev.withColumn("assignment_id", _assignment("task_assignment_id"))
    t = (tasks.groupBy("assignment_id")
         .agg(F.min_by(F.struct("task_id", "status", "project_id"), F.col("request_key")).alias("_t"))
         .select("assignment_id", F.col("_t.task_id").alias("task_id"), F.col("_t.status").alias("status"),
                 F.col("_t.project_id").alias("_doc_project"), F.lit(True).alias("_hit")))
    joined = ev.join(t, "assignment_id", "left")
    outcome = (F.when(F.col("assignment_id").isNull(), "bad_assignment")
               .when(F.col("_hit").isNull(), "not_found").otherwise("ok"))
    return joined.select("partition", "offset", "assignment_id", outcome.alias("outcome"), "task_id", "status",
                         F.when(outcome == "ok", F.col("_doc_project")).otherwise(F.col("project_id")).alias("project_id"))


def handler_stats(events: DataFrame, media_outcomes: DataFrame, task_outcomes: DataFrame,
                  projects: DataFrame) -> DataFrame:
    routed = events.withColumn("handler", handler("event_type")).filter(F.col("handler") != "unrouted")
    known = projects.select("project_id").distinct().withColumn("_known", F.lit(True))
    mo = media_outcomes.select("partition", "offset", F.col("outcome").alias("_mo"))
    to = task_outcomes.select("partition", "offset", F.col("outcome").alias("_to"),
                              F.col("assignment_id").alias("_asg"))
    df = (routed.join(mo, ["partition", "offset"], "left").join(to, ["partition", "offset"], "left")
          .join(known, "project_id", "left"))
    h = F.col("handler")
    needs_project = (h == "project") | F.col("event_type").isin(POLICYHOLDER_EVENTS)
    ok = (F.when(h == "media", F.col("_mo") == "matched")
          .when(h == "task", F.col("_to") == "ok")
          .when(needs_project, F.coalesce(F.col("_known"), F.lit(False)))
          .otherwise(F.lit(True)))
    permanent = (F.when(h == "media", F.col("_mo") != "matched")
                 .when(h == "task", F.col("_to") == "bad_assignment").otherwise(F.lit(False)))
    lookup_key = (F.when(h == "task", F.col("_asg").cast("string"))
                  .when(needs_project | h.isin("media", "video"), F.col("project_id")))
    return df.groupBy("handler").agg(
        F.count("*").cast("bigint").alias("total"),
        F.count_if(ok).cast("bigint").alias("succeeded"),
        F.count_if(~ok).cast("bigint").alias("failed"),
        F.count_if(permanent).cast("bigint").alias("failed_permanent"),
        F.count_distinct(lookup_key).cast("bigint").alias("lookups"))


def media_urls(media: DataFrame, redirects: DataFrame) -> DataFrame:
    """Downloadable link per media id, following redirects for links outside the object store."""
    m = first_media(media.filter(F.col("media_id").isNotNull() & F.col("full_download_link").isNotNull()))
    h = urls.host(F.col("full_download_link"))
    store = F.coalesce(h.contains("s3."), F.lit(False))
    for suffix in STORE_HOST_SUFFIXES:
        store = store | F.coalesce(h.endswith(suffix), F.lit(False))
    m = m.withColumn("_store", store)
    r = redirects.select(F.col("request_key").alias("full_download_link"), F.col("location"))
    joined = m.join(r, "full_download_link", "left")
    url = F.when(~F.col("_store") & F.col("location").isNotNull(), F.col("location")).otherwise(F.col("full_download_link"))
    return joined.select("project_id", "media_id", F.col("full_download_link").alias("link"), url.alias("url"),
                         (url != F.col("full_download_link")).alias("redirected"))


def redirect_targets(current_redirects: DataFrame) -> DataFrame:
    loc = js.text(js.parse("body"), "$.location")
    return (current_redirects.filter(F.col("status_code").isin(REDIRECT_STATUSES))
            .withColumn("location", loc).filter(F.col("location").isNotNull()))


def media_download_tasks(media: DataFrame) -> DataFrame:
    m = media.filter(F.col("full_download_link").isNotNull())
    name = F.coalesce(F.col("file_name"), F.concat(F.lit("media_"), F.col("media_id")))
    bad = (name.contains("/") | name.contains("\\") | name.contains("..") | name.rlike(r"^[A-Za-z]:"))
    return m.select("media_id", "project_id", F.col("full_download_link").alias("download_url"),
                    F.concat(F.col("project_id"), F.lit("/media/"), name).alias("blob_path"), "file_type",
                    (~bad).alias("valid"), F.lit(0).cast("int").alias("retry_count"))


VIDEO_EVENTS = ("VIDEO_COLLABORATION_INVITE_SENT", "VIDEO_COLLABORATION_COMPLETED")
VIDEO_COLUMNS = ("video_collaboration_id", "claim_number", "session_count", "number_of_videos", "number_of_photos", "total_time_seconds")


def enrich_video(events: DataFrame, videos: DataFrame) -> DataFrame:
    """Each video event with its project's session (``matched``), or without one (``no_data``), which succeeds too."""
    sessions = videos.filter("video_collaboration_id is not null").select("project_id", *VIDEO_COLUMNS, F.lit("matched").alias("outcome"))
    rows = events.filter(F.col("event_type").isin(*VIDEO_EVENTS)).select("partition", "offset", "event_type", "project_id")
    return rows.join(sessions, "project_id", "left").select(
        "partition", "offset", "event_type", "project_id", F.coalesce("outcome", F.lit("no_data")).alias("outcome"), *VIDEO_COLUMNS)

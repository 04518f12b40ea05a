"""Named jobs that turn lookup snapshots into project entity tables."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich
from ..operators import entities as ent
from ..operators import snapshots as S
from ..operators import tables
from ..session import checkpoint_dir
from ..sources import entity_tables
from ..sources.tables import read_table
from .common import utc
from .project import project_kept


def _api(spark, folder):
    return read_table(spark, folder, "api_responses")


def project_docs(spark, folder) -> DataFrame:
    return ent.project_docs(S.current_ok(_api(spark, folder), "project"))


def task_docs(spark, folder) -> DataFrame:
    return ent.task_docs(S.current_ok(_api(spark, folder), "custom_task"))


def media_table(spark, folder) -> DataFrame:
    """Media rows with their list position (``_pos``) for first-in-list choices."""
    return ent.media_rows(S.current_ok(_api(spark, folder), "project_media"))


def project_table(spark, folder) -> DataFrame:
    return ent.project_rows(project_docs(spark, folder))


def task_table(spark, folder) -> DataFrame:
    return ent.task_rows(task_docs(spark, folder))


def normalize_api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One current document per endpoint and key with list shapes unwrapped."""
    return S.normalized(S.current(_api(spark, folder)))


def project_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed project rows with primary email and phone."""
    return project_table(spark, folder).select(*ent.PROJECT_ROW_COLUMNS)


def contact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Policyholder, claim-rep and task-link contacts."""
    return ent.contact_rows(project_docs(spark, folder), task_docs(spark, folder)).select(*ent.CONTACT_COLUMNS)


def task_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed task assignment rows."""
    return task_table(spark, folder).select(*ent.TASK_COLUMNS)


def link_rows(spark: SparkSession, folder: str) -> DataFrame:
    """External portal links of current task documents."""
    return ent.link_rows(task_docs(spark, folder)).select(*ent.LINK_COLUMNS)


def media_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One text-typed row per listed media item."""
    return media_table(spark, folder).select(*ent.MEDIA_COLUMNS)


def video_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The video session chosen per project."""
    rows = ent.video_rows(S.current_ok(_api(spark, folder), "video_collaboration"))
    return rows.drop("response_id", "fetched_at")


def enrich_video(spark: SparkSession, folder: str) -> DataFrame:
    """Video events matched to their project's session; events without one succeed too."""
    from ..operators import project as proj
    from .project import project_parsed

    return enrich.enrich_video(proj.ok_events(project_parsed(spark, folder)), video_rows(spark, folder))


def template_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Task templates after applying every snapshot in order with the modified-date condition."""
    docs = ent.task_docs(S.all_ok(_api(spark, folder), "custom_task"))
    rows = ent.template_rows(docs)
    final = tables.conditional_latest(rows, "task_id", "modified_date", ["fetched_at", "response_id"], "response_id")
    return final.select(*ent.TEMPLATE_COLUMNS, "first_response_id", "last_response_id")


def union_entities(spark: SparkSession, folder: str) -> DataFrame:
    """All entity row sets stacked, counted per type and key."""
    pdocs, tdocs = project_docs(spark, folder), task_docs(spark, folder)
    sets = {
        "projects": (ent.project_rows(pdocs), ["project_id"]),
        "contacts": (ent.contact_rows(pdocs, tdocs), ["project_id", "contact_email", "contact_type"]),
        "tasks": (ent.task_rows(tdocs), ["assignment_id"]),
        "task_templates": (ent.template_rows(tdocs), ["task_id"]),
        "external_links": (ent.link_rows(tdocs), ["link_id"]),
        "media": (media_table(spark, folder), ["media_id"]),
        "video_collab": (ent.video_rows(S.current_ok(_api(spark, folder), "video_collaboration")),
                         ["video_collaboration_id"]),
    }
    return ent.union_entities(sets)


def upsert_table(spark: SparkSession, folder: str) -> DataFrame:
    """Project rows merged in two batches (before / from 2025-05-16) into an empty keyed table."""
    docs = ent.project_docs(S.all_ok(_api(spark, folder), "project"))
    rows = ent.project_rows(docs).select("project_id", "status", "primary_email", "city", "loss_description",
                                         "fetched_at", "response_id")
    cut = F.lit(utc(2025, 5, 16))
    order = ["fetched_at", "response_id"]
    b1 = rows.filter(F.col("fetched_at") < cut).withColumns({"last_batch": F.lit(1), "first_batch": F.lit(1)})
    b2 = rows.filter(F.col("fetched_at") >= cut).withColumns({"last_batch": F.lit(2), "first_batch": F.lit(2)})
    t1, _ = tables.merge(None, b1, ["project_id"], order)
    t2, _ = tables.merge(t1.drop("_action"), b2, ["project_id"], order, preserve=("first_batch",))
    return t2.select("project_id", "status", "primary_email", "city", "loss_description",
                     F.col("first_batch").cast("int"), F.col("last_batch").cast("int"))


def mfn_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Current master file name per project from MFN events and documents."""
    from ..operators import project as proj
    from .project import project_parsed

    ok = proj.ok_events(project_parsed(spark, folder))
    return ent.mfn_overrides(ok, project_table(spark, folder))


def _ok_project_events(spark, folder) -> DataFrame:
    from ..operators import project as proj
    from .project import project_parsed

    return proj.ok_events(project_parsed(spark, folder))


def enrich_media(spark: SparkSession, folder: str) -> DataFrame:
    """File-added events matched to their project's media."""
    from ..operators import enrich

    return enrich.enrich_media(_ok_project_events(spark, folder), media_table(spark, folder))


def enrich_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Task events resolved to task documents."""
    from ..operators import enrich

    return enrich.enrich_tasks(_ok_project_events(spark, folder), task_table(spark, folder))


def handler_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment outcomes per handler."""
    from ..operators import enrich

    ev = _ok_project_events(spark, folder)
    media = media_table(spark, folder)
    tasks = task_table(spark, folder)
    return enrich.handler_stats(ev, enrich.enrich_media(ev, media), enrich.enrich_tasks(ev, tasks),
                                project_table(spark, folder))


def media_urls_table(spark, folder) -> DataFrame:
    from ..operators import enrich

    redirects = enrich.redirect_targets(S.current(_api(spark, folder).filter(F.col("endpoint") == "media_redirect")))
    return enrich.media_urls(media_table(spark, folder), redirects)


def media_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Downloadable link per project media id."""
    return media_urls_table(spark, folder)


def media_download_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """One download plan per media item with a link."""
    from ..operators import enrich

    return enrich.media_download_tasks(media_table(spark, folder))


def custom_handlers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of handlers registered per project event type (the last registration of a type wins)."""
    from ..operators import handlers as H

    registry = H.HandlerRegistry()
    registry.register("project_refs", ["PROJECT_CREATED", "PROJECT_MFN_ADDED"], H.id_rows("project", "project_id"))
    registry.register("file_links", ["PROJECT_FILE_ADDED"], H.id_rows("media", "media_id"))
    registry.register("task_refs", ["CUSTOM_TASK_ASSIGNED", "CUSTOM_TASK_COMPLETED"],
                      H.id_rows("task", "task_assignment_id", "project_id"))
    registry.register("video_refs", ["VIDEO_COLLABORATION_INVITE_SENT", "VIDEO_COLLABORATION_COMPLETED"],
                      H.id_rows("video", "video_collaboration_id", "project_id"))
    # A later registration replaces the earlier handler of this type.
    registry.register("mfn_refs", ["PROJECT_MFN_ADDED"], H.id_rows("master_file", "master_file_name"))
    checkpoint_dir(spark)
    # Parsed once and checkpointed: every handler branch reads the same materialised events.
    events = _ok_project_events(spark, folder).drop("_r", "_p", "value", "key", "headers").checkpoint(eager=True)
    return registry.run(events)


def project_entity_load(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the entity rows of all kept project events to the seven entity tables, and counts each table.

    The tables go to a new folder under the checkpoint folder.
    """
    events = project_kept(spark, folder).select("event_type", "project_id", "media_id", "task_assignment_id", "timestamp")
    tables_folder = os.path.join(checkpoint_dir(spark), f"entity-tables-{uuid.uuid4().hex}")
    newest = events.agg(F.max("timestamp")).first()[0] or datetime.fromtimestamp(0)
    entity_tables.write(ent.rows_of_events(events, _api(spark, folder)), tables_folder, 0, newest, buckets=8)
    return entity_tables.counts(spark, tables_folder)

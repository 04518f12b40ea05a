"""Named jobs of the project feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feed
from ..operators import project as proj
from ..operators import tables
from ..sources.tables import distinct_envelopes, read_envelopes


def project_parsed(spark: SparkSession, folder: str) -> DataFrame:
    parsed = proj.with_trace(proj.parse_project_events(read_envelopes(spark, folder, "project_messages")))
    return distinct_envelopes(parsed)  # after parsing, so that only the columns in use move


def parse_project_events(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised project events with a verdict."""
    return proj.verdict_rows(project_parsed(spark, folder))


def clean_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean integer, id and flag columns of raw project events."""
    return proj.clean_ids(project_parsed(spark, folder))


def route_project_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event counts per handler and type."""
    return proj.route_counts(proj.ok_events(project_parsed(spark, folder)))


def project_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Valid project events that survive the 24-hour dedup per trace."""
    ok = proj.ok_events(project_parsed(spark, folder))
    labels = tables.ttl_labels(ok, "trace_id", "timestamp", ["partition", "offset"], feed.DEDUP_TTL_SECONDS)
    return ok.join(labels.filter("kept").select("partition", "offset").hint("merge"), ["partition", "offset"], "left_semi")


def project_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-column project event table of kept events."""
    return proj.project_event_rows(project_kept(spark, folder))


def project_enrichment_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """One lookup task per kept project event."""
    return feed.project_enrichment_tasks(project_kept(spark, folder))


def collapse_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Last non-null value per column and project in arrival order."""
    parsed = project_parsed(spark, folder)
    cols = ["event_type", "master_file_name", "media_id", "task_assignment_id", "video_collaboration_id", "ingested_at"]
    return tables.collapse_by_key(parsed, ["project_id"], cols, ["timestamp", "partition", "offset"])


def missing_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Referenced project ids without a usable project snapshot."""
    from ..operators import entities
    from ..sources.tables import read_table

    ok = proj.ok_events(project_parsed(spark, folder))
    return entities.missing_projects(ok, read_table(spark, folder, "api_responses"))


def project_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse project updates from policyholder and link-failure events."""
    from ..operators import entities

    return entities.project_patches(proj.ok_events(project_parsed(spark, folder)))

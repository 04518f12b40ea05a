"""Claims across both feeds: which project a claim number belongs to, and what follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import blank_null, strip

ID = r"^[0-9]*[1-9][0-9]*$"  # zero stands for no project


def resolved_projects(lookups: DataFrame) -> DataFrame:
    """``claim_number`` and ``project_id``: the project that the latest answered lookup of a claim names.

    An answer is a JSON number, or an object with ``projectId`` or else ``id``.  Failed lookups and
    answers without a project (null, 0, other JSON) are passed over, so an outage unlinks no claim.
    """
    answer = F.when(F.col("status_code").between(200, 299), J.parse(F.col("body")))
    rows = lookups.select("claim_number", "fetched_at", "lookup_id", answer.alias("_a"))
    number = lambda v: F.when(J.is_number(v), F.try_variant_get(v, "$", "bigint").cast("string"))
    ids = [number(F.col("_a")), number(J.get(F.col("_a"), "$.projectId")), number(J.get(F.col("_a"), "$.id"))]
    found = F.coalesce(*[F.when(i.rlike(ID), i) for i in ids])
    return (rows.withColumn("_id", found).filter(F.col("_id").isNotNull()).groupBy("claim_number")
            .agg(F.max_by("_id", F.struct("fetched_at", "lookup_id")).alias("project_id")))


def task_requests(actions: DataFrame, lookups: DataFrame) -> DataFrame:
    """The request that each create-task action sends, or why it sends none.

    An action without a project id (blank and 0 count as none) takes the project of its claim number,
    in any case and padding.  ``status`` is ``ready``, ``no_project``, ``no_type`` or ``no_data``;
    only ready actions have a ``request`` (JSON).  The primary contact sends it unless stated otherwise.
    """
    tidy = lambda c: F.upper(strip(F.col(c)))
    known = resolved_projects(lookups.withColumn("claim_number", tidy("claim_number"))).select(
        F.col("claim_number").alias("_claim"), F.col("project_id").alias("_resolved"))
    own = strip(F.col("project_id"))
    data = J.parse_object(F.col("task_data"))
    rows = actions.withColumn("_own", F.when(own.rlike(ID), own)).withColumn("_number", F.when(F.col("_own").isNull(), tidy("claim_number")))
    rows = rows.join(known, F.col("_number") == F.col("_claim"), "left")
    project, kind = F.coalesce("_own", "_resolved"), blank_null(F.col("task_type"))
    rows = rows.select("action_id", "trace_id", "requested_at", project.alias("project_id"), kind.alias("task_type"), data.alias("_data"),
                       F.coalesce("use_primary_contact", F.lit(True)).alias("_primary"), blank_null(F.col("sender_username")).alias("_sender"))
    status = (F.when(F.col("project_id").isNull(), "no_project").when(F.col("task_type").isNull(), "no_type")
              .when(F.col("_data").isNull() | (F.to_json("_data") == "{}"), "no_data").otherwise("ready"))
    request = F.to_json(F.struct(
        F.col("project_id").cast("bigint").alias("projectId"), F.col("_primary").alias("usePrimaryContactAsSender"),
        F.col("task_type").alias("type"), F.col("_data").alias("data"), F.col("_sender").alias("senderUserName")))
    return rows.withColumn("status", status).select(
        "action_id", "trace_id", "requested_at", "project_id", "task_type", "status",
        F.when(F.col("status") == "ready", request).alias("request"))


def overview(events: DataFrame, resolved: DataFrame, projects: DataFrame, tasks: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per claim number: its events, its project, that project's tasks, and its stored attachments.

    ``stored`` holds the (``trace_id``, ``media_id``) of stored attachments.  Each side is reduced to
    one row per key before it is joined, so neither a busy claim nor a repeated row multiplies counts.
    All sides grow with the input, so their joins ask for a sorted merge: none is sent to every task.
    """
    ev = events.filter(F.col("claim_number") != "").select("claim_number", "trace_id", "ingested_at", "status_subtype")
    latest = F.struct("ingested_at", "trace_id", "status_subtype")
    traces = ev.groupBy("claim_number", "trace_id").agg(
        F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last"), F.max(latest).alias("_latest"))
    claims = traces.groupBy("claim_number").agg(
        F.count("trace_id").alias("events"), F.min("_first").alias("first_event_at"), F.max("_last").alias("last_event_at"),
        F.max("_latest")["status_subtype"].alias("last_subtype"))
    files = (traces.select("claim_number", "trace_id").join(stored.select("trace_id", "media_id").distinct().hint("merge"), "trace_id")
             .groupBy("claim_number").agg(F.count_distinct("media_id").alias("_stored")))
    work = tasks.groupBy("project_id").agg(F.count("*").alias("_tasks"), F.count_if(F.col("status") == "COMPLETED").alias("_completed"))
    about = projects.select("project_id", F.col("status").alias("project_status"), "master_file_name")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    return (claims.join(resolved.hint("merge"), "claim_number", "left").join(about.hint("merge"), "project_id", "left")
            .join(work.hint("merge"), "project_id", "left").join(files.hint("merge"), "claim_number", "left")
            .select("claim_number", "events", "first_event_at", "last_event_at", "last_subtype", "project_id", "project_status",
                    "master_file_name", zero("_tasks").alias("tasks"), zero("_completed").alias("tasks_completed"),
                    zero("_stored").alias("attachments_stored")))

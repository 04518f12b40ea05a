"""Project entity rows from lookup documents: projects, contacts, tasks, templates,
external links, media and video sessions, plus sparse project patches.

Each flattener reads its document once into a struct of VARIANT fields and coerces
the fields with ``functions.clean``; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.clean import v_bool, v_date_text, v_id, v_int, v_str
from ..functions.text import blank_null
from ..session import checkpoint_dir
from . import snapshots as S
from .project import handler


def _vstruct(*names: str) -> str:
    return "struct<" + ",".join(f"`{n}`:variant" for n in names) + ">"


PROJECT_DOC = _vstruct("companyName", "project", "teamMembers")
PROJECT = _vstruct("projectId", "projectNumber", "mfn", "secondaryNumber", "status", "createdDate", "dateOfLoss",
                   "typeOfLoss", "causeOfLoss", "lossDescription", "yearBuilt", "squareFootage",
                   "customerInformation", "address")
CUSTOMER = _vstruct("firstName", "lastName", "emails", "phones")
ADDRESS = _vstruct("street1", "city", "stateProvince", "zipPostcode", "country")
TASK_DOC = _vstruct("assignmentId", "taskId", "taskName", "projectId", "assigneeId", "assignorId", "status", "formId",
                    "formResponseId", "assignorEmail", "dateAssigned", "dateCompleted", "stpEnabled", "mfn",
                    "customTask", "externalLinkData", "response")
TEMPLATE = _vstruct("taskId", "compId", "name", "description", "formId", "formName", "enabled", "default",
                    "isManualDelivery", "modifiedBy", "modifiedById", "modifiedDate")
LINK = _vstruct("linkId", "linkCode", "url", "firstName", "lastName", "email", "phone", "notificationAccessMethod",
                "countryId", "stateId", "createdDate")
MEDIA = _vstruct("mediaID", "mediaType", "mediaName", "fullDownloadLink", "taskAssignmentId", "mediaDescription",
                 "mediaComment", "latitude", "longitude", "gpsSource", "takenDate", "expiresAt")
VIDEO = _vstruct("videoCollaborationId", "id", "claimId", "mfn", "claimNumber", "policyNumber", "emailUserName",
                 "claimRepFirstName", "claimRepLastName", "claimRepFullName", "numberOfVideos", "numberOfPhotos",
                 "numberOfViewers", "sessionCount", "totalTimeSeconds", "totalTime", "createdDate",
                 "liveCallFirstSession", "liveCallLastSession", "companyId", "companyName", "guid")


def _as(v: Column, schema: str) -> Column:
    return F.try_variant_get(v, "$", schema)


def _list(v: Column) -> Column:
    return F.coalesce(J.get(v, "$", "array<variant>"), F.array().cast("array<variant>"))


# ---------------------------------------------------------------- projects

def project_docs(snaps: DataFrame) -> DataFrame:
    """Usable project snapshots with ``_pd`` (document struct), ``_p`` (project), ``_c`` and ``_a``."""
    doc = S.unwrap_data(F.col("_doc"))
    df = snaps.withColumn("_pd", _as(doc, PROJECT_DOC))
    df = df.withColumn("_p", _as(F.col("_pd")["project"], PROJECT))
    return df.withColumns({"_c": _as(F.col("_p")["customerInformation"], CUSTOMER),
                           "_a": _as(F.col("_p")["address"], ADDRESS)})


def _primary_email(c: Column) -> Column:
    emails = F.transform(_list(c["emails"]), lambda e: _as(e, _vstruct("emailAddress", "primary")))
    flagged = F.filter(emails, lambda e: F.coalesce(v_bool(e["primary"]), F.lit(False)))
    chosen = F.coalesce(F.get(flagged, 0), F.get(emails, 0))
    return v_str(chosen["emailAddress"])


def _first_phone(c: Column) -> Column:
    return _as(F.get(_list(c["phones"]), 0), _vstruct("phoneNumber", "phoneCountryCode"))


def project_rows(docs: DataFrame) -> DataFrame:
    p, c, a = F.col("_p"), F.col("_c"), F.col("_a")
    out = docs.select(
        v_id(p["projectId"]).alias("project_id"),
        v_str(p["projectNumber"]).alias("project_number"),
        v_str(p["mfn"]).alias("master_file_name"),
        v_str(p["secondaryNumber"]).alias("secondary_number"),
        v_str(p["status"]).alias("status"),
        v_date_text(p["createdDate"]).alias("created_date"),
        v_date_text(p["dateOfLoss"]).alias("date_of_loss"),
        v_str(p["typeOfLoss"]).alias("type_of_loss"),
        v_str(p["causeOfLoss"]).alias("cause_of_loss"),
        v_str(p["lossDescription"]).alias("loss_description"),
        v_str(c["firstName"]).alias("customer_first_name"),
        v_str(c["lastName"]).alias("customer_last_name"),
        v_int(p["yearBuilt"]).try_cast("int").alias("year_built"),
        v_int(p["squareFootage"]).try_cast("int").alias("square_footage"),
        v_str(a["street1"]).alias("street1"),
        v_str(a["city"]).alias("city"),
        v_str(a["stateProvince"]).alias("state_province"),
        v_str(a["zipPostcode"]).alias("zip_postcode"),
        v_str(a["country"]).alias("country"),
        _primary_email(c).alias("primary_email"),
        v_str(_first_phone(c)["phoneNumber"]).alias("primary_phone"),
        v_str(F.col("_pd")["companyName"]).alias("company_name"),
        *[F.col(x) for x in ("request_key", "response_id", "fetched_at") if x in docs.columns],
    )
    return out.filter(F.col("project_id").isNotNull())


PROJECT_ROW_COLUMNS = ["project_id", "project_number", "master_file_name", "secondary_number", "status",
                       "created_date", "date_of_loss", "type_of_loss", "cause_of_loss", "loss_description",
                       "customer_first_name", "customer_last_name", "year_built", "square_footage", "street1",
                       "city", "state_province", "zip_postcode", "country", "primary_email", "primary_phone",
                       "company_name"]


CONTACT_COLUMNS = ["project_id", "contact_email", "contact_type", "first_name", "last_name", "phone_number",
                   "phone_country_code", "is_primary_contact", "master_file_name", "task_assignment_id"]


def contact_rows(project_docs_df: DataFrame, task_docs_df: DataFrame) -> DataFrame:
    """Policyholder, claim-rep and task-link contacts."""
    p, c = F.col("_p"), F.col("_c")
    phone = _first_phone(c)
    holders = project_docs_df.select(
        v_id(p["projectId"]).alias("project_id"),
        _primary_email(c).alias("contact_email"),
        F.lit("POLICYHOLDER").alias("contact_type"),
        v_str(c["firstName"]).alias("first_name"),
        v_str(c["lastName"]).alias("last_name"),
        v_str(phone["phoneNumber"]).alias("phone_number"),
        v_int(phone["phoneCountryCode"]).alias("phone_country_code"),
        F.lit(True).alias("is_primary_contact"),
        F.lit(None).cast("string").alias("master_file_name"),
        F.lit(None).cast("bigint").alias("task_assignment_id"),
    ).filter(F.col("contact_email").isNotNull())
    members = project_docs_df.select(
        v_id(p["projectId"]).alias("project_id"),
        F.explode(_list(F.col("_pd")["teamMembers"])).alias("_m"))
    m = _as(F.col("_m"), _vstruct("userName", "primaryContact", "mfn"))
    reps = members.select(
        "project_id",
        v_str(m["userName"]).alias("contact_email"),
        F.lit("CLAIM_REP").alias("contact_type"),
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"),
        F.lit(None).cast("string").alias("phone_number"),
        F.lit(None).cast("bigint").alias("phone_country_code"),
        F.coalesce(v_bool(m["primaryContact"]), F.lit(False)).alias("is_primary_contact"),
        v_str(m["mfn"]).alias("master_file_name"),
        F.lit(None).cast("bigint").alias("task_assignment_id"),
    ).filter(F.col("contact_email").isNotNull())
    t = F.col("_t")
    link = _as(t["externalLinkData"], LINK)
    links = task_docs_df.select(
        v_id(t["projectId"]).alias("project_id"),
        v_str(link["email"]).alias("contact_email"),
        F.lit("POLICYHOLDER").alias("contact_type"),
        v_str(link["firstName"]).alias("first_name"),
        v_str(link["lastName"]).alias("last_name"),
        v_str(link["phone"]).alias("phone_number"),
        F.lit(None).cast("bigint").alias("phone_country_code"),
        F.lit(False).alias("is_primary_contact"),
        F.lit(None).cast("string").alias("master_file_name"),
        v_int(t["assignmentId"]).alias("task_assignment_id"),
    ).filter(F.col("contact_email").isNotNull())
    return holders.unionByName(reps).unionByName(links)


# ---------------------------------------------------------------- tasks

def task_docs(snaps: DataFrame) -> DataFrame:
    """Usable custom-task snapshots with ``_t`` (task document struct)."""
    return snaps.withColumn("_t", _as(F.col("_doc"), TASK_DOC))


def task_rows(docs: DataFrame) -> DataFrame:
    t = F.col("_t")
    out = docs.select(
        v_int(t["assignmentId"]).alias("assignment_id"),
        v_int(t["taskId"]).alias("task_id"),
        v_str(t["taskName"]).alias("task_name"),
        v_str(t["formId"]).alias("form_id"),
        v_id(t["projectId"]).alias("project_id"),
        v_int(t["assigneeId"]).alias("assignee_id"),
        v_int(t["assignorId"]).alias("assignor_id"),
        v_date_text(t["dateAssigned"]).alias("date_assigned"),
        v_date_text(t["dateCompleted"]).alias("date_completed"),
        v_str(t["status"]).alias("status"),
        v_str(t["formResponseId"]).alias("form_response_id"),
        v_bool(t["stpEnabled"]).alias("stp_enabled"),
        v_str(t["mfn"]).alias("mfn"),
        *[F.col(x) for x in ("request_key", "response_id", "fetched_at", "_t") if x in docs.columns],
    )
    return out.filter(F.col("assignment_id").isNotNull())


TASK_COLUMNS = ["assignment_id", "task_id", "task_name", "form_id", "project_id", "assignee_id", "assignor_id",
                "date_assigned", "date_completed", "status", "form_response_id", "stp_enabled", "mfn"]


def template_rows(docs: DataFrame) -> DataFrame:
    ct = _as(F.col("_t")["customTask"], TEMPLATE)
    out = docs.select(
        v_int(ct["taskId"]).alias("task_id"),
        v_int(ct["compId"]).alias("comp_id"),
        v_str(ct["name"]).alias("name"),
        v_str(ct["description"]).alias("description"),
        v_str(ct["formId"]).alias("form_id"),
        v_str(ct["formName"]).alias("form_name"),
        v_bool(ct["enabled"]).alias("enabled"),
        v_bool(ct["default"]).alias("is_default"),
        v_bool(ct["isManualDelivery"]).alias("is_manual_delivery"),
        v_str(ct["modifiedBy"]).alias("modified_by"),
        v_int(ct["modifiedById"]).alias("modified_by_id"),
        v_date_text(ct["modifiedDate"]).alias("modified_date"),
        *[F.col(x) for x in ("response_id", "fetched_at") if x in docs.columns],
    )
    return out.filter(F.col("task_id").isNotNull())


TEMPLATE_COLUMNS = ["task_id", "comp_id", "name", "description", "form_id", "form_name", "enabled", "is_default",
                    "is_manual_delivery", "modified_by", "modified_by_id", "modified_date"]


def link_rows(docs: DataFrame) -> DataFrame:
    t = F.col("_t")
    link = _as(t["externalLinkData"], LINK)
    out = docs.select(
        v_int(link["linkId"]).alias("link_id"),
        v_int(t["assignmentId"]).alias("assignment_id"),
        v_id(t["projectId"]).alias("project_id"),
        v_str(link["linkCode"]).alias("link_code"),
        v_str(link["url"]).alias("url"),
        v_str(link["notificationAccessMethod"]).alias("notification_access_method"),
        v_int(link["countryId"]).alias("country_id"),
        v_int(link["stateId"]).alias("state_id"),
        F.lit(0).cast("bigint").alias("accessed_count"),
        F.lit(None).cast("string").alias("last_accessed"),
        *[F.col(x) for x in ("response_id", "fetched_at") if x in docs.columns],
    )
    return out.filter(F.col("link_id").isNotNull())


LINK_COLUMNS = ["link_id", "assignment_id", "project_id", "link_code", "url", "notification_access_method", "country_id",
                "state_id", "accessed_count", "last_accessed"]


# ---------------------------------------------------------------- media and video

def media_rows(snaps: DataFrame) -> DataFrame:
    """One text-typed row per listed media item with a media id; ``_pos`` keeps list order."""
    items = snaps.select("request_key", F.posexplode("_items").alias("_pos", "_it"))
    m = _as(F.col("_it"), MEDIA)
    out = items.select(
        v_id(m["mediaID"]).alias("media_id"),
        F.col("request_key").alias("project_id"),
        v_id(m["taskAssignmentId"]).alias("task_assignment_id"),
        v_str(m["mediaType"]).alias("file_type"),
        v_str(m["mediaName"]).alias("file_name"),
        v_str(m["mediaDescription"]).alias("media_description"),
        v_str(m["mediaComment"]).alias("media_comment"),
        v_str(m["latitude"]).alias("latitude"),
        v_str(m["longitude"]).alias("longitude"),
        v_str(m["gpsSource"]).alias("gps_source"),
        v_str(m["takenDate"]).alias("taken_date"),
        v_str(m["fullDownloadLink"]).alias("full_download_link"),
        v_str(m["expiresAt"]).alias("expires_at"),
        "_pos",
    )
    return out.filter(F.col("media_id").isNotNull())


MEDIA_COLUMNS = ["media_id", "project_id", "task_assignment_id", "file_type", "file_name", "media_description",
                 "media_comment", "latitude", "longitude", "gps_source", "taken_date", "full_download_link",
                 "expires_at"]


def video_rows(snaps: DataFrame) -> DataFrame:
    """The project's video session: the first item whose claimId is the project, else the first item."""
    items = F.transform("_items", lambda x: _as(x, VIDEO))
    match = F.filter(items, lambda x: v_id(x["claimId"]) == F.col("request_key"))
    chosen = F.coalesce(F.get(match, 0), F.get(items, 0))
    times = [x for x in ("response_id", "fetched_at") if x in snaps.columns]
    df = snaps.select("request_key", *times, chosen.alias("_v")).filter(F.col("_v").isNotNull())
    v = F.col("_v")
    first, last = v_str(v["claimRepFirstName"]), v_str(v["claimRepLastName"])
    joined = blank_null(F.concat_ws(" ", first, last))
    return df.select(
        F.col("request_key").alias("project_id"),
        F.coalesce(v_int(v["videoCollaborationId"]), v_int(v["id"])).alias("video_collaboration_id"),
        v_int(v["claimId"]).alias("claim_id"),
        v_str(v["mfn"]).alias("mfn"),
        v_str(v["claimNumber"]).alias("claim_number"),
        v_str(v["policyNumber"]).alias("policy_number"),
        v_str(v["emailUserName"]).alias("email_user_name"),
        first.alias("claim_rep_first_name"),
        last.alias("claim_rep_last_name"),
        F.coalesce(v_str(v["claimRepFullName"]), joined).alias("claim_rep_full_name"),
        v_int(v["numberOfVideos"]).alias("number_of_videos"),
        v_int(v["numberOfPhotos"]).alias("number_of_photos"),
        v_int(v["numberOfViewers"]).alias("number_of_viewers"),
        v_int(v["sessionCount"]).alias("session_count"),
        v_str(v["totalTimeSeconds"]).alias("total_time_seconds"),
        v_str(v["totalTime"]).alias("total_time"),
        v_str(v["createdDate"]).alias("created_date"),
        v_str(v["liveCallFirstSession"]).alias("live_call_first_session"),
        v_str(v["liveCallLastSession"]).alias("live_call_last_session"),
        v_int(v["companyId"]).alias("company_id"),
        v_str(v["companyName"]).alias("company_name"),
        v_str(v["guid"]).alias("guid"),
        *times,
    )


# ---------------------------------------------------------------- bundles and patches

def union_entities(sets: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Bag union of entity row sets as (entity_type, entity_key) with row counts."""
    long = None
    for entity_type, (rows, key_cols) in sets.items():
        key = F.concat_ws("|", *[F.col(k).cast("string") for k in key_cols]) if len(key_cols) > 1 \
            else F.col(key_cols[0]).cast("string")
        part = rows.select(F.lit(entity_type).alias("entity_type"), key.alias("entity_key"))
        long = part if long is None else long.unionByName(part)
    return long.groupBy("entity_type", "entity_key").agg(F.count("*").cast("bigint").alias("rows"))


def missing_projects(ok_events: DataFrame, api: DataFrame) -> DataFrame:
    """Referenced project ids with no 200 project snapshot whose body is JSON."""
    known = (api.filter((F.col("endpoint") == "project") & (F.col("status_code") == 200))
             .filter(J.parse(F.col("body")).isNotNull())
             .select(F.col("request_key").alias("project_id")).distinct())
    refs = ok_events.groupBy("project_id").agg(F.count("*").cast("bigint").alias("events"),
                                               F.min("timestamp").alias("first_seen"))
    return refs.join(known, "project_id", "left_anti")


PATCH_TYPES = {
    "POLICYHOLDER_INVITED": "policyholder_invited_at",
    "POLICYHOLDER_JOINED": "policyholder_joined_at",
    "PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL": "xa_autolink_fail_at",
}


def project_patches(ok_events: DataFrame) -> DataFrame:
    """Sparse project columns, each from the latest event that sets it."""
    at = F.coalesce(F.col("ingested_at"), F.col("timestamp"))
    ev = ok_events.filter(F.col("event_type").isin(list(PATCH_TYPES))).withColumn("_at", at)
    order = F.struct("_at", "partition", "offset")
    cols = {
        "policyholder_invited_at": F.when(F.col("event_type") == "POLICYHOLDER_INVITED", F.col("_at")),
        "policyholder_joined_at": F.when(F.col("event_type") == "POLICYHOLDER_JOINED", F.col("_at")),
        "xa_autolink_fail": F.when(F.col("event_type") == "PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL", F.lit(True)),
        "xa_autolink_fail_at": F.when(F.col("event_type") == "PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL", F.col("_at")),
    }
    ev = ev.withColumns(cols)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in cols]
    return ev.groupBy("project_id").agg(*aggs)


def mfn_overrides(ok_events: DataFrame, projects: DataFrame) -> DataFrame:
    """Current master file name per project: the latest MFN event's name, else the document's."""
    mfn = blank_null(F.col("master_file_name"))
    ev = (ok_events.filter(F.col("event_type").isin("PROJECT_MFN_ADDED", "PROJECT_CREATED"))
          .withColumn("_mfn", mfn).filter(F.col("_mfn").isNotNull()))
    order = F.struct(F.coalesce(F.col("ingested_at"), F.col("timestamp")), F.col("partition"), F.col("offset"))
    events = ev.groupBy("project_id").agg(F.max_by("_mfn", order).alias("event_mfn"))
    docs = projects.groupBy("project_id").agg(F.min_by("master_file_name", F.col("request_key")).alias("doc_mfn"))
    docs = docs.withColumn("known", F.lit(True))
    both = docs.join(events, "project_id", "full_outer")
    return both.select("project_id", "doc_mfn", "event_mfn",
                       F.coalesce("event_mfn", "doc_mfn").alias("master_file_name"),
                       F.coalesce("known", F.lit(False)).alias("known"))


def rows_of_events(events: DataFrame, api: DataFrame) -> dict[str, DataFrame]:
    """The rows of each entity table that kept project events yield, looked up in the current snapshots.

    ``events`` needs event_type, project_id, media_id and task_assignment_id.  Merged tables carry
    fetched_at and response_id, the order of their changes.  Ids grow with the events, so their joins ask
    for a sorted merge: no list of ids is sent to every task.
    """
    checkpoint_dir(events.sparkSession)
    ids = events.select(handler("event_type").alias("handler"), "project_id", "media_id",
                        F.col("task_assignment_id").try_cast("bigint").alias("assignment_id")).distinct().checkpoint()
    projects = ids.filter(F.col("handler").isin("project", "project_update")).select("project_id").distinct().hint("merge")
    docs = task_docs(S.current_ok(api, "custom_task"))
    tasks = task_rows(docs).join(ids.filter(F.col("handler") == "task").hint("merge"), "assignment_id", "left_semi")
    used_docs = docs.join(tasks.select("request_key").hint("merge"), "request_key", "left_semi")
    pdocs = project_docs(S.current_ok(api, "project"))
    contacts = contact_rows(pdocs.join(projects, pdocs["request_key"] == projects["project_id"], "left_semi"), used_docs)
    media = media_rows(S.current_ok(api, "project_media"))
    videos = video_rows(S.current_ok(api, "video_collaboration"))
    order = ["fetched_at", "response_id"]
    return {
        "projects": project_rows(pdocs).join(projects, "project_id", "left_semi").select(*PROJECT_ROW_COLUMNS, *order),
        "contacts": contacts.select(*CONTACT_COLUMNS),
        "media": media.join(ids.filter(F.col("handler") == "media").hint("merge"), ["project_id", "media_id"], "left_semi")
                      .select(*MEDIA_COLUMNS),
        "tasks": tasks.select(*TASK_COLUMNS, *order),
        "task_templates": template_rows(used_docs),
        "external_links": link_rows(used_docs),
        "video_collab": videos.join(ids.filter(F.col("handler") == "video").hint("merge"), "project_id", "left_semi")
                              .filter(F.col("video_collaboration_id").isNotNull()),
    }

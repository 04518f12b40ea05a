"""Project feed: normalise snake_case / camelCase events, derive trace ids, route to handlers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.ids import sha256_joined
from ..functions.text import computed_once, iso_text, parse_iso, strip, utf8

# Field name pairs of a raw project event: (output / snake_case key, camelCase key).
FIELD_KEYS = [
    ("event_type", "eventType"),
    ("project_id", "projectId"),
    ("ingested_at", "ingestedAt"),
    ("media_id", "mediaId"),
    ("task_assignment_id", "taskAssignmentId"),
    ("video_collaboration_id", "videoCollaborationId"),
    ("master_file_name", "masterFileName"),
]
RAW_STRUCT = "struct<" + ",".join(f"{a}:variant,{b}:variant" for a, b in FIELD_KEYS) + ">"

# Event type -> enriching handler.  Types not listed are counted and skipped.
HANDLER_BY_TYPE = {
    "PROJECT_CREATED": "project",
    "PROJECT_MFN_ADDED": "project",
    "PROJECT_FILE_ADDED": "media",
    "CUSTOM_TASK_ASSIGNED": "task",
    "CUSTOM_TASK_COMPLETED": "task",
    "VIDEO_COLLABORATION_INVITE_SENT": "video",
    "VIDEO_COLLABORATION_COMPLETED": "video",
    "POLICYHOLDER_INVITED": "project_update",
    "POLICYHOLDER_JOINED": "project_update",
    "PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL": "project_update",
}

OUTPUT_FIELDS = ["event_type", "project_id", "ingested_at", "media_id", "task_assignment_id",
                 "video_collaboration_id", "master_file_name"]


def _text(x: Column) -> Column:
    """A JSON value as text; integral numbers lose any fraction."""
    num = F.try_variant_get(x, "$", "decimal(38,9)")
    integral = J.is_number(x) & (num == F.floor(num))
    return F.when(integral, F.floor(num).cast("decimal(38,0)").cast("string")).otherwise(
        F.try_variant_get(x, "$", "string"))


def _pick(snake: Column, camel: Column) -> Column:
    """The snake_case value unless it is falsy (missing, null, '', 0, false), then camelCase."""
    return F.when(J.truthy(snake), snake).otherwise(camel)


def parse_project_events(envelopes: DataFrame) -> DataFrame:
    """Verdict ('bad_json', 'no_type', 'no_project', 'ok') and normalised fields per envelope.

    Internal columns: ``_raw`` (the resolved VARIANT per field), ``_camel`` (type read from
    eventType) and ``ingested_text`` (the raw time text, for trace ids).
    """
    raw = F.try_variant_get(J.parse_object(utf8("value")), "$", RAW_STRUCT)
    df = computed_once(envelopes, {"_r": raw})
    r = F.col("_r")
    picked = {out: _pick(r[snake], r[camel]) for snake, camel in FIELD_KEYS for out in [snake]}
    df = computed_once(df, {"_p": F.struct(*[v.alias(k) for k, v in picked.items()]),
                            "_camel": ~J.truthy(r["event_type"]) & r["eventType"].isNotNull()})
    p = F.col("_p")
    verdict = (F.when(r.isNull(), "bad_json")
               .when(~J.truthy(p["event_type"]), "no_type")
               .when(~J.truthy(p["project_id"]), "no_project")
               .otherwise("ok"))
    df = df.withColumn("verdict", verdict)
    ok = F.col("verdict") == "ok"
    cols = {name: F.when(ok, _text(p[name])) for name in OUTPUT_FIELDS}
    cols["ingested_text"] = cols["ingested_at"]
    cols["ingested_at"] = F.when(ok, parse_iso(_text(p["ingested_at"])))
    return df.withColumns(cols)


def verdict_rows(parsed: DataFrame) -> DataFrame:
    return parsed.select("partition", "offset", "verdict", *OUTPUT_FIELDS)


def ok_events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("verdict") == "ok")


def trace_id(parsed_ok: DataFrame) -> Column:
    """SHA-256 trace: project | type | raw time (else broker time) | media: | task: | video: | file:."""
    def tagged(prefix: str, c: str) -> Column:
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.concat(F.lit(prefix), F.col(c)))

    time_text = F.when(F.col("ingested_text").isNotNull() & (F.col("ingested_text") != ""), F.col("ingested_text")) \
        .otherwise(iso_text(F.col("timestamp")))
    return sha256_joined(F.col("project_id"), F.col("event_type"), time_text,
                         tagged("media:", "media_id"), tagged("task:", "task_assignment_id"),
                         tagged("video:", "video_collaboration_id"), tagged("file:", "master_file_name"))


def with_trace(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("trace_id", F.when(F.col("verdict") == "ok", trace_id(parsed)))


def handler(event_type) -> Column:
    """Handler name for an event type (exact, case-sensitive); 'unrouted' otherwise."""
    mapping = F.create_map(*[F.lit(x) for kv in HANDLER_BY_TYPE.items() for x in kv])
    return F.coalesce(mapping[F.col(event_type) if isinstance(event_type, str) else event_type], F.lit("unrouted"))


def route_counts(ok: DataFrame) -> DataFrame:
    return (ok.withColumn("handler", handler("event_type"))
            .groupBy("handler", "event_type")
            .agg(F.count("*").cast("bigint").alias("events"),
                 F.count_distinct("project_id").cast("bigint").alias("projects")))


def event_time(df: DataFrame) -> Column:
    """The event's own time, else its broker time."""
    return F.coalesce(F.col("ingested_at"), F.col("timestamp"))


def project_event_rows(kept: DataFrame, load_time: Column | None = None) -> DataFrame:
    """The ten-column project event table."""
    load_time = load_time if load_time is not None else F.current_timestamp()
    at = event_time(kept)
    return kept.select("trace_id", "event_type", "project_id", "media_id", "task_assignment_id",
                       "video_collaboration_id", "master_file_name", at.alias("ingested_at"),
                       load_time.alias("created_at"), F.to_date(at).alias("event_date"))


def _int_part(x: Column) -> Column:
    """Integer part (toward zero) of a JSON number."""
    d = F.try_variant_get(x, "$", "decimal(38,9)")
    return F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))


def clean_ids(parsed: DataFrame) -> DataFrame:
    """Loosely typed ids of every JSON-object event coerced to clean integers and text."""
    p = F.col("_p")

    def to_int(x: Column) -> Column:
        k = F.schema_of_variant(x)
        s = F.try_variant_get(x, "$", "string")
        text_int = F.when(strip(s).rlike(r"^[+-]?\d+$"), strip(s).try_cast("bigint"))
        return (F.when(k == "STRING", text_int)
                .when(J.is_number(x), _int_part(x).try_cast("bigint")))

    pid = p["project_id"]
    pid_text = F.when(J.is_number(pid), _int_part(pid).cast("string")) \
        .when(F.schema_of_variant(pid) == "STRING", F.nullif(strip(F.try_variant_get(pid, "$", "string")), F.lit("")))
    return parsed.filter(F.col("_r").isNotNull()).select(
        "partition", "offset",
        pid_text.alias("project_id_text"),
        to_int(p["task_assignment_id"]).alias("task_assignment_int"),
        to_int(p["media_id"]).alias("media_id_int"),
        F.col("_camel").alias("camel_case"),
    )

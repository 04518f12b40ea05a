"""Estimate feed: parse raw envelopes, give verdicts, flatten the event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import blank_null, computed_once, parse_iso, utf8

# Payload fields of the flattened event table: output column -> JSON path inside ``data``.
DATA_FIELDS = [
    ("description", "$.description"),
    ("assignment_id", "$.assignmentId"),
    ("original_assignment_id", "$.originalAssignmentId"),
    ("xn_address", "$.xnAddress"),
    ("carrier_id", "$.carrierId"),
    ("estimate_version", "$.estimateVersion"),
    ("note", "$.note"),
    ("author", "$.author"),
    ("sender_reviewer_name", "$.senderReviewerName"),
    ("sender_reviewer_email", "$.senderReviewerEmail"),
    ("carrier_reviewer_name", "$.carrierReviewerName"),
    ("carrier_reviewer_email", "$.carrierReviewerEmail"),
    ("event_datetime_mdt", "$.dateTime"),
]
CONTACT_FIELDS = [
    ("claim_number", "$.adm.coverageLoss.claimNumber"),
    ("contact_type", "$.contact.type"),
    ("contact_name", "$.contact.name"),
    ("contact_phone_type", "$.contact.contactMethods.phone.type"),
    ("contact_phone_number", "$.contact.contactMethods.phone.number"),
    ("contact_phone_extension", "$.contact.contactMethods.phone.extension"),
    ("contact_email_address", "$.contact.contactMethods.email.address"),
]

EVENT_TABLE_COLUMNS = [
    "type", "status_subtype", "version", "ingested_at", "event_date", "trace_id", "event_id",
    *[name for name, _ in DATA_FIELDS], "attachments", *[name for name, _ in CONTACT_FIELDS],
    "raw_json", "created_at", "created_date",
]


# Top-level event fields, read in one pass; VARIANT keeps key presence and JSON type.
EVENT_STRUCT = ("struct<type:variant,version:variant,utcDateTime:string,traceId:variant,trace_id:variant,"
                "eventId:variant,event_id:variant,data:variant>")
# Payload fields, read in one pass; every leaf is text (numbers and objects as JSON text).
DATA_STRUCT = (
    "struct<description:string,assignmentId:string,originalAssignmentId:string,xnAddress:string,"
    "carrierId:string,estimateVersion:string,note:string,author:string,senderReviewerName:string,"
    "senderReviewerEmail:string,carrierReviewerName:string,carrierReviewerEmail:string,dateTime:string,"
    "attachments:array<variant>,adm:struct<coverageLoss:struct<claimNumber:string>>,"
    "contact:struct<type:string,name:string,contactMethods:struct<phone:struct<type:string,number:string,"
    "extension:string>,email:struct<address:string>>>>"
)


def _payload(data: Column) -> Column:
    """``data`` as the payload struct: an object as it is, JSON text parsed again, else null (empty)."""
    as_object = F.try_variant_get(data, "$", DATA_STRUCT)
    from_text = F.try_variant_get(J.parse_object(F.try_variant_get(data, "$", "string")), "$", DATA_STRUCT)
    return F.coalesce(as_object, from_text)


def _attachment_list(d: Column) -> Column:
    """Non-empty text entries of ``data.attachments`` in order; null when absent or not a list."""
    texts = F.filter(d["attachments"],
                     lambda x: (F.schema_of_variant(x) == "STRING") & (F.try_variant_get(x, "$", "string") != ""))
    return F.transform(texts, lambda x: F.try_variant_get(x, "$", "string"))


def subtype(event_type) -> Column:
    """Status subtype: text after the last dot (the whole text when there is none)."""
    return F.substring_index(event_type, ".", -1)


def _var_text(x: Column) -> Column:
    return F.try_variant_get(x, "$", "string")


def parse_estimate_events(envelopes: DataFrame) -> DataFrame:
    """Adds a parse verdict and the typed fields later stages use.

    verdict is the first of 'bad_json' (null, not UTF-8, not a JSON object),
    'blank_type', 'blank_trace', else 'ok'.  ``_d`` keeps the payload struct for
    the event-table flatten.
    """
    text = utf8("value")
    e = F.try_variant_get(J.parse_object(text), "$", EVENT_STRUCT)
    df = computed_once(envelopes, {"_e": e})
    ev = F.col("_e")
    event_type = blank_null(F.when(F.schema_of_variant(ev["type"]) == "STRING", _var_text(ev["type"])))
    trace = blank_null(_var_text(F.coalesce(ev["traceId"], ev["trace_id"])))
    df = df.withColumns({"_type": event_type, "_trace": trace})
    verdict = (F.when(F.col("_e").isNull(), "bad_json")
               .when(F.col("_type").isNull(), "blank_type")
               .when(F.col("_trace").isNull(), "blank_trace")
               .otherwise("ok"))
    df = df.withColumn("verdict", verdict)
    ok = F.col("verdict") == "ok"
    ev = F.col("_e")
    version = F.when(ev["version"].isNotNull(), _var_text(ev["version"])).otherwise(F.lit("1"))
    df = computed_once(df, {"_d": F.when(ok, _payload(ev["data"]))})
    d = F.col("_d")
    atts = _attachment_list(d)
    return df.withColumns({
        "trace_id": F.when(ok, F.col("_trace")),
        "event_type": F.when(ok, F.col("_type")),
        "status_subtype": F.when(ok, subtype(F.col("_type"))),
        "version": F.when(ok, version),
        "event_id": F.when(ok, _var_text(F.coalesce(ev["eventId"], ev["event_id"]))),
        "assignment_id": F.when(ok, d["assignmentId"]),
        "estimate_version": F.when(ok, d["estimateVersion"]),
        "attachment_list": F.when(ok, atts),
        "attachment_count": F.when(ok, F.coalesce(F.size(atts), F.lit(0))),
        "utc_text": F.when(ok, ev["utcDateTime"]),
        "trace_text": F.col("_trace"),
    }).drop("_type", "_trace", "_e")


def verdict_rows(parsed: DataFrame) -> DataFrame:
    """The public shape of a parse: one row per broker position with its verdict."""
    return parsed.select("partition", "offset", "verdict", "trace_id", "event_type", "status_subtype",
                         "version", "event_id", "assignment_id", F.col("attachment_count").cast("int"))


def valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("verdict") == "ok")


def flatten_events(parsed: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Valid events to the 29 flattened columns plus load audit columns.

    Rows whose ``utcDateTime`` is not ISO-8601 are excluded here; ``bad_time_rows``
    returns them for quarantine.
    """
    load_time = load_time if load_time is not None else F.current_timestamp()
    ok = valid_events(parsed).withColumn("ingested_at", parse_iso(F.col("utc_text")))
    ok = ok.filter(F.col("ingested_at").isNotNull())
    joined = F.array_join(F.col("attachment_list"), ",")
    cols = {
        "type": F.col("event_type"),
        "status_subtype": F.col("status_subtype"),
        "version": F.col("version"),
        "ingested_at": F.col("ingested_at"),
        "event_date": F.to_date("ingested_at"),
        "trace_id": F.col("trace_id"),
        "event_id": F.col("event_id"),
    }
    for name, path in DATA_FIELDS + CONTACT_FIELDS:
        field = F.col("_d")
        for part in path[2:].split("."):
            field = field[part]
        cols[name] = field
    cols["attachments"] = F.nullif(joined, F.lit(""))
    cols["raw_json"] = utf8("value")
    cols["created_at"] = load_time
    cols["created_date"] = F.to_date(load_time)
    extra = [c for c in ("partition", "offset", "timestamp") if c in ok.columns]
    return ok.select(*[c.alias(n) for n, c in cols.items()], *[F.col(c).alias("_" + c) for c in extra])


def bad_time_rows(parsed: DataFrame) -> DataFrame:
    """Valid events whose time does not parse, for the quarantine table."""
    return (valid_events(parsed)
            .filter(parse_iso(F.col("utc_text")).isNull())
            .select("topic", "partition", "offset", "trace_id", F.lit("bad_time").alias("reason"), "utc_text"))


def event_table(parsed: DataFrame, load_time: Column | None = None) -> DataFrame:
    """The stored event table E without the internal position columns."""
    return flatten_events(parsed, load_time).select(*EVENT_TABLE_COLUMNS)

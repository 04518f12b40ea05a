"""Lookup snapshots: the current document per endpoint and key, with list shapes unwrapped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import computed_once

# Endpoints whose documents are lists of items.
LIST_ENDPOINTS = ["project_media", "video_collaboration"]
# Keys a list may be wrapped under, in the order they are tried.
LIST_WRAPPERS = ["data", "media", "collaborations", "videoCollaboration"]


def current(api: DataFrame) -> DataFrame:
    """Per (endpoint, request_key) the snapshot with the latest (fetched_at, response_id).

    Only ids and times are shuffled to find it; the documents are read once it is known.
    ``response_id`` must be unique.
    """
    latest = api.groupBy("endpoint", "request_key").agg(F.max(F.struct("fetched_at", "response_id")).alias("_s"))
    return api.join(latest.select("_s.response_id"), "response_id", "left_semi").select(api.columns)


def with_document(snaps: DataFrame) -> DataFrame:
    """Adds ``ok`` (2xx/3xx with a JSON body), ``_doc`` (VARIANT) and ``_items`` (array<variant>)."""
    out = computed_once(snaps, {"_doc": J.parse(F.col("body"))})
    ok = F.col("status_code").between(200, 399) & F.col("_doc").isNotNull()
    out = out.withColumn("ok", ok)
    d = F.col("_doc")
    as_list = J.get(d, "$", "array<variant>")
    wrapper = F.coalesce(*[J.get(d, "$." + k) for k in LIST_WRAPPERS])
    from_wrapper = F.coalesce(J.get(wrapper, "$", "array<variant>"),
                              F.when(J.is_object(wrapper), F.array(wrapper)),
                              F.array().cast("array<variant>"))
    listed = (F.when(as_list.isNotNull(), as_list)
              .when(wrapper.isNotNull(), from_wrapper)
              .when(J.is_object(d), F.array(d))
              .otherwise(F.array().cast("array<variant>")))
    items = F.when(F.col("endpoint").isin(LIST_ENDPOINTS), listed).otherwise(F.array(d))
    return out.withColumn("_items", F.when(F.col("ok"), items))


def normalized(snaps: DataFrame) -> DataFrame:
    """Public shape: endpoint, request_key, status_code, ok, item_count, items (JSON text)."""
    d = with_document(snaps)
    text = F.concat(F.lit("["), F.array_join(F.transform("_items", lambda x: F.to_json(x)), ","), F.lit("]"))
    return d.select("endpoint", "request_key", "status_code", "ok",
                    F.when(F.col("ok"), F.size("_items")).otherwise(F.lit(0)).cast("int").alias("item_count"),
                    F.when(F.col("ok"), text).alias("items"))


def current_ok(api: DataFrame, endpoint: str) -> DataFrame:
    """Current snapshots of one endpoint with a usable document."""
    return with_document(current(api.filter(F.col("endpoint") == endpoint))).filter("ok")


def all_ok(api: DataFrame, endpoint: str) -> DataFrame:
    """Every usable snapshot of one endpoint (history, not only current)."""
    return with_document(api.filter(F.col("endpoint") == endpoint)).filter("ok")


def unwrap_data(doc: Column) -> Column:
    """``doc.data`` when the key is present, else the document itself."""
    return F.coalesce(J.get(doc, "$.data"), doc)

"""Delayed retries and dead letters as data: release, counts, inspection, replay, backlog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions import json as J
from ..functions.text import parse_iso, strip, utf8_replace
from .feed import header_map

# Stages a released retry may return to.
RETRY_TARGETS = ["estimate.downloads.pending", "estimate.enrichment.pending", "project.enrichment.pending",
                 "project.downloads.pending", "estimate.downloads.results"]
MAX_RETRY_COUNT = 4

DLQ_STRUCT = ("struct<trace_id:string,original_topic:string,original_partition:string,original_offset:string,"
              "original_key:string,original_value:variant,original_headers:variant,error_type:string,"
              "error_message:string,error_category:string>")


def retry_labels(retries: DataFrame, now: datetime) -> DataFrame:
    """Label every delayed retry: missing_header, bad_count, exhausted, bad_time, waiting,
    unknown_target, due — the first that applies."""
    h = header_map(F.col("headers"))
    df = retries.withColumn("_h", h)
    count_text = F.col("_h")["retry_count"]
    sched_text = F.col("_h")["scheduled_retry_time"]
    target = F.col("_h")["target_topic"]
    count_ok = strip(count_text).rlike(r"^\d+$")
    count = F.when(count_ok, strip(count_text).try_cast("int"))
    huge = count_ok & (F.length(F.regexp_replace(strip(count_text), "^0+", "")) > 9)  # may not fit an int
    retry_at = parse_iso(sched_text)
    label = (F.when(sched_text.isNull() | target.isNull() | count_text.isNull(), "missing_header")
             .when(~count_ok, "bad_count")
             .when(huge | (count > MAX_RETRY_COUNT), "exhausted")
             .when(retry_at.isNull(), "bad_time")
             .when(F.lit(now) < retry_at, "waiting")
             .when(~target.isin(RETRY_TARGETS), "unknown_target")
             .otherwise("due"))
    return df.select("topic", "partition", "offset", label.alias("label"), count.alias("retry_count"),
                     retry_at.alias("retry_at"), target.alias("target_topic"),
                     F.coalesce(F.col("_h")["original_key"], utf8_replace(F.col("key"))).alias("release_key"),
                     "value")


def released(labels: DataFrame, already_released: DataFrame | None = None) -> DataFrame:
    """Due rows as messages to their target topic, minus attempts released by an earlier run."""
    due = labels.filter(F.col("label") == "due")
    if already_released is not None:
        due = due.join(already_released.select("topic", "partition", "offset"), ["topic", "partition", "offset"],
                       "left_anti")
    return due.select(F.col("target_topic").alias("topic"), F.encode("release_key", "UTF-8").alias("key"), "value",
                      F.struct("topic", "partition", "offset").alias("released_from"))


def dlq_parsed(letters: DataFrame) -> DataFrame:
    """Dead letters with their JSON value read (``_l`` null when not a JSON object)."""
    v = J.parse_object(utf8_replace(F.col("value")))
    return letters.withColumn("_l", F.try_variant_get(v, "$", DLQ_STRUCT))


def dlq_counts(letters: DataFrame) -> DataFrame:
    df = dlq_parsed(letters).withColumn("_cat", F.coalesce(F.col("_l.error_category"), F.lit("unparseable")))
    per_cat = (df.groupBy("topic", "_cat").agg(F.count("*").alias("n"))
               .groupBy("topic").agg(F.map_from_entries(F.collect_list(F.struct("_cat", "n"))).alias("by_category")))
    totals = df.groupBy("topic").agg(F.count("*").cast("bigint").alias("messages"),
                                     F.count_distinct("partition").cast("bigint").alias("partitions"),
                                     F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
    return totals.join(per_cat, "topic").select("topic", "messages", "partitions", "first_at", "last_at",
                                                F.col("by_category").cast("map<string,bigint>"))


def inspect(letters: DataFrame, topic: str, limit: int) -> DataFrame:
    df = dlq_parsed(letters.filter(F.col("topic") == topic)).filter(F.col("_l").isNotNull())
    rc = F.col("_l.original_headers")
    rc_val = J.get(rc, "$.retry_count")
    count = F.when(J.is_number(rc_val), F.try_variant_get(rc_val, "$", "int")).when(
        F.schema_of_variant(rc_val) == "STRING", strip(F.try_variant_get(rc_val, "$", "string")).try_cast("int"))
    return (df.orderBy("partition", "offset").limit(limit)
            .select("partition", "offset", F.col("_l.trace_id").alias("trace_id"),
                    F.col("_l.original_topic").alias("original_topic"),
                    F.col("_l.original_partition").try_cast("int").alias("original_partition"),
                    F.col("_l.original_offset").try_cast("bigint").alias("original_offset"),
                    F.col("_l.error_type").alias("error_type"), F.col("_l.error_message").alias("error_message"),
                    F.col("_l.error_category").alias("error_category"), count.alias("retry_count")))


def replay_candidates(letters: DataFrame) -> DataFrame:
    """Dead letters whose original task is a JSON object, with their trace id."""
    df = dlq_parsed(letters).filter(F.col("_l").isNotNull())
    ov = F.col("_l.original_value")
    task = F.coalesce(F.when(J.is_object(ov), ov),
                      J.parse_object(F.try_variant_get(ov, "$", "string")))
    df = df.withColumn("_task", task).filter(F.col("_task").isNotNull())
    trace = F.coalesce(F.col("_l.trace_id"), utf8_replace(F.col("key")))
    return df.withColumn("trace_id", trace)


def replay_matches(candidates: DataFrame, actions: DataFrame) -> DataFrame:
    """Letters with a replay action on their topic and trace requested at or after them."""
    replays = (actions.filter(F.col("action") == "replay")
               .groupBy(F.col("topic").alias("_at"), F.col("trace_id").alias("_atrace"))
               .agg(F.max("requested_at").alias("_req")))
    joined = candidates.join(replays, (F.col("topic") == F.col("_at")) & (F.col("trace_id") == F.col("_atrace")))
    return joined.filter(F.col("_req") >= F.col("timestamp")).drop("_at", "_atrace", "_req")


def replayed_tasks(matches: DataFrame) -> DataFrame:
    entries = F.map_filter(F.try_variant_get(F.col("_task"), "$", "map<string,variant>"),
                           lambda k, _: ~k.isin("retry_count", "replayed_from_dlq"))
    reset = F.create_map(F.lit("retry_count"), F.parse_json(F.lit("0")),
                         F.lit("replayed_from_dlq"), F.parse_json(F.lit("true")))
    task = F.to_json(F.map_concat(entries, reset))
    return matches.select(F.col("topic").alias("dlq_topic"), F.col("partition").alias("dlq_partition"),
                          F.col("offset").alias("dlq_offset"), "trace_id",
                          F.col("_l.original_topic").alias("target_topic"), task.alias("task"))


def open_backlog(letters: DataFrame, actions: DataFrame) -> DataFrame:
    acks = (actions.filter(F.col("action") == "acknowledge").select("topic", "partition", "offset").distinct()
            .withColumn("_ack", F.lit(True)))
    purges = (actions.filter(F.col("action") == "purge").groupBy("topic")
              .agg(F.max("requested_at").alias("_purge_until")))
    replays = replay_matches(replay_candidates(letters), actions).select("topic", "partition", "offset").distinct() \
        .withColumn("_rep", F.lit(True))
    df = (letters.join(acks, ["topic", "partition", "offset"], "left")
          .join(replays, ["topic", "partition", "offset"], "left")
          .join(purges, "topic", "left"))
    ack = F.coalesce(F.col("_ack"), F.lit(False))
    rep = F.coalesce(F.col("_rep"), F.lit(False))
    pur = F.coalesce(F.col("_purge_until") >= F.col("timestamp"), F.lit(False))
    is_open = ~(ack | rep | pur)
    return df.groupBy("topic").agg(
        F.count("*").cast("bigint").alias("total"),
        F.count_if(ack).cast("bigint").alias("acknowledged"),
        F.count_if(rep).cast("bigint").alias("replayed"),
        F.count_if(pur).cast("bigint").alias("purged"),
        F.count_if(is_open).cast("bigint").alias("open"),
        F.min(F.when(is_open, F.col("timestamp"))).alias("oldest_open"))


def batches(rows: DataFrame, key: str, order: list, batch_size: int, id_col: str, time_col: str) -> DataFrame:
    """Consecutive rows per key packed into batches of at most ``batch_size``.

    Positions come from ``tables.ordered_positions`` (split by day, so a hot key is not
    sorted in one task); each batch's id list is bounded by ``batch_size``.
    """
    from .tables import ordered_positions

    numbered = ordered_positions(rows, key, time_col, order).withColumnRenamed("position", "_rn")
    numbered = numbered.withColumn("batch_no", (F.floor((F.col("_rn") - 1) / batch_size) + 1).cast("int"))
    return numbered.groupBy(key, "batch_no").agg(
        F.count("*").cast("int").alias("batch_size"),
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", F.col(id_col).alias("_id")))), lambda x: x["_id"])
        .alias("event_ids"),
        F.min(F.col(time_col)).alias("first_at"),
        F.max(F.col(time_col)).alias("last_at"))

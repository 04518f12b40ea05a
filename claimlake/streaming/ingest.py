"""Structured Streaming ingest of the raw feeds.

The same operators as the batch jobs run inside ``foreachBatch``: each micro-batch is
parsed, split into accepted and quarantined rows, and appended to Parquet tables.  The
stream checkpoint records source progress only after a batch's writes finish, and every
write is keyed by batch id (``replaceWhere``-style overwrite of that batch's folder), so a
restart neither loses nor repeats rows.  The 24-hour dedup keeps its state in Spark's state store.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import entities, feed
from ..operators import estimate as est
from ..operators import project as proj
from ..sources import entity_tables
from ..sources.sinks import write_batch
from ..sources.tables import ENVELOPE_SCHEMA, distinct_envelopes
from .repeats import mark_repeats


def read_feed(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A schema-checked stream of broker envelopes (a Parquet/JSON folder, or a topic with ``fmt='kafka'``)."""
    reader = spark.readStream.options(**(options or {}))
    if fmt == "kafka":
        return reader.option("subscribe", source).option("includeHeaders", "true").format("kafka").load()
    return reader.schema(ENVELOPE_SCHEMA).format(fmt).load(source)


def estimate_event_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, fmt: str = "parquet",
                          options: dict | None = None, **trigger):
    """Continuous load of every valid estimate event into the flattened event table."""
    table, quarantine = os.path.join(sink, "events"), os.path.join(sink, "quarantine")

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = est.parse_estimate_events(distinct_envelopes(batch)).persist()
        write_batch(est.event_table(parsed), table, batch_id, ["event_date"])
        rejected = parsed.filter(F.col("verdict") != "ok").select("topic", "partition", "offset",
                                                                   F.col("verdict").alias("reason"))
        bad_time = est.bad_time_rows(parsed).select("topic", "partition", "offset", "reason")
        write_batch(rejected.unionByName(bad_time), quarantine, batch_id)
        parsed.unpersist()

    return (read_feed(spark, source, fmt, options).writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def estimate_ingest_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, fmt: str = "parquet",
                          options: dict | None = None, **trigger):
    """Validated, 24-hour deduplicated enrichment tasks from the raw estimate feed."""
    tasks_path, rejects_path = os.path.join(sink, "tasks"), os.path.join(sink, "rejected")

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # a second read would run the stateful step again
        parsed = est.parse_estimate_events(distinct_envelopes(batch))
        write_batch(feed.enrichment_tasks(est.valid_events(parsed), batch), tasks_path, batch_id)
        write_batch(parsed.filter(F.col("verdict") != "ok").select("partition", "offset", "verdict"),
                     rejects_path, batch_id)
        batch.unpersist()

    parsed = est.parse_estimate_events(read_feed(spark, source, fmt, options))
    trace = F.when(F.col("assignment_id") != "", F.col("trace_id"))  # events without an assignment are skipped
    return _deduplicated(parsed, trace, run, checkpoint, trigger)


def project_event_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, fmt: str = "parquet",
                          options: dict | None = None, **trigger):
    """Ten-column project event table from the raw project feed, with quarantine of bad rows."""
    table, quarantine = os.path.join(sink, "events"), os.path.join(sink, "quarantine")

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # a second read would run the stateful step again
        parsed = proj.with_trace(proj.parse_project_events(distinct_envelopes(batch)))
        kept = batch.filter("kept").select("partition", "offset")
        write_batch(proj.project_event_rows(proj.ok_events(parsed).join(kept, ["partition", "offset"], "left_semi")),
                     table, batch_id, ["event_date"])
        write_batch(parsed.filter(F.col("verdict") != "ok").select("partition", "offset", "verdict"), quarantine,
                     batch_id)
        batch.unpersist()

    parsed = proj.with_trace(proj.parse_project_events(read_feed(spark, source, fmt, options)))
    return _deduplicated(parsed, F.col("trace_id"), run, checkpoint, trigger)


def project_entity_stream(spark: SparkSession, source: str, lookups: str, sink: str, checkpoint: str,
                          fmt: str = "parquet", options: dict | None = None, **trigger):
    """Keeps the seven project entity tables in ``sink`` current.

    Each batch of new project events is looked up in the snapshot table at ``lookups``, read anew for every batch.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # a second read would run the stateful step again
        newest = batch.filter("kept").agg(F.max("timestamp")).first()[0]
        if newest is not None:
            events = proj.ok_events(proj.parse_project_events(distinct_envelopes(batch.filter("kept"))))
            rows = entities.rows_of_events(events, batch.sparkSession.read.parquet(lookups))
            entity_tables.write(rows, sink, batch_id, newest)
        batch.unpersist()

    parsed = proj.with_trace(proj.parse_project_events(read_feed(spark, source, fmt, options)))
    return _deduplicated(parsed, F.col("trace_id"), run, checkpoint, trigger)


def _deduplicated(parsed: DataFrame, trace: Column, run, checkpoint: str, trigger: dict):
    """Start a stream that hands each batch of envelopes, with ``kept``, to ``run``."""
    return (mark_repeats(parsed, trace, feed.DEDUP_TTL_SECONDS).writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())

"""Named jobs over retry topics and dead-letter queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import failures as fl
from ..sources.tables import distinct_envelopes, read_envelopes, read_table
from .common import NOW


def _retry_topics(spark, folder) -> DataFrame:
    return distinct_envelopes(read_envelopes(spark, folder, "retry_messages"))


def _letters(spark, folder) -> DataFrame:
    return _retry_topics(spark, folder).filter(F.col("topic").endswith(".dlq"))


def retry_release(spark: SparkSession, folder: str) -> DataFrame:
    """Label of every delayed retry at 2025-05-31."""
    retries = _retry_topics(spark, folder).filter(F.col("topic").endswith(".retry"))
    return fl.retry_labels(retries, NOW).select("topic", "partition", "offset", "label", "retry_count", "retry_at",
                                                "target_topic")


def dlq_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog and partitions per dead-letter topic."""
    return fl.dlq_counts(_letters(spark, folder))


def inspect_dlq(spark: SparkSession, folder: str) -> DataFrame:
    """First ten parseable dead letters of the estimate download queue."""
    return fl.inspect(_letters(spark, folder), "estimate.downloads.pending.dlq", 10)


def dlq_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-lettered tasks restored by replay actions."""
    actions = read_table(spark, folder, "dlq_actions")
    return fl.replayed_tasks(fl.replay_matches(fl.replay_candidates(_letters(spark, folder)), actions))


def open_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog left per dead-letter topic after acknowledgements, replays and purges."""
    return fl.open_backlog(_letters(spark, folder), read_table(spark, folder, "dlq_actions"))


def trace_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every estimate event's steps in order: arrival, transfers, retries, dead letters and replays."""
    from ..operators import estimate, feed, timeline, transfers
    from ..session import checkpoint_dir
    from .common import estimate_parsed

    labels = feed.dedup_valid(estimate.valid_events(estimate_parsed(spark, folder)))
    results = transfers.check_contract(read_table(spark, folder, "transfer_results"))
    results = transfers.accepted(results, "estimate", transfers.STATUSES)
    checkpoint_dir(spark)
    steps = timeline.trace_steps(labels, results, _retry_topics(spark, folder), read_table(spark, folder, "dlq_actions"))
    return timeline.numbered(steps.checkpoint())


def batch_records(spark: SparkSession, folder: str) -> DataFrame:
    """Task events packed into batches of ten per project in time order."""
    from ..functions.text import parse_iso

    ev = read_table(spark, folder, "task_events").withColumn("_t", parse_iso(F.col("timestamp")))
    order = [F.col("_t").asc_nulls_last(), F.col("event_id").asc_nulls_last(), F.col("assignment_id").asc_nulls_last()]
    return fl.batches(ev, "project_id", order, 10, "event_id", "_t")

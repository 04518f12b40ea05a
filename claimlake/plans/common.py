"""Shared inputs of the named jobs: parsed feeds and the stored event table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ..operators import estimate as est
from ..sources.tables import distinct_envelopes, read_envelopes, read_table

# The evaluation clock of the jobs; every job takes it as a parameter.
NOW = datetime(2025, 5, 31, tzinfo=timezone.utc)


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def estimate_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate envelopes, one per broker position, with parse verdicts."""
    # Copies of a position are identical, so they are dropped after parsing, when only the columns in use move.
    return distinct_envelopes(est.parse_estimate_events(read_envelopes(spark, folder, "estimate_messages")))


def estimate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the event-table load writes (valid events with an ISO time)."""
    return est.event_table(estimate_parsed(spark, folder))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)

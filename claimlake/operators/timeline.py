"""The history of each trace: arrival, transfers, retries, dead letters and replays in one order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip
from .failures import dlq_parsed
from .feed import header_map
from .tables import ordered_positions

# Kinds of steps; those at the same time follow this order.
KINDS = ["received", "transfer", "retry", "dead_letter", "replay"]


def _steps(kind: str, rows: DataFrame, trace: Column, at: str, detail: Column) -> DataFrame:
    out = rows.select(strip(trace).alias("trace_id"), F.col(at).alias("at"), F.lit(KINDS.index(kind)).alias("kind_no"),
                      detail.cast("string").alias("detail"))
    return out.filter(F.col("trace_id") != "")


def trace_steps(labels: DataFrame, transfers: DataFrame, messages: DataFrame, actions: DataFrame) -> DataFrame:
    """``trace_id``, ``at``, ``kind_no`` (position in ``KINDS``) and ``detail`` of every step with a trace.

    ``labels`` are the received events with their dedup label, ``transfers`` the accepted transfer
    results (a redelivered result counts once), ``messages`` the envelopes of retry and dead-letter
    topics, one per position, and ``actions`` what operators did with dead letters.
    """
    headers = header_map(F.col("headers"))
    letters = dlq_parsed(messages.filter(F.col("topic").endswith(".dlq")))
    replays = actions.filter(F.col("action") == "replay")
    parts = [
        _steps("received", labels, F.col("trace_id"), "timestamp", F.when(F.col("kept"), "kept").otherwise("duplicate")),
        _steps("transfer", transfers.distinct(), F.col("trace_id"), "created_at", F.col("status")),
        _steps("retry", messages.filter(F.col("topic").endswith(".retry")), headers["trace_id"], "timestamp",
               headers["error_category"]),
        _steps("dead_letter", letters, F.col("_l.trace_id"), "timestamp", F.col("_l.error_category")),
        _steps("replay", replays, F.col("trace_id"), "requested_at", F.col("requested_by")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def numbered(steps: DataFrame) -> DataFrame:
    """Steps numbered from 1 within their trace, with the whole seconds since its first step.

    ``steps`` is read more than once and should be saved.
    """
    order = [F.col("at").asc_nulls_last(), F.col("kind_no"), F.col("detail").asc_nulls_first()]
    first = steps.groupBy("trace_id").agg(F.min("at").alias("_first"))
    placed = ordered_positions(steps, "trace_id", "at", order).join(first.hint("merge"), "trace_id")
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return placed.select(
        "trace_id", F.col("position").cast("int").alias("step"), "at", F.get(kinds, F.col("kind_no")).alias("kind"), "detail",
        F.floor((F.unix_micros("at") - F.unix_micros("_first")) / 1_000_000).cast("bigint").alias("seconds"))

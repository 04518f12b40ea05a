"""Dedup of a stream with Spark's keyed state.

An event is a repeat when an event of its key was kept less than ``ttl`` before or after it.  So events may
arrive late and in any order: one that is older than everything kept by ``ttl`` or more is new.  Within a
batch, events are taken in order of time, which gives the result of the batch dedup.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ENVELOPE = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def keep_first(kept: list[int], times: Iterable[int], ttl: int) -> Iterator[bool]:
    """Whether each of ``times`` is new; new ones are added to ``kept``, which stays sorted."""
    for at in times:
        place = bisect_right(kept, at)
        new = (place == 0 or at - kept[place - 1] >= ttl) and (place == len(kept) or kept[place] - at >= ttl)
        if new:
            insort(kept, at)
        yield new


def mark_repeats(envelopes: DataFrame, trace: Column, ttl_seconds: int, idle_seconds: int | None = None) -> DataFrame:
    """The stream ``envelopes`` with ``kept``: false for repeats of a ``trace``, and for rows without one.

    A trace's state is dropped when no event of it has come for ``idle_seconds`` (twice the ``ttl`` unless given), so
    state stops growing.  The watermark follows the time of arrival, so no event is too late to be read.
    """
    ttl = ttl_seconds * 1_000_000
    idle = 1000 * (2 * ttl_seconds if idle_seconds is None else idle_seconds)
    columns = [c.split()[0] for c in ENVELOPE.split(", ")]

    def label(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(parts)).sort_values(["timestamp", "partition", "offset"])  # of one trace in one batch
        if key[0].startswith("-"):
            yield rows[columns].assign(kept=False)
            return
        kept = list(state.get[0]) if state.exists else []
        times = rows["timestamp"].astype("datetime64[us]").astype("int64").tolist()
        yield rows[columns].assign(kept=list(keep_first(kept, times, ttl)))
        state.update(([t for t in kept if t > kept[-1] - 1000 * idle - ttl],))
        state.setTimeoutTimestamp(int(rows["arrived"].max().timestamp() * 1000) + max(1, idle))

    # Rows without a trace are spread by their position and leave no state.
    own = F.coalesce(F.concat(F.lit("+"), trace), F.concat_ws(":", F.lit("-"), "topic", "partition", "offset"))
    return envelopes.select(*columns, own.alias("trace"), F.current_timestamp().alias("arrived")).withWatermark(
        "arrived", "0 seconds").groupBy("trace").applyInPandasWithState(
        label, f"{ENVELOPE}, kept boolean", "kept array<long>", "append", GroupStateTimeout.EventTimeTimeout)

"""User-registered handlers: event types mapped to DataFrame functions that emit entity rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A handler takes the events of its types and returns rows with entity_type and entity_key.
Handler = Callable[[DataFrame], DataFrame]


class HandlerRegistry:
    """Event type -> (name, handler); registering a type again replaces the earlier handler."""

    def __init__(self) -> None:
        self._by_type: dict[str, tuple[str, Handler]] = {}

    def register(self, name: str, event_types: list[str], fn: Handler) -> None:
        for t in event_types:
            self._by_type[t] = (name, fn)

    def handlers(self) -> dict[str, tuple[list[str], Handler]]:
        out: dict[str, tuple[list[str], Handler]] = {}
        for t, (name, fn) in self._by_type.items():
            types, _ = out.get(name, ([], fn))
            out[name] = (types + [t], fn)
        return out

    def run(self, events: DataFrame) -> DataFrame:
        """Every handler's rows over its events, tagged with handler name and source position."""
        parts = []
        for name, (types, fn) in self.handlers().items():
            rows = fn(events.filter(F.col("event_type").isin(types)))
            parts.append(rows.select(F.lit(name).alias("handler"), "event_type", "partition", "offset",
                                     "entity_type", F.col("entity_key").cast("string")))
        if not parts:
            raise ValueError("no handlers registered")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def id_rows(entity_type: str, *id_cols: str) -> Handler:
    """A handler emitting one row per non-empty id column of each event."""
    def fn(events: DataFrame) -> DataFrame:
        ids = F.filter(F.array(*[F.col(c) for c in id_cols]), lambda x: x.isNotNull() & (x != ""))
        return events.select("event_type", "partition", "offset", F.lit(entity_type).alias("entity_type"),
                             F.explode(ids).alias("entity_key"))
    return fn

"""Shards of nearly equal bytes for groups that must stay together.

Karmarkar-Karp differencing: every group starts as a partial partition with one shard filled.
The two partial partitions with the largest spread are combined again and again, the fullest shard
of one with the emptiest of the other, until one is left.  Groups are first combined inside
buckets, in parallel, and then the buckets' partitions are, so no task sees all groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import positions, saved, texts

SHARDS = 16
_BUCKET = 20_000  # groups combined by one task
_FEW = 2_000  # partitions combined at once after that


def difference(parts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (sizes of each shard).

    Returns the sizes of the final shards, and for each part the final shard of each of its shards.
    """
    parts = [np.asarray(p, np.int64) for p in parts]
    count = len(parts[0])
    # A tree of combinations: (left, right, order of left, order of right); leaves are the parts.
    sizes, tree = [], []
    heap = []
    for i, part in enumerate(parts):
        order = np.argsort(part, kind="stable")
        sizes.append(part[order])
        tree.append((order,))
        heap.append((-int(part.max() - part.min()), i))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = sizes[a] + sizes[b][::-1]
        order = np.argsort(total, kind="stable")
        sizes.append(total[order])
        sizes[a] = sizes[b] = None
        tree.append((a, b, order))
        heapq.heappush(heap, (-int(sizes[-1][-1] - sizes[-1][0]), len(sizes) - 1))
    root = heap[0][1]
    final = {root: np.arange(count)}  # the final shard at each place of a node's sorted sizes
    out = np.empty((len(parts), count), np.int64)
    for node in range(root, -1, -1):
        own = final.pop(node)
        if len(tree[node]) == 1:
            out[node, tree[node][0]] = own
            continue
        a, b, order = tree[node]
        before = np.empty(count, np.int64)
        before[order] = own
        final[a], final[b] = before, before[::-1]
    return sizes[root], out


def _combine(shards: int, of: str, to: str):
    """Combine the partitions of one bucket; keep which shard each becomes."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(of)
        sizes, places = difference(np.stack(group["sizes"]))
        return pd.DataFrame({of: group[of], to: group[to], "places": list(places), "sizes": [sizes] * len(group)})

    return run


def balance(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``group`` and ``shard`` for the rows of ``groups`` (``group`` binary or string, ``size`` long).

    ``groups`` is read twice and should be saved.
    """
    count = groups.count()
    buckets = max(1, -(-count // _BUCKET))
    level = groups.select("group", "size", F.pmod(F.xxhash64("group"), F.lit(buckets)).alias("bucket"))

    def first(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "group"], ascending=[False, True])
        start = np.zeros((len(group), shards), np.int64)
        start[:, -1] = group["size"]
        sizes, places = difference(start)
        return pd.DataFrame({"group": group["group"], "bucket": group["bucket"], "shard": places[:, -1], "sizes": [sizes] * len(group)})

    kind = groups.schema["group"].dataType.simpleString()
    inner = saved(level.groupBy("bucket").applyInPandas(first, f"group {kind}, bucket long, shard long, sizes array<long>"))
    out = inner.select("group", "bucket", "shard")
    parts = inner.groupBy("bucket").agg(F.first("sizes").alias("sizes"))
    while True:
        count = -(-buckets // _FEW)
        parts = parts.withColumn("above", F.pmod(F.col("bucket"), F.lit(count)))
        joined = saved(parts.groupBy("above").applyInPandas(
            _combine(shards, "bucket", "above"), "bucket long, above long, places array<long>, sizes array<long>"))
        out = out.join(joined.select("bucket", "above", "places"), "bucket").select(
            "group", F.col("above").alias("bucket"), F.element_at("places", (F.col("shard") + 1).cast("int")).alias("shard"))
        if count == 1:
            return out.select("group", F.col("shard").cast("int").alias("shard"))
        parts = joined.groupBy(F.col("above").alias("bucket")).agg(F.first("sizes").alias("sizes"))
        buckets = count


def shard(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes; equal texts stay together.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``, and
    ``slot``, the gapless place in the shard.  Null texts count as empty.  A group of copies larger
    than an even share makes its shard that much larger.
    """
    rows = saved(texts(docs, id_col, text_col).select(
        "doc_id", (F.octet_length("text") + F.lit(1).cast("long")).alias("size"), F.crc32("text").alias("text_crc32"),
        F.sha2("text", 256).alias("group")))
    groups = saved(rows.groupBy("group").agg(F.sum("size").alias("size")))
    placed = saved(rows.join(balance(groups, shards), "group").select("doc_id", "size", "text_crc32", "shard"))
    return positions(placed, "shard", "doc_id", "slot")

"""The seven project entity tables: how each is written, and one call that writes a batch to all."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import sinks

# Write mode and merge keys of each table, in write order.
TABLES = {
    "projects": ("merge", ["project_id"]),
    "contacts": ("append", []),
    "media": ("append", []),
    "tasks": ("merge", ["assignment_id"]),
    "task_templates": ("conditional_merge", ["task_id"]),
    "external_links": ("merge", ["link_id"]),
    "video_collab": ("merge", ["video_collaboration_id"]),
}


def write(rows: dict[str, DataFrame], folder: str, batch_id: int, loaded_at: datetime, buckets: int = 64) -> None:
    """Write one batch of entity rows to the tables in ``folder``.

    Merges keep the stored ``created_at``; task templates change only with their modified date.  Appended
    rows go to a folder of their batch.  ``loaded_at`` must come from the batch itself: then writing the
    batch again, after a crash, leaves every table as it is.
    """
    for name, (mode, keys) in TABLES.items():
        path = os.path.join(folder, name)
        stamped = rows[name].withColumns({"created_at": F.lit(loaded_at), "updated_at": F.lit(loaded_at)})
        if mode == "append":
            sinks.write_batch(stamped, path, batch_id)
        else:
            sinks.merge_into(stamped.sparkSession, path, stamped, keys, ["fetched_at", "response_id"], buckets=buckets,
                             version="modified_date" if mode == "conditional_merge" else None)


def counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each table in ``folder``, with its write mode and merge keys."""
    parts = [sinks.read_stored(spark, os.path.join(folder, name)).agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("table"), F.lit(mode).alias("write_mode"), F.lit(",".join(keys)).alias("merge_keys"), "rows")
        for name, (mode, keys) in TABLES.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

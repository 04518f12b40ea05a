"""Exact duplicates of texts, up to white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import texts

_SPACES = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text without ASCII white space."""
    return F.regexp_replace(text, _SPACES, "")


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its group of equal texts and whether it is the one kept.

    Texts are equal when the same after deleting ASCII white space.  The longest original stays,
    of equally long ones that with the smallest id.  Columns: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256`` (of the normalised text).

    A 128-bit hash leads each group, and the grouping also compares the normalised bytes, so
    texts whose hashes collide stay apart.  Copies are merged before the shuffle, however
    many there are.  Null texts count as empty and equal each other.  A row without an id is
    kept only if no equally long copy has one; repeats of the kept id are all marked as kept.
    Other columns are ignored.
    """
    rows = texts(docs, id_col, text_col).select(
        "doc_id", F.length("text").alias("n_chars"), normalised(F.col("text")).alias("body"))
    # ~id falls as the id grows and cannot overflow
    rank = F.struct("n_chars", F.col("doc_id").isNotNull().alias("known"), F.bitwise_not("doc_id").alias("turned"))
    groups = rows.groupBy(F.md5("body").alias("hash"), "body").agg(F.count("*").alias("group_size"), F.max(rank).alias("best"))
    groups = groups.select("hash", F.sha2("body", 256).alias("text_sha256"), "group_size",
                           F.bitwise_not("best.turned").alias("keep_id"))
    members = rows.select("doc_id", F.md5("body").alias("hash"), F.sha2("body", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

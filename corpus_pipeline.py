"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table, which is written as Parquet and read
again as the next stage's ``docs``.  All but the last keep the columns of ``documents``.
``folder`` holds the labels that the quality stage learns from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.llm import exact_dedup, jaccard_join, packing, quality, secrets
from claimlake.llm.frames import read, saved
from claimlake.session import checkpoint_dir


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality network rejects."""
    return quality.keep_good(docs, quality.fit(docs, read(spark, folder, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts: the longest, then the one with the smallest id.

    Documents without an id come last, and of rows that repeat an id and text one stays.
    """
    rows = _numbered(docs)
    groups = exact_dedup.copies(rows, "_row").select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("_group"))
    return _first_of_each(rows, groups, -F.length(F.coalesce("text", F.lit("")))).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents without an id, or with the id of another, are compared like all others.
    """
    rows = _numbered(docs)
    groups = jaccard_join.near_copies(rows, "_row").select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    return _first_of_each(rows, groups).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 1024."""
    return packing.pack_documents(docs, keep_ids=True)


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number that no other row of the table has, whatever its id.

    It is made of the row's file and its place there, so it is the same each time the table is read.
    ``docs`` must come straight from Parquet files.
    """
    names = docs.select(F.col("_metadata.file_path").alias("_file")).distinct()
    files = saved(names.withColumn("_start", F.row_number().over(Window.orderBy("_file")) * F.lit(1 << 40)))  # one row for each file
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return placed.join(F.broadcast(files), "_file").select(*docs.columns, (F.col("_start") + F.col("_place")).alias("_row"))


def _first_of_each(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The first row of each group (``_row``, ``_group``) by ``order``, then by id, with missing ids last."""
    rank = F.struct(*order, F.col("doc_id").isNull(), "doc_id", "_row")
    ranked = rows.select("_row", rank.alias("_rank")).join(groups, "_row")
    return rows.join(ranked.groupBy("_group").agg(F.min_by("_row", "_rank").alias("_row")), "_row", "left_semi")


STAGES = [
    ("quality classifier", good_texts),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", one_of_near_copies),
    ("secret scans", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; tables between them go beside the checkpoints."""
    docs, shared = read(spark, folder, "documents"), f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4()}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{shared}/{k}")
        docs = spark.read.parquet(f"{shared}/{k}")
    return docs

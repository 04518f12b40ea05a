"""Jobs over the tables of a folder; each applies one corpus operator to its whole table.

Where an operator returns spans, texts or files, its job returns counts and digests of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import (alignment, bpe, exact_dedup, fingerprints, jaccard_join, packing, pii, quality, secrets, sharding,
                           warc, word_pieces)
from claimlake.llm.frames import read


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str):
    return lambda s: s["kind"] == kind


def _spans(found: DataFrame, spans: str, base: tuple[str, ...]) -> DataFrame:
    """Per document the count of each base kind, a digest of the base spans, and all spans."""
    known = F.filter(F.col(spans), lambda s: s["kind"].isin(*base))
    counts = [F.size(F.filter(F.col(spans), _of_kind(k))).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return _spans(secrets.scan(read(spark, folder, "documents")), "secrets", secrets.BASE)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_dedup.copies(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard_join.near_copies(read(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the bytes decoded from them, as digests."""
    return bpe.round_trip(read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, by a network trained on labels that are not held out."""
    docs = read(spark, folder, "documents")
    scores = quality.score(docs, quality.fit(docs, read(spark, folder, "labels")))
    return scores.select("doc_id", quality.held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return _spans(pii.find_personal_data(read(spark, folder, "documents")), "found", pii.BASE)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.compare_with_edits(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from web archives written for it."""
    return warc.round_trip(read(spark, folder, "pages")).filter("error is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.pack_documents(read(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, with nearly equal bytes in each shard."""
    return sharding.shard(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual those links are."""
    return alignment.align(read(spark, folder, "documents"))


def word_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them, as digests."""
    return word_pieces.round_trip(read(spark, folder, "documents"))

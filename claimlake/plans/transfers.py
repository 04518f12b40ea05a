"""Named jobs over attachment transfer results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import errors
from ..operators import tables
from ..operators import transfers as tr
from ..sources.tables import read_table
from .common import NOW


def _checked(spark, folder) -> DataFrame:
    return tr.check_contract(read_table(spark, folder, "transfer_results"))


def check_result_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Contract verdict of every transfer result."""
    return _checked(spark, folder).select("trace_id", "media_id", "attachment_url", "blob_path", "status",
                                          "bytes_downloaded", "retry_count", "error_message", "accepted", "reason")


def route_transfer_results(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts per feed and route."""
    return tr.route_counts(tr.route(_checked(spark, folder)))


def estimate_attachment_records(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows appended for completed estimate transfers."""
    return tr.inventory_rows(tr.accepted(_checked(spark, folder), "estimate", "completed"))


def failed_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Latest permanent failure per estimate media id."""
    return tr.failed_attachment_rows(tr.accepted(_checked(spark, folder), "estimate", "failed_permanent"))


def project_attachment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Project attachment table: latest completed transfer per media id."""
    return tr.project_attachment_rows(tr.accepted(_checked(spark, folder), "project", "completed"))


def refresh_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh, retry or dead-letter decisions for failed project downloads."""
    from .entities import media_table

    failed = tr.accepted(_checked(spark, folder), "project", "failed")
    return tr.refresh_decisions(failed, media_table(spark, folder))


def redact_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Redacted and cut form of every distinct error text."""
    msgs = read_table(spark, folder, "transfer_results").select("error_message").filter(
        F.col("error_message").isNotNull()).distinct()
    return msgs.select("error_message", errors.redact_error(F.col("error_message")).alias("redacted"))


def classify_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Failure categories per feed."""
    rows = read_table(spark, folder, "transfer_results").filter(F.col("status").isin("failed", "failed_permanent"))
    return tr.classify_counts(rows)


def route_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Retry or dead-letter decision per failed transfer."""
    failed = _checked(spark, folder).filter(F.col("accepted") & F.col("status").isin("failed", "failed_permanent"))
    return tr.failure_routes(failed)


def _links(spark, folder) -> DataFrame:
    return read_table(spark, folder, "transfer_results").select(F.col("attachment_url").alias("url")).distinct()


def audit_url_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Expiry of every signed transfer link at 2025-05-31."""
    return tr.url_expiry(_links(spark, folder), NOW)


def audit_file_types(spark: SparkSession, folder: str) -> DataFrame:
    """Extension and storage permission of every transfer link."""
    return tr.file_types(_links(spark, folder))


def top_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 largest completed transfers."""
    df = read_table(spark, folder, "transfer_results")
    return tables.top_rows(df, F.col("status") == "completed", ["media_id", "trace_id", "bytes_downloaded", "created_at"],
                           "bytes_downloaded", True, 100, ["created_at", "media_id", "trace_id"])


def lenient_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Failed retried transfers below HTTP 400, nulls counting as 0."""
    df = read_table(spark, folder, "transfer_results")
    out = tables.lenient_filter(df, [("http_status", "<", 400), ("retry_count", ">=", 1), ("status", "=", "failed")])
    return out.select("media_id", "trace_id", "http_status", "retry_count", "status")


def max_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """High-water marks of the stored event tables and the transfer results."""
    from ..operators import audit
    from .common import estimate_event_rows
    from .project import project_ingest

    parts = [audit.high_water(estimate_event_rows(spark, folder), "ingested_at", "estimate_events"),
             audit.high_water(project_ingest(spark, folder), "ingested_at", "project_events"),
             audit.high_water(read_table(spark, folder, "transfer_results"), "created_at", "transfer_results")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

"""Named jobs over task form responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import forms as fm
from ..sources.tables import read_table
from .entities import media_table, media_urls_table, project_table, task_docs, task_table


def _answers(spark, folder, completed_cabinet: bool = False) -> DataFrame:
    docs = task_docs(spark, folder)
    if completed_cabinet:
        docs = fm.completed_cabinet_docs(docs)
    return fm.answers(docs)


def form_answers(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per answer of current task forms."""
    return _answers(spark, folder).select(*fm.ANSWER_COLUMNS)


def submissions(spark, folder) -> DataFrame:
    docs = fm.completed_cabinet_docs(task_docs(spark, folder))
    return fm.pivot(fm.answers(docs), read_table(spark, folder, "form_fields"), docs)


def form_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One wide submission row per completed cabinet form."""
    return submissions(spark, folder)


def _images(spark, folder) -> DataFrame:
    return fm.attachments(_answers(spark, folder, True), media_urls_table(spark, folder))


def form_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Images of completed cabinet forms with order, key, topic and link."""
    return _images(spark, folder)


def form_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readable report of completed cabinet forms by topic."""
    return fm.report(_answers(spark, folder, True), _images(spark, folder))


def cabinet_form_load(spark: SparkSession, folder: str) -> DataFrame:
    """Latest tracked status per cabinet task with submission and outbox flags."""
    return fm.tracked_tasks(read_table(spark, folder, "task_events"), submissions(spark, folder))


def vendor_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Nested vendor order per completed cabinet submission."""
    return fm.vendor_orders(submissions(spark, folder), _images(spark, folder))


def mitigation_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Completed mitigation tasks with project fields and chosen media."""
    return fm.mitigation(task_table(spark, folder), _answers(spark, folder), project_table(spark, folder),
                         media_table(spark, folder))

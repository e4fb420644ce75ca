"""Shared helpers for corpus-wide operators: document join keys and materialization."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.session import materialize, scratch_location, scratch_scope

DOC_KEY_COLUMNS = ["id_key", "text_key"]
"""A non-null composite join key that distinguishes rows with a different id or text."""

NULL_ID_SENTINEL = 2**63 - 1
"""The ``id_key`` for rows with a null ``doc_id``, chosen so that they sort last."""

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 bytes replaced."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def with_document_keys(documents: DataFrame) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS``, ``doc_id``, a non-null ``text``, and the input as struct ``row``.

    The struct prevents name collisions between the caller's columns and the operators'. It is only
    read where it is referenced.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return documents.select(
        F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)).alias("id_key"),
        F.xxhash64(sanitize_text()).alias("text_key"),
        doc_id.alias("doc_id"),
        sanitize_text().alias("text"),
        F.struct("*").alias("row"),
    )


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join keyed documents to their arrays of findings, which are null if there are none.

    The arrays grow with the corpus and are much larger in memory than on disk. Forcing a
    sort-merge join prevents a broadcast and keeps the plan the same at any scale.
    """
    return documents.join(findings.hint("merge"), DOC_KEY_COLUMNS, "left")


def store(df: DataFrame, location: str | None = None) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory with shuffle file cleanup enabled.

    After an executor is lost, work resumes from the written table, so the shuffle files are no
    longer needed. A job then needs local disk only for its largest step, not all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, location)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored_alone(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args: object) -> DataFrame:
        location = scratch_location(df.sparkSession, "rows")
        with scratch_scope(df.sparkSession):
            return store(step(df, *args), location)

    return wrapper

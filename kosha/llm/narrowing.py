"""Cutting a large table down to the few rows a later step needs, before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_IDS = 4_000_000


def only_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (one column, doc_id).

    Up to four million ids (32 MB) are broadcast, so that texts stay where they
    are; more are joined by a shuffle.
    """
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")


def without_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``table`` that don't agree with one of ``rows`` on all columns of ``rows``.

    Broadcasts under the same bound as ``only_documents``.
    """
    few = rows.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return table.join(F.broadcast(rows) if few else rows, rows.columns, "left_anti")

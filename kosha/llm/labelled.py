"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id) -> F.Column:
    """One document in five, chosen by its id, whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """Texts with their 0/1 ``label``, at most ``rows_per_class`` of each value.

    Held-out documents, null labels and null ids are left out.  The choice
    depends on ids only, so it is the same on every run.  The chosen ids are few
    enough to broadcast at any corpus size.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & ~is_held_out("doc_id")
    )
    chosen = None
    for value in (0, 1):
        rows = known.where(F.col("label") == value).dropDuplicates(["doc_id"])
        rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        chosen = rows if chosen is None else chosen.union(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

"""Importing nested headword records of the dictionary source file.

A source record is one headword with its list of definitions
(``defs: array<struct<id, entry, type>>``).  Importing flattens it into
entry rows (one per headword, one per distinct definition) and
headword-to-definition relations, with new ids above the existing ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha import schemas
from kosha.operators.integrity import apply_defaults, assign_ids
from kosha.sources.source_file import read_source_file


def _empty_strings():
    return F.array().cast("array<string>")


ENTRY_IMPORT_COLUMNS = [
    "source_kind", "source_id", "id", "content", "initial", "lang",
    "phones", "notes", "tags", "tokens", "weight", "status",
]
RELATION_IMPORT_COLUMNS = [
    "from_source_id", "to_source_id", "id", "from_id", "to_id",
    "types", "tags", "notes", "weight", "status",
]


def read_source_yaml(spark: SparkSession, path: str) -> DataFrame:
    """Read a YAML list of headword records (one large file or many)."""
    return read_source_file(spark, path)


def _distinct_records(records: DataFrame) -> DataFrame:
    # Records repeated under one id are copies.
    return records.where(F.col("id").isNotNull()).dropDuplicates(["id"])


def _non_empty(c):
    return c.isNotNull() & (c != F.lit(""))


def import_entries(records: DataFrame, start_after: int) -> DataFrame:
    """Entry rows of the records, with ids above ``start_after``.

    Headwords: content = entry, initial = head, lang ``kannada``, phones =
    ``[phone]`` when non-empty, notes = non-empty origin and info joined by
    ``'; '``.  Definitions: one per distinct ``defs.id``; when copies differ
    the first copy in the record with the smallest id wins.
    """
    recs = _distinct_records(records)
    heads = recs.select(
        F.lit("head").alias("source_kind"),
        F.col("id").alias("source_id"),
        F.col("entry").alias("content"),
        F.col("head").alias("initial"),
        F.lit("kannada").alias("lang"),
        F.when(_non_empty(F.col("phone")), F.array(F.col("phone"))).otherwise(_empty_strings()).alias("phones"),
        F.array_join(F.filter(F.array("origin", "info"), _non_empty), "; ").alias("notes"),
    )
    listed = recs.select(F.col("id").alias("_rid"), F.posexplode("defs").alias("_pos", "d")).where(F.col("d.id").isNotNull())
    defs = listed.groupBy(F.col("d.id").alias("source_id")).agg(
        F.min_by(F.col("d.entry"), F.struct("_rid", "_pos")).alias("content")
    ).select(
        F.lit("def").alias("source_kind"),
        "source_id",
        "content",
        F.lit("").alias("initial"),
        F.lit("english").alias("lang"),
        _empty_strings().alias("phones"),
        F.lit("").alias("notes"),
    )
    rows = heads.unionByName(defs)
    ids = assign_ids(rows, ["source_kind", "source_id"], start_after)
    return rows.join(ids, ["source_kind", "source_id"], "inner").select(
        "source_kind",
        "source_id",
        "id",
        "content",
        "initial",
        "lang",
        "phones",
        "notes",
        _empty_strings().alias("tags"),
        _empty_strings().alias("tokens"),
        F.lit(0).cast(schemas.WEIGHT).alias("weight"),
        F.lit("enabled").alias("status"),
    )


def import_relations(records: DataFrame, imported_entries: DataFrame, start_after: int) -> DataFrame:
    """Headword-to-definition relations of the records, ids above ``start_after``.

    One per distinct (record id, definition id); types = ``[type]`` when
    non-empty, from the first occurrence of the pair in the record's list.
    """
    recs = _distinct_records(records)
    listed = recs.select(F.col("id").alias("from_source_id"), F.posexplode("defs").alias("_pos", "d")).where(
        F.col("d.id").isNotNull()
    )
    pairs = listed.groupBy("from_source_id", F.col("d.id").alias("to_source_id")).agg(
        F.min_by(F.col("d.type"), F.col("_pos")).alias("_type")
    )
    heads = imported_entries.where(F.col("source_kind") == "head").select(
        F.col("source_id").alias("from_source_id"), F.col("id").alias("from_id")
    )
    defs = imported_entries.where(F.col("source_kind") == "def").select(
        F.col("source_id").alias("to_source_id"), F.col("id").alias("to_id")
    )
    linked = pairs.join(heads, "from_source_id", "inner").join(defs, "to_source_id", "inner")
    ids = assign_ids(linked, ["from_source_id", "to_source_id"], start_after)
    return linked.join(ids, ["from_source_id", "to_source_id"], "inner").select(
        "from_source_id",
        "to_source_id",
        "id",
        "from_id",
        "to_id",
        F.when(_non_empty(F.col("_type")), F.array(F.col("_type"))).otherwise(_empty_strings()).alias("types"),
        _empty_strings().alias("tags"),
        F.lit("").alias("notes"),
        F.lit(0).cast(schemas.WEIGHT).alias("weight"),
        F.lit("enabled").alias("status"),
    )


def as_entry_rows(imported: DataFrame) -> DataFrame:
    """Imported entries in the entries table's shape (guid and times filled)."""
    return apply_defaults(imported.drop("source_kind", "source_id"))


def as_relation_rows(imported: DataFrame) -> DataFrame:
    """Imported relations in the relations table's shape."""
    now = F.current_timestamp()
    return imported.select(
        *[
            (now if f.name in ("created_at", "updated_at") else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in schemas.RELATIONS.fields
        ]
    )

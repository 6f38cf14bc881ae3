"""Maintenance jobs: integrity reports, cascades, defaults, ids, snapshots, imports.

Jobs that change tables write new versions into a fresh folder and never
overwrite their inputs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.operators import integrity
from kosha.session import reliable_checkpoint, scratch_dir
from kosha.sources import snapshot
from kosha.sources.source_records import (
    as_entry_rows,
    as_relation_rows,
    import_entries,
    import_relations,
)
from kosha.sources.tables import read_table
from kosha.sources.versions import read_files, touched_files, write_version

log = logging.getLogger("kosha.maintenance")

CHECKED_TABLES = ("dict_entries", "dict_relations", "dict_comments", "sense_vectors")


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in CHECKED_TABLES}


def check_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row-level rule broken in the dictionary tables."""
    return integrity.check_rows(_tables(spark, base_dir))


def check_unique_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values held by more than one distinct row."""
    return integrity.check_unique(_tables(spark, base_dir))


def check_references_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """References to entries that do not exist."""
    tables = _tables(spark, base_dir)
    return integrity.check_references(tables["dict_entries"], tables)


def write_versions(out_dir: str, **tables: DataFrame) -> None:
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")


# Columns through which each table refers to entries.
ENTRY_COLUMNS = {"dict_entries": ["id"], "dict_relations": ["from_id", "to_id"], "dict_comments": ["from_id", "to_id"]}


def _cascade(spark: SparkSession, base_dir: str, ids: DataFrame, change, out_dir: str, report: str) -> DataFrame:
    """Apply ``change(entries, relations, comments)`` to the files that hold one of ``ids``.

    Writes a new version of each table that shares all other files with the old
    one, and returns the stored report of ``change``.
    """
    tables = {name: read_table(spark, base_dir, name) for name in ENTRY_COLUMNS}
    touched = {name: touched_files(table, ids, ENTRY_COLUMNS[name]) for name, table in tables.items()}
    rows, *changed = change(*(read_files(spark, touched[name], table.schema) for name, table in tables.items()))
    rows.write.mode("errorifexists").parquet(f"{out_dir}/{report}")
    for (name, table), new in zip(tables.items(), changed):
        write_version(table, touched[name], new, f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/{report}")


def purge_entries(spark: SparkSession, base_dir: str, doomed: DataFrame, out_dir: str) -> DataFrame:
    """Delete ``doomed`` entries with their relations and comments; write the
    new table versions under ``out_dir`` and return what was removed."""

    def delete(entries: DataFrame, relations: DataFrame, comments: DataFrame):
        return integrity.cascade_delete(entries, relations, comments, doomed)

    return _cascade(spark, base_dir, doomed.select("id"), delete, out_dir, "removed")


def cascade_delete_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purge disabled entries together with the relations and comments touching them."""
    entries = read_table(spark, base_dir, "dict_entries")
    doomed = entries.where(F.col("status") == F.lit("disabled")).select("id")
    return purge_entries(spark, base_dir, doomed, scratch_dir(spark, "cascade-delete"))


def rekey_entries(spark: SparkSession, base_dir: str, mapping: DataFrame, out_dir: str) -> DataFrame:
    """Apply an ``(old_id, new_id)`` mapping; write new table versions; return the changes."""

    def rekey(entries: DataFrame, relations: DataFrame, comments: DataFrame):
        return integrity.cascade_rekey(entries, relations, comments, mapping)

    return _cascade(spark, base_dir, mapping.select("old_id"), rekey, out_dir, "changes")


def guid_copy_mapping(entries: DataFrame) -> DataFrame:
    """Map every later copy of an entry (same guid, larger id) to its first id."""
    keyed = entries.where(F.col("guid").isNotNull() & F.col("id").isNotNull()).select("guid", "id").distinct()
    first = keyed.groupBy("guid").agg(F.min("id").alias("new_id"))
    return keyed.join(first, "guid").where(F.col("id") != F.col("new_id")).select(
        F.col("id").alias("old_id"), "new_id"
    )


def cascade_rekey_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold copies of an entry made under a new id back onto the original id."""
    mapping = guid_copy_mapping(read_table(spark, base_dir, "dict_entries"))
    return rekey_entries(spark, base_dir, mapping, scratch_dir(spark, "cascade-rekey"))


def apply_defaults_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete bare ``(id, content, lang)`` entry rows with the schema defaults.

    The completed rows are written once and read back, so guids and times
    stay fixed however often the result is used.
    """
    bare = read_table(spark, base_dir, "dict_entries").select("id", "content", "lang").distinct()
    path = scratch_dir(spark, "defaults")
    integrity.apply_defaults(bare).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _max_id(df: DataFrame) -> int:
    return int(df.agg(F.max("id")).first()[0] or 0)


def assign_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """New entry ids for the headword records of the source file."""
    records = read_table(spark, base_dir, "source_records").where(F.col("id").isNotNull())
    start = _max_id(read_table(spark, base_dir, "dict_entries"))
    ids = integrity.assign_ids(records.select(F.col("id").alias("source_id")), ["source_id"], start)
    return ids.select("source_id", "id")


def snapshot_entries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columnar snapshot of the entries table, partitioned by language."""
    return snapshot.snapshot_entries(read_table(spark, base_dir, "dict_entries"), scratch_dir(spark, "snapshot"))


def import_dictionary(spark: SparkSession, base_dir: str, out_dir: str):
    """Import the source records: write the rows that both tables gain to
    ``out_dir/added``, plus a rule report of them.  Returns the imported entry
    and relation rows.

    The tables themselves are not copied; ``with_added`` reads old and new rows
    as one table."""
    records = read_table(spark, base_dir, "source_records")
    entries = read_table(spark, base_dir, "dict_entries")
    relations = read_table(spark, base_dir, "dict_relations")
    new_entries = import_entries(records, _max_id(entries))
    new_entries.write.mode("errorifexists").parquet(f"{out_dir}/imported_entries")
    new_entries = spark.read.parquet(f"{out_dir}/imported_entries")
    new_relations = import_relations(records, new_entries, _max_id(relations))
    new_relations.write.mode("errorifexists").parquet(f"{out_dir}/imported_relations")
    new_relations = spark.read.parquet(f"{out_dir}/imported_relations")

    added = {"dict_entries": as_entry_rows(new_entries), "dict_relations": as_relation_rows(new_relations)}
    for name, rows in added.items():
        rows.write.mode("errorifexists").parquet(f"{out_dir}/added/{name}")
    report = integrity.check_rows({name: spark.read.parquet(f"{out_dir}/added/{name}") for name in added})
    report.write.mode("errorifexists").parquet(f"{out_dir}/import_report")
    broken = spark.read.parquet(f"{out_dir}/import_report").count()
    if broken:
        log.warning("imported rows break %d row rules; see %s/import_report", broken, out_dir)
    return new_entries, new_relations


def import_entries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry rows flattened from the source records (both tables gain rows)."""
    entries, _ = import_dictionary(spark, base_dir, scratch_dir(spark, "import"))
    return entries


def import_relations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relation rows of the source records (both tables gain rows)."""
    _, relations = import_dictionary(spark, base_dir, scratch_dir(spark, "import"))
    return relations


def load_dictionary(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Load the tables into clean ones that keep every constraint of the schema.

    Sound rows go to ``out_dir/clean/TABLE``, all others with their reason to
    ``out_dir/quarantine/TABLE``.  Returns ``source_table, row_id, reason`` of
    every distinct row; the reason of a loaded row is null.
    """
    tables, report = _tables(spark, base_dir), None
    for name in CHECKED_TABLES:  # entries come first: the others refer to them
        judged = integrity.judge_rows(tables[name], name)
        if name in ("dict_relations", "dict_comments"):
            judged = integrity.judge_references(judged, spark.read.parquet(f"{out_dir}/clean/dict_entries"))
        if name in ("dict_entries", "dict_relations"):
            judged = integrity.judge_duplicates(judged, ["guid"] if name == "dict_entries" else ["from_id", "to_id"])
        judged = reliable_checkpoint(judged)
        write_versions(f"{out_dir}/clean", **{name: judged.where(F.col("reason").isNull()).drop("reason")})
        write_versions(f"{out_dir}/quarantine", **{name: judged.where(F.col("reason").isNotNull())})
        rows = judged.select(F.lit(name).alias("source_table"), F.col(judged.columns[0]).cast("long").alias("row_id"), "reason")
        report = rows if report is None else report.unionByName(rows)
    return report


def load_dictionary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Say of every row of the exported dictionary whether it was loaded, and if not, why."""
    return load_dictionary(spark, base_dir, scratch_dir(spark, "load-dictionary"))

"""Laws of the maintenance jobs whose exact output is open (ids, guids, times)."""

import re

from pyspark.sql import functions as F

from kosha.operators import integrity
from kosha.plans import maintenance
from kosha.sources.tables import read_table, with_added

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_apply_defaults(spark, sf001):
    out = maintenance.apply_defaults_job(spark, sf001)
    rows = out.collect()
    bare = read_table(spark, sf001, "dict_entries").select("id", "content", "lang").distinct().count()
    assert len(rows) == bare
    assert len({r.guid for r in rows}) == len(rows) and all(UUID4.match(r.guid) for r in rows)
    assert len({r.created_at for r in rows}) == 1 and all(r.created_at == r.updated_at for r in rows)
    assert all(r.status == "enabled" and r.tokens == [] and r.notes == "" and float(r.weight) == 0 for r in rows)
    again = out.collect()
    assert sorted(r.guid for r in again) == sorted(r.guid for r in rows)


def test_present_null_is_kept(spark):
    rows = spark.createDataFrame([(1, "x", "english", None)], "id bigint, content string, lang string, status string")
    out = integrity.apply_defaults(rows).first()
    assert out.status is None and out.initial == ""


def test_assign_ids(spark, sf001):
    ids = maintenance.assign_ids_job(spark, sf001).collect()
    top = read_table(spark, sf001, "dict_entries").agg(F.max("id")).first()[0]
    n = read_table(spark, sf001, "source_records").select("id").distinct().count()
    assert sorted(r.id for r in ids) == list(range(top + 1, top + 1 + n))
    assert len({r.source_id for r in ids}) == n


def test_import_laws(spark, sf001):
    entries = maintenance.import_entries_job(spark, sf001).collect()
    relations = maintenance.import_relations_job(spark, sf001).collect()
    top = read_table(spark, sf001, "dict_entries").agg(F.max("id")).first()[0]
    ids = {r.id for r in entries}
    assert len(ids) == len(entries) and min(ids) > top
    assert {r.from_id for r in relations} <= ids and {r.to_id for r in relations} <= ids
    assert len({(r.from_id, r.to_id) for r in relations}) == len(relations)
    records = read_table(spark, sf001, "source_records").dropDuplicates(["id"])
    assert sum(1 for r in entries if r.source_kind == "head") == records.count()
    n_defs = records.select(F.explode("defs.id").alias("d")).where("d is not null").distinct().count()
    assert sum(1 for r in entries if r.source_kind == "def") == n_defs


def test_cascade_cases(spark):
    # Tables made up for the test.
    entries = spark.createDataFrame([(1,), (2,), (10,), (11,)], "id bigint")
    relations = spark.createDataFrame(
        [(100, 1, 10), (101, 2, 11), (103, 2, 10), (104, 1, None), (104, 1, None)], "id bigint, from_id bigint, to_id bigint"
    )
    comments = spark.createDataFrame([(7, 10, None), (8, 1, 2)], "id bigint, from_id bigint, to_id bigint")
    doomed = spark.createDataFrame([(10,), (99,)], "id bigint")
    removed, e, r, c = integrity.cascade_delete(entries, relations, comments, doomed)
    assert sorted(tuple(x) for x in removed.collect()) == [
        ("dict_comments", 7), ("dict_entries", 10), ("dict_relations", 100), ("dict_relations", 103)
    ]
    assert sorted(x.id for x in r.collect()) == [101, 104, 104]
    mapping = spark.createDataFrame([(10, 20)], "old_id bigint, new_id bigint")
    changes, e2, r2, c2 = integrity.cascade_rekey(entries, relations, comments, mapping)
    assert sorted(tuple(x) for x in changes.collect()) == [
        ("dict_comments", 7, "from_id", 10, 20),
        ("dict_entries", 10, "id", 10, 20),
        ("dict_relations", 100, "to_id", 10, 20),
        ("dict_relations", 103, "to_id", 10, 20),
    ]
    assert sorted((x.id, x.to_id) for x in r2.collect() if x.to_id) == [(100, 20), (101, 11), (103, 20)]


def test_check_cases(spark):
    # Rows made up for the test, each breaking a known rule.
    entries = spark.createDataFrame(
        [(1, "g", "", "english", "archived"), (2, "g", "x", "", "Enabled"), (2, "h", "x", "", "Enabled")],
        "id bigint, guid string, content string, lang string, status string",
    )
    full = integrity.apply_defaults(entries)
    rules = {(r.row_id, r.rule) for r in integrity.check_rows({"dict_entries": full}).collect()}
    assert rules == {(1, "content_empty"), (1, "status_invalid"), (2, "lang_empty"), (2, "status_invalid")}
    dup = {(r.key_name, r.key_value, r.rows) for r in integrity.check_unique({"dict_entries": full}).collect()}
    assert dup == {("id", "2", 2), ("guid", "g", 2)}
    rel = spark.createDataFrame(
        [(100, 1, 10), (101, 1, 10), (102, 1, None), (103, 1, None), (104, 1, 99)], "id bigint, from_id bigint, to_id bigint"
    )
    pairs = {(r.key_name, r.key_value) for r in integrity.duplicate_keys(rel, "dict_relations", ["from_id", "to_id"], "from_id,to_id").collect()}
    assert pairs == {("from_id,to_id", "1,10")}
    ents = spark.createDataFrame([(1,), (10,)], "id bigint")
    refs = [tuple(r) for r in integrity.check_references(ents, {"dict_relations": rel}).collect()]
    assert refs == [("dict_relations", "to_id", 104, 99)]


def test_import_stores_only_new_rows(spark, sf0001, tmp_path):
    entries, relations = maintenance.import_dictionary(spark, sf0001, str(tmp_path / "run"))
    for name, new in (("dict_entries", entries), ("dict_relations", relations)):
        added = spark.read.parquet(str(tmp_path / "run" / "added" / name))
        old = read_table(spark, sf0001, name)
        assert {r.id for r in added.select("id").collect()} == {r.id for r in new.select("id").collect()}
        assert with_added(old, added).count() == old.count() + new.count()

"""Loading the dictionary into clean tables, with the rows that break a constraint set apart."""

from kosha.operators import integrity
from kosha.plans.maintenance import CHECKED_TABLES, load_dictionary


def test_loaded_tables_keep_every_constraint(spark, sf001, tmp_path):
    report = load_dictionary(spark, sf001, str(tmp_path))
    clean = {name: spark.read.parquet(f"{tmp_path}/clean/{name}") for name in CHECKED_TABLES}
    assert integrity.check_rows(clean).isEmpty()
    assert integrity.check_unique(clean).isEmpty()
    missing = integrity.check_references(clean["dict_entries"], clean)
    assert missing.where("source_table <> 'sense_vectors'").isEmpty()
    for name in CHECKED_TABLES:
        rows = report.where(report.source_table == name)
        assert clean[name].count() == rows.where("reason is null").count()
        assert spark.read.parquet(f"{tmp_path}/quarantine/{name}").count() == rows.where("reason is not null").count()


def test_reasons_of_relations(spark):
    entries = spark.createDataFrame([(1,), (2,)], "id long")
    rows = [(1, 1, 2, None), (2, 1, 2, None), (3, 1, 7, None), (4, 1, None, None), (5, 1, None, None), (0, 1, 2, "row")]
    judged = spark.createDataFrame(rows, "id long, from_id long, to_id long, reason string")
    judged = integrity.judge_duplicates(integrity.judge_references(judged, entries), ["from_id", "to_id"])
    found = {row.id: row.reason for row in judged.collect()}
    assert found == {0: "row", 1: None, 2: "duplicate", 3: "reference", 4: None, 5: None}

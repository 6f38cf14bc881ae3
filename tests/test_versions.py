"""Cascades rewrite only the files they touch, and give what a whole rewrite gives."""

from pyspark.sql import functions as F

from kosha.operators import integrity
from kosha.plans.maintenance import purge_entries, rekey_entries
from kosha.session import scratch_dir
from kosha.sources.tables import read_table
from kosha.sources.versions import listed_files, read_version

TABLES = ("dict_entries", "dict_relations", "dict_comments")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_only_touched_files_are_rewritten(spark, sf001):
    base = scratch_dir(spark, "with a space")
    tables = {name: read_table(spark, sf001, name) for name in TABLES}
    for name, table in tables.items():
        table.repartitionByRange(12, "id").write.parquet(f"{base}/{name}.parquet")
    entry = tables["dict_relations"].where("from_id > 5").agg(F.min("from_id")).first()[0]
    doomed = spark.createDataFrame([(entry,), (None,), (-1,)], "id long")
    mapping = spark.createDataFrame([(entry, 10**12)], "old_id long, new_id long")
    cases = [(purge_entries, integrity.cascade_delete, doomed), (rekey_entries, integrity.cascade_rekey, mapping)]
    for job, whole, wanted in cases:
        out = scratch_dir(spark, "versions")
        report, *expected = whole(*tables.values(), wanted)
        assert rows(job(spark, base, wanted, out)) == rows(report)
        for (name, table), new in zip(tables.items(), expected):
            version = read_version(spark, f"{out}/{name}", table.schema)
            assert rows(version) == rows(new)
            old = listed_files(read_table(spark, base, name))
            assert len(old - listed_files(version)) <= 4 < len(old)


def test_nothing_to_change(spark, sf001):
    out = scratch_dir(spark, "versions")
    nothing = spark.createDataFrame([], "id long")
    assert purge_entries(spark, sf001, nothing, out).count() == 0
    table = read_table(spark, sf001, "dict_comments")
    assert rows(read_version(spark, f"{out}/dict_comments", table.schema)) == rows(table)

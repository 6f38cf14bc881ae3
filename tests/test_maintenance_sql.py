import pytest

from compare import assert_same_rows, duckdb_over
from kosha.plans import build, expected, maintenance

JOBS = [
    ("check_rows", maintenance.check_rows_job, expected.CHECK_ROWS),
    ("check_unique", maintenance.check_unique_job, expected.CHECK_UNIQUE),
    ("check_references", maintenance.check_references_job, expected.CHECK_REFERENCES),
    ("cascade_delete", maintenance.cascade_delete_job, expected.CASCADE_DELETE),
    ("cascade_rekey", maintenance.cascade_rekey_job, expected.CASCADE_REKEY),
    ("snapshot_entries", maintenance.snapshot_entries_job, expected.SNAPSHOT_ENTRIES),
    ("load_dictionary", maintenance.load_dictionary_job, expected.LOAD_DICTIONARY),
    ("load_vector_dumps", build.load_vector_dumps_job, expected.LOAD_VECTOR_DUMPS),
    ("exact_topk", build.exact_topk_job, expected.EXACT_TOPK),
    ("estimate_embedding_cost", build.estimate_embedding_cost_job, expected.ESTIMATE_EMBEDDING_COST),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, scale, name, job, sql):
    from conftest import data_dir

    base = data_dir(scale)
    assert_same_rows(job(spark, base), duckdb_over(base), sql)

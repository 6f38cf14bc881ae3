import pytest

from compare import assert_same_rows, duckdb_over
from kosha.plans import expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_blocked_path_matches_sql(spark, scale):
    from conftest import data_dir
    from kosha.operators.similarity import SearchConfig, knn_join
    from kosha.sources.tables import read_table

    base = data_dir(scale)
    cfg = SearchConfig(path="blocked", probes_per_block=3, vectors_per_block=40)
    hits = knn_join(read_table(spark, base, "probe_vectors"), read_table(spark, base, "sense_vectors"), cfg)
    assert_same_rows(hits, duckdb_over(base), expected.KNN_JOIN)

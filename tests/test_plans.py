"""Plan shapes: JVM-only cleaning, limited windows, pruned scans, single model calls."""
from kosha.operators.similarity import knn_join
from kosha.operators.text import clean_definitions
from kosha.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_stays_in_the_jvm(spark, sf001):
    plan = _plan(clean_definitions(read_table(spark, sf001, "dict_entries")))
    assert "EvalPython" not in plan and "MapInArrow" not in plan
    assert "EqualTo(lang,english)" in plan  # the language filter reaches the scan


def test_knn_uses_a_partial_window_limit_and_prunes_columns(spark, sf001):
    df = knn_join(read_table(spark, sf001, "probe_vectors"), read_table(spark, sf001, "sense_vectors"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
    assert "ReadSchema: struct<id:bigint,entry_id:bigint,embedding:array<float>>" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

"""Hand-worked cases of input that the regular tables rarely hold."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kosha.functions.text import prefix_key
from kosha.operators.metrics import latency_histogram
from kosha.operators.similarity import SearchConfig, knn_join, select_candidates

VECTORS = "id long, entry_id long, embedding array<float>"
PROBES = "query_id long, embedding array<float>"


def test_case_variants_share_a_prefix_key(spark):
    rows = spark.createDataFrame([("σασ",), ("ΣΑΣ",), ("İzmir",), ("izmir",), ("x" * 60,)], "text string")
    keys = [r[0] for r in rows.select(prefix_key(F.col("text"))).collect()]
    assert keys[0] == keys[1] and keys[2] == keys[3] and keys[4] == "x" * 49


def test_histogram_counts_infinite_seconds(spark):
    rows = spark.createDataFrame([("a", 0.5), ("a", math.inf), ("b", 0.25), ("b", None)], "metric string, seconds double")
    totals = {r.metric: r.total_seconds for r in latency_histogram(rows).collect()}
    assert totals == {"a": math.inf, "b": 0.25}


def test_vectors_with_nan_hide_no_valid_hit(spark):
    good = [(i, i, [1.0, float(i)]) for i in range(30)]
    bad = [(100 + i, 0, [float("nan"), 1.0]) for i in range(12)] + [(200, 0, [float("inf"), 1.0])]
    probes = spark.createDataFrame([(1, [1.0, 0.0]), (2, [float("nan"), 0.0])], PROBES)
    hits = knn_join(probes, spark.createDataFrame(good + bad, VECTORS).coalesce(1), SearchConfig(dim=2, k=10)).collect()
    assert sorted((h.query_id, h.embedding_id) for h in hits) == [(1, i) for i in range(10)]


def test_each_slice_keeps_k_of_many_equal_vectors():
    vectors = np.tile([1.0, 2.0], (5000, 1))
    found, probes, _ = select_candidates(np.array([[1.0, 2.0], [2.0, 1.0]]), vectors, 10, order=np.arange(5000)[::-1])
    assert np.bincount(probes).tolist() == [10, 10] and set(found) == set(range(4990, 5000))


@pytest.mark.parametrize("path", ["broadcast", "blocked"])
def test_equal_vectors_are_ranked_by_id(spark, path):
    rows = spark.range(3000).select("id", F.col("id").alias("entry_id"), F.array(F.lit(1.0), F.lit(1.0)).cast("array<float>").alias("embedding"))
    probes = spark.createDataFrame([(1, [1.0, 0.0])], PROBES)
    cfg = SearchConfig(dim=2, k=10, path=path, vectors_per_block=500)
    hits = knn_join(probes, rows.repartition(5), cfg).orderBy("hit_rank").collect()
    assert [h.embedding_id for h in hits] == list(range(10))

"""Work and memory of searches that many probes, requests or texts share."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from kosha.operators.similarity import SearchConfig, _blocked_kernel

ENTRIES = "id long, content string, lang string, phones array<string>, guid string"
RELATIONS = "id long, from_id long, to_id long, types array<string>"


def one_headword(spark, definitions):
    """Headword 0 with definitions 1, 2, ... through relations 101, 102, ..."""
    entries = [(i, f"entry {i}", "english", [], f"g{i}") for i in range(definitions + 1)]
    relations = [(100 + i, 0, i, ["noun"]) for i in range(1, definitions + 1)]
    return spark.createDataFrame(entries, ENTRIES), spark.createDataFrame(relations, RELATIONS)


def test_a_block_of_vectors_is_scored_in_little_memory():
    rng = np.random.default_rng(0)

    def table(key):
        values = pa.array(rng.standard_normal(10_000 * 384).astype(np.float32))
        vectors = pa.FixedSizeListArray.from_arrays(values, 384).cast(pa.list_(pa.float32()))
        return pa.table({key: np.arange(10_000), "embedding": vectors})

    schema = T.StructType().add("query_id", "long").add("id", "long").add("relatedness", "double")
    probes, vectors = table("query_id"), table("id")
    tracemalloc.start()
    found = _blocked_kernel(["id"], schema, SearchConfig())(probes, vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 100_000
    assert peak < 100 << 20, peak

"""Embedding models, sampling, pricing, dumps and the text search path."""

import datetime
import os
import sys
import tempfile

import numpy as np
import pytest
from pyspark import cloudpickle
from kosha.operators.embed import  sample_fragments
from kosha.operators.text import clean_definitions
from kosha.sources.tables import read_table
from kosha.sources.vector_dumps import dump_name, load_vector_dumps, read_vector_dump, write_vector_dump

# The made-up models below are shipped to the workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_sample_is_exact_and_repeatable(spark, sf001):
    frags = clean_definitions(read_table(spark, sf001, "dict_entries"))
    total = frags.count()
    a = sample_fragments(frags, 100, seed=3).select("id", "pos").collect()
    b = sample_fragments(frags, 100, seed=3).select("id", "pos").collect()
    c = sample_fragments(frags, 100, seed=4).select("id", "pos").collect()
    assert len(a) == 100 and len(set(a)) == 100 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert sample_fragments(frags, total + 50).count() == total
    assert sample_fragments(frags, 0).count() == total


def test_dump_round_trip_is_exact(spark):
    rng = np.random.default_rng(5)
    vecs = (rng.standard_normal((40, 384)) * 10.0 ** rng.integers(-8, 3, (40, 1))).astype(np.float32)
    awkward = ["end ", " lead", "", 'say "hi"', "back\\slash", "a, b; c", "tab\there", "ಪದ"]
    rows = [(i, [float(x) for x in v], awkward[i % len(awkward)] + f" {i}" * (i % 2)) for i, v in enumerate(vecs)]
    df = spark.createDataFrame(rows, "id bigint, embedding array<float>, content string")
    path = os.path.join(tempfile.mkdtemp(prefix="dump-"), dump_name("local::hash-384", datetime.date(2026, 3, 5)))
    assert path.endswith("vectors-local--hash-384-05-Mar-2026.csv")
    write_vector_dump(df, path, with_content=True)
    loaded, quarantine = load_vector_dumps(read_vector_dump(spark, path), spark.createDataFrame([(7,)], "id bigint"))
    got = {r.entry_id: (r.embedding, r.content) for r in loaded.collect()}
    assert quarantine.count() == 0 and len(got) == 40
    for i, v, c in rows:
        assert got[i][0] == v and got[i][1] == c
    assert sorted(r.id for r in loaded.collect()) == list(range(8, 48))


def test_dump_rules(spark):
    # Dump lines made up for the test, most of them deliberately malformed.
    good = "[" + ", ".join(["0.5"] * 383 + ["-1e-05"]) + "]"
    cases = [
        ("f", 2, " 12", good, None),  # leading space in the id is trimmed
        ("f", 3, "", good, None),  # no entry id
        ("f", 4, "7", "", None),  # no vector
        ("f", 5, "x", good, "id_format"),
        ("f", 6, "8", good.replace("0.5", "nan", 1), "embedding_format"),
        ("f", 7, "8", "(" + good[1:-1] + ")", "embedding_format"),
        ("f", 8, "8", good[:-1], "embedding_format"),
        ("f", 9, "8", "[" + ", ".join(["1"] * 383) + "]", "embedding_length"),
        ("f", 10, "8", good.replace("0.5", "inf", 1), "embedding_format"),
    ]
    df = spark.createDataFrame([c[:4] + (None,) for c in cases], "file string, line bigint, id string, embedding string, content string")
    loaded, quarantine = load_vector_dumps(df, spark.createDataFrame([(100,)], "id bigint"))
    rules = {r.line: r.rule for r in quarantine.collect()}
    assert rules == {c[1]: c[4] for c in cases if c[4]}
    acc = {r.line: r for r in loaded.collect()}
    assert sorted(acc) == [2, 3, 4] and [acc[k].id for k in (2, 3, 4)] == [101, 102, 103]
    assert acc[2].entry_id == 12 and acc[3].entry_id is None and acc[4].embedding is None
    assert acc[2].embedding[-1] == np.float32(-1e-05)


class _Model:
    """Made-up local model for the test."""

    def encode(self, texts):
        return np.asarray([[len(t), 1.0, 0.0] for t in texts], dtype=np.float32)

    def count_tokens(self, texts):
        return [len(t) for t in texts]


def _load_model():
    return _Model()

"""Hand-worked search cases and properties of the search operators."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from kosha.operators.ranking import ordinal_within
from kosha.operators.similarity import SearchConfig, knn_join
from kosha.sources.tables import Dictionary

DIM = 2
ENTRIES = "id bigint, content string, lang string, phones array<string>, guid string, status string"
RELATIONS = "id bigint, from_id bigint, to_id bigint, types array<string>"
VECTORS = "id bigint, entry_id bigint, embedding array<float>"


@pytest.fixture(scope="module")
def small_dictionary(spark):
    # A small dictionary made up for the test, with hand-worked expected results.
    entries = spark.createDataFrame(
        [
            (1, "ಕಿವಿ", "kannada", ["kivi"], "g1", "enabled"),
            (2, "ಕೇಳು", "kannada", ["kēḷu", "kelu"], "g2", "enabled"),
            (10, "ear; organ of hearing.", "english", [], "g10", "enabled"),
            (11, "to hear", "english", [], "g11", "disabled"),
            (12, "a handle", "english", [], "g12", "enabled"),
            (13, "unlinked", "english", [], "g13", "enabled"),
            (13, "unlinked", "english", [], "g13", "enabled"),  # exported twice
        ],
        ENTRIES,
    )
    relations = spark.createDataFrame(
        [
            (100, 1, 10, ["noun"]),
            (101, 2, 11, ["verb"]),
            (102, 1, 12, ["noun"]),
            (103, 2, 10, ["noun", "fig"]),
            (103, 2, 10, ["noun", "fig"]),  # exported twice
            (104, None, 10, ["noun"]),
            (105, 2, 99, ["noun"]),  # points at a deleted entry
        ],
        RELATIONS,
    )
    vectors = spark.createDataFrame(
        [
            (1, 10, [1.0, 0.0]),
            (2, 11, [4.0, 3.0]),
            (3, 10, [3.0, 4.0]),
            (4, 13, [5.0, 12.0]),
            (5, 12, [0.0, 1.0]),
            (6, 12, [0.0, 0.0]),
            (7, None, None),
            (8, 12, [1.0, 2.0, 3.0]),
        ],
        VECTORS,
    )
    return Dictionary(entries=entries, relations=relations, vectors=vectors)


def _probe(spark, vec=(2.0, 0.0)):
    return spark.createDataFrame([(7, list(vec))], "query_id bigint, embedding array<float>")


def _as_lists(nested):
    out = []
    for r in sorted(nested.collect(), key=lambda r: r.entry_rank):
        out.append((r.id, [(x.id, round(x.relatedness, 6)) for x in r.relations]))
    return out


CFG = SearchConfig(k=4, dim=DIM)


def test_hits_count_vectors_not_definitions(spark, small_dictionary):
    hits = knn_join(_probe(spark), small_dictionary.vectors, CFG).orderBy("hit_rank").collect()
    assert [h.embedding_id for h in hits] == [1, 2, 3, 4]
    assert [round(h.relatedness, 6) for h in hits] == [1.0, 0.8, 0.6, round(5 / 13, 6)]


def test_copies_tie_and_break_by_id(spark):
    vectors = spark.createDataFrame(
        [(9, 1, [0.3, 0.7]), (3, 2, [0.3, 0.7]), (5, 3, [0.7, 0.3])], VECTORS
    )
    probe = spark.createDataFrame([(1, [0.3, 0.7])], "query_id bigint, embedding array<float>")
    hits = knn_join(probe, vectors, SearchConfig(k=2, dim=DIM)).orderBy("hit_rank").collect()
    assert [h.embedding_id for h in hits] == [3, 9]
    assert hits[0].relatedness == hits[1].relatedness


def test_ordinal_within_matches_window(spark):
    rows = [(k % 3 if k % 5 else 0, f"w{(k * 7919) % 101:03d}", k) for k in range(400)]
    df = spark.createDataFrame(rows, "g int, word string, id int")
    got = ordinal_within(df, ["g"], [F.col("word").asc(), F.col("id").asc()], "n", num_partitions=7)
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(members, start=1):
            want[r[2]] = i
    assert {r.id: r.n for r in got.collect()} == want
    assert math.isclose(len(want), 400)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a.csv", "b.csv", "c.csv"]), st.integers(0, 5000)), min_size=1, max_size=300, unique=True),
    st.sampled_from([1, 7, 64, 1 << 16]),
)
def test_bucket_numbering_matches_a_sort(spark, rows, width):
    from kosha.operators.ranking import ordinal_by_buckets

    df = spark.createDataFrame(rows, "file string, line bigint")
    got = {(r.file, r.line): r.n for r in ordinal_by_buckets(df, ["file"], "line", "n", bucket_width=width).collect()}
    want = {key: i for i, key in enumerate(sorted(rows), start=1)}
    assert got == want

"""Shared passages: made-up texts with known copies, and chains against brute force."""

import itertools
import random

import numpy as np
import pyarrow as pa

from kosha.llm import passages
from kosha.llm.passages import FEW, GAP_COST, align, chain_matches, equal_between, shared_passages

SCHEMA = "doc_id long, text string, at string"


def words(draw, count):
    return [f"w{draw.randrange(10**6)}" for _ in range(count)]


def test_finds_exact_and_edited_passages(spark):
    draw = random.Random(8)
    passage, other = words(draw, 60), words(draw, 200)
    edited = [w if i % 15 else "changed" for i, w in enumerate(other)]
    rows = [
        (1, words(draw, 300) + passage + words(draw, 40)),
        (2, passage),
        (3, words(draw, 7) + passage + words(draw, 3000)),
        (4, other),
        (5, words(draw, 90) + edited + words(draw, 90)),
        (6, words(draw, 500)),
        (7, passage[:30] + words(draw, 100)),
    ]
    rows = [(i, " ".join(w), None) for i, w in rows] + [(8, None, "x"), (9, "", "x"), (None, " ".join(passage), "x"), (3, rows and " ".join(rows[2][1]), "x")]
    found = {(r.doc_id, r.source_doc_id, r.start_word, r.n_words, r.source_start_word) for r in shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {f for f in found if f[0] != 5} == {(2, 1, 0, 60, 300), (3, 1, 7, 60, 300)}
    (copy,) = (f for f in found if f[0] == 5)
    assert copy[1] == 4 and 90 <= copy[2] <= 92 and copy[3] >= 195


def found_in(spark, rows):
    docs = spark.createDataFrame([(i, " ".join(w), None) for i, w in rows], SCHEMA)
    return {(r.doc_id, r.source_doc_id, r.start_word, r.n_words) for r in shared_passages(docs).collect()}


def test_halves_in_smaller_documents_hide_no_passage(spark):
    """Also where each half stands in many documents, so that all its seeds are common."""
    draw = random.Random(5)
    for copies in (1, FEW + 4):
        passage = words(draw, 60)
        rows = [(i, words(draw, 20) + (passage[:30] if i % 2 else passage[30:]) + words(draw, 20)) for i in range(2 * copies)]
        rows += [(100, words(draw, 9) + passage + words(draw, 9)), (101, words(draw, 5) + passage)]
        assert found_in(spark, rows) == {(101, 100, 5, 60)}


def test_edits_in_common_text_hide_no_passage(spark):
    """A passage whose halves stand in 20 other documents each, with one word in eight changed."""
    draw, rows, number = random.Random(9), [], 0
    for case in range(100):
        passage = words(draw, 60)
        halves = [passage[:30], passage[30:]]
        rows += [(number + i, words(draw, 20) + halves[i % 2] + words(draw, 20)) for i in range(40)]
        edited = [w if n % 8 != case % 8 else "changed" for n, w in enumerate(passage)]
        rows += [(number + 40, words(draw, 30) + passage + words(draw, 9)), (number + 41, words(draw, 20) + edited + words(draw, 9))]
        number += 100
    pairs = {f[:2] for f in found_in(spark, rows)}
    assert sum((100 * case + 41, 100 * case + 40) in pairs for case in range(100)) >= 85


def test_exact_copies_have_one_row_each(spark):
    draw = random.Random(10)
    passage = words(draw, 80)
    text = words(draw, 20) + passage
    rows = [(1, passage), (5, text), (6, text), (7, text), (8, ["short"]), (9, ["short"])]
    assert found_in(spark, rows) == {(5, 1, 20, 80), (6, 5, 0, 100), (7, 5, 0, 100)}


def test_short_passages_are_found_whatever_their_seeds(spark):
    """Fifty words each, exact or with one word in eight changed."""
    draw, rows = random.Random(6), []
    for i in range(300):
        passage = words(draw, 50)
        edited = [w if n % 8 != 4 else "changed" for n, w in enumerate(passage)]
        rows += [(3 * i, words(draw, 40) + passage + words(draw, 40)), (3 * i + 1, words(draw, 30) + passage + words(draw, 30))]
        rows += [(3 * i + 2, words(draw, 30) + ["start"] + edited + words(draw, 30))]
    pairs = {f[:2] for f in found_in(spark, rows)}
    assert sum((3 * i + 1, 3 * i) in pairs for i in range(300)) == 300
    assert sum((3 * i + 2, 3 * i) in pairs for i in range(300)) >= 285


def test_every_copy_within_a_document_is_found(spark):
    draw = random.Random(7)
    passage = words(draw, 400)
    long = words(draw, 10) + passage + words(draw, 30) + passage + words(draw, 100) + passage[:80]
    assert found_in(spark, [(1, passage), (2, long)]) == {(2, 1, 10, 400), (2, 1, 440, 400), (2, 1, 940, 80)}


def test_empty_table(spark):
    assert shared_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_best_chain_equals_brute_force():
    draw = random.Random(2)
    for _ in range(60):
        at = draw.sample(range(30), 7)
        source_at = draw.sample(range(30), 7)

        def worth(chain):
            steps = list(zip(chain, chain[1:]))
            if any(at[a] >= at[b] or source_at[a] >= source_at[b] for a, b in steps):
                return -1
            return len(chain) - GAP_COST * sum(at[b] - at[a] + source_at[b] - source_at[a] for a, b in steps) / 2

        order = sorted(range(7), key=lambda i: at[i])
        best = max(worth(c) for n in range(1, 8) for c in itertools.combinations(order, n))
        found = max((worth(c) for c in chain_matches(at, source_at)), default=1)
        assert abs(found - best) < 1e-9


def test_alignment_extends_to_the_edges():
    own, source = np.arange(100), np.concatenate((np.full(9, 500), np.arange(10, 80), np.full(9, 600)))
    assert align(own, source, [30, 50], [29, 49], equal_between(own, source, [30, 50], [29, 49])) == (10, 70, 9, 70, 1.0)


def test_short_matches_are_not_aligned_one_by_one(spark, monkeypatch):
    calls = []

    def counted(*args):
        calls.append(args)
        return find_passages(*args)

    find_passages = passages.find_passages
    monkeypatch.setattr(passages, "find_passages", counted)
    rng = np.random.default_rng(0)
    own = rng.integers(0, 1 << 32, (300, 192), dtype=np.uint32)
    source = rng.integers(0, 1 << 32, (300, 192), dtype=np.uint32)
    source[:, 90:103] = own[:, 70:83]
    source[7, 50:180] = own[7, 30:160]
    first = pa.array([2] * 300, pa.int32())
    chain = pa.list_(pa.struct([("at", pa.list_(pa.int32())), ("source_at", pa.list_(pa.int32()))]))
    chains = pa.array([[{"at": [128 + 72], "source_at": [128 + 92]}]] * 300, chain)
    words = [pa.array([row.tobytes() for row in side], pa.binary()) for side in (own, source)]
    found = passages._aligner(50, 0.8).func(words[0], first, words[1], first, chains).to_pylist()
    assert [i for i, row in enumerate(found) if row] == [7] and len(calls) == 1
    assert found[7] == [
        {"start_word": 158, "n_words": 130, "source_start_word": 178, "source_n_words": 130, "identity": 1.0}
    ]

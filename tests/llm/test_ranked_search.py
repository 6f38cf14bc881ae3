"""Ranked search against a plain version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from kosha.llm.ranked_search import ImpactLists, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string, terms int", "item_id long, text string, rank int"


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), term) for term in TERM.findall(text or "")]


def plain_ranking(docs, items, limit=20):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text, *_ in docs if terms_of(text)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    held, rows = Counter(term for _, c in counts for term in c), []
    for item_id, text, *_ in items:
        scored = []
        for doc_id, c in counts:
            length, score = 75 + 25 * c.total() * n_docs // n_terms, 0
            for term in terms_of(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * length))
            scored.append((-score, doc_id))
        best = [(doc_id, -score) for score, doc_id in sorted(scored) if score][:limit]
        rows += [(item_id, rank, *row) for rank, row in enumerate(best, 1)]
    return rows


def test_equals_plain_scores(spark):
    draw = random.Random(4)
    vocabulary = [draw.choice(["w", "É", "ಕ", "Q"]) + str(int(draw.expovariate(0.02))) for _ in range(900)]

    def text(size):
        return draw.choice([" ", ", ", "\n", "-"]).join(draw.choices(vocabulary, k=size))

    docs = [(i, text(draw.choice([1, 5, 40, 300])), "x", 1) for i in range(400)]
    docs += [(i + 1000, docs[7][1], None, None) for i in range(60)] + [(2000, None, "x", 1), (2001, " -- ", "x", 1), (2002, text(60_000), "x", 1)]
    items = [(i, text(draw.choice([1, 12, 50])), 1) for i in range(30)] + [(50, None, 1), (51, "", 1), (52, "nowhere", 1), (53, docs[7][1], 1)]
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS))
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, items))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "", 1), (1, "a b", "", 1), (None, "a", "", 1), (3, "c d", "", 1), (4, "e", "", 1)], DOCS)
    items = spark.createDataFrame([(1, "b", 1), (1, "b", 1), (1, "c", 1), (None, "a", 1)], ITEMS)
    assert [(r.item_id, r.rank, r.doc_id) for r in rank_documents(docs, items).orderBy("rank").collect()] == [(1, 1, 3), (1, 2, 1), (1, 3, 1)]
    assert rank_documents(docs.limit(0), items).collect() == rank_documents(docs, items.limit(0)).collect() == []


def test_search_stops_early_and_keeps_the_best():
    draw = np.random.default_rng(1)
    rows, terms = np.divmod(np.flatnonzero(draw.random(50_000 * 4) < 0.6), 4)
    impacts = np.floor(draw.pareto(1.0, len(rows)) * 100).astype(np.int64) + 1
    lists, repeats = ImpactLists(rows, terms, impacts, 4), np.array([1, 2, 1, 1])
    scores = np.bincount(rows, weights=impacts * repeats[terms], minlength=50_000).astype(np.int64)
    met, found = lists.search(np.arange(4), repeats, 10)
    assert sorted(found)[-10:] == sorted(scores)[-10:] and (scores[met] == found).all() and len(met) < 5_000

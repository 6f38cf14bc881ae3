"""Benchmark items planted in made-up documents, against exact shingle containment."""

import random

from kosha.llm.decontamination import find_leaks


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_finds_every_contained_item(spark):
    draw = random.Random(5)
    text = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    items = [(i, text(draw.choice([3, 5, 7, 12, 30, 60, 200]))) for i in range(150)]
    docs = []
    for i in range(300):
        words = text(draw.choice([0, 4, 50, 3000]))
        for _ in range(draw.randrange(3)):
            planted = list(draw.choice(items)[1])
            if draw.random() < 0.3:
                planted[draw.randrange(len(planted))] = "edit"
            at = draw.randrange(len(words) + 1)
            words[at:at] = planted
        docs.append((i, " ".join(words).upper(), "x"))
    docs += [(None, None, "x"), (400, "", "x"), (401, docs[0][1], "x"), (0, docs[0][1], "x")]
    items = [(i, " ".join(w)) for i, w in items] + [(None, items[0][1] and " ".join(items[5][1])), (999, None), (998, "")]

    expected = set()
    for i, doc, _ in docs:
        own = shingles(doc)
        for item, wanted in items:
            wanted = shingles(wanted)
            if wanted and len(wanted & own) >= 0.8 * len(wanted):
                expected.add((i, item, round(len(wanted & own) / len(wanted), 6)))
    rows = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, leaks string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(docs) and expected
    assert {(r.doc_id, leak.item_id, round(leak.containment, 6)) for r in rows for leak in r.leaks} == expected


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, items).first().leaks == []
    assert find_leaks(docs.limit(0), items).collect() == []

"""The similarity join against a brute-force comparison of all pairs."""

import random
import re

import numpy as np

from kosha.llm.jaccard_join import close_pairs, near_copies_job, regions_for, similar_documents

SCHEMA = "doc_id long, text string, lang string"


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def brute_force(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_up_rows():
    """Made-up texts: families of copies with more and more edits, and odd rows."""
    draw = random.Random(4)
    rows = []
    for family in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([3, 12, 60, 300]))]
        for copy in range(12):
            words = list(base)
            for _ in range(draw.randrange(0, 1 + len(words) // 25 + copy % 3)):
                words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
            rows.append((len(rows) * 3 + 1, " ".join(words).upper() if copy == 5 else " \n".join(words)))
    odd = ["", None, " \t\n", "one", "ONE", "one two", "é ÉÉ", "é éé", "a" * 50_000, "b " * 30_000]
    return rows + [(10_000 + i, t) for i, t in enumerate(odd)]


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], SCHEMA)
    for width, percent in ((3, 90), (5, 80), (1, 100)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}
        assert got == brute_force(rows, width, percent)


def test_repeated_and_unnamed_rows(spark):
    text = "the same few words in every row of this table"
    rows = [(7, text), (7, text), (3, text), (None, text), (None, None), (9, None)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)
    got = sorted((str(r.doc_id), r.component_id) for r in similar_documents(docs).collect())
    assert got == [("3", 3), ("7", 3), ("7", 3), ("9", 9), ("None", None), ("None", None)]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_windows_lose_no_close_pair():
    """Splitting a large region around pivots finds what comparing all pairs finds."""
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 40, (40, 128))
    profiles = np.repeat(centres, 25, axis=0) + draw.integers(0, 2, (1000, 128))
    sizes, groups = profiles.sum(axis=1), np.arange(1000)
    apart = np.abs(profiles[:, None] - profiles[None]).sum(axis=2)
    close = 190 * apart <= 10 * (sizes[:, None] + sizes[None])
    expected = {(a, b) for a, b in zip(*np.nonzero(close)) if a < b}
    assert close_pairs(profiles, sizes, groups, 90) == expected and expected


def test_pairs_at_the_threshold_share_a_region():
    for percent in (50, 80, 90, 100):
        orders, regions = regions_for(percent)
        assert (1 - (percent / 100) ** orders) ** regions < 1e-4 and regions <= 40


def test_job_reads_every_document(spark, sf0001):
    result = near_copies_job(spark, sf0001)
    assert result.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()

"""Licence detection against a plain word-by-word count, and hand-worked notices."""

import re

from pyspark.sql import functions as F

from kosha.llm.license_rules import LICENSES, NOTICES
from kosha.llm.licenses import PHRASES, find_licenses, licenses_job

TEXTS = [
    None, "", " .,; ", "MIT License", "mit license mit-license, MIT  LICENSE!", "permit license",
    "Licensed under the Apache License, Version 2.0.", "cc by-nc 4.0 and CC-BY", "éCC BY é",
    "SPDX-License-Identifier: GPL-3.0", "This work is under the GNU General Public License, version 3.",
    "x " * 5000 + "apache license " * 300, "\x00gnu\x7fgeneral public\nlicense0", "GPLv3 code",
]


def expected(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_match_a_word_count(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in licenses_job(spark, str(tmp_path)).collect()}
    for i, text in rows:
        row = got[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == expected(text), text
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_specific_notice_hides_what_it_contains(spark):
    docs = spark.createDataFrame([(t, 1) for t in TEXTS[6:10] + TEXTS[13:]], "text string, words int")
    rows = find_licenses(docs).select(F.transform("licenses", lambda d: d["label"])).collect()
    assert [sorted(set(r[0])) for r in rows] == [["apache-2.0"], ["cc-by", "cc-by-nc-4.0"], [], ["gpl-3.0"], ["gpl"]]


def test_every_notice_holds_its_keyword():
    for _, keyword, pattern, *_ in LICENSES + NOTICES:
        for name in re.split(r"\|(?![^(]*\))", pattern):
            assert keyword in re.sub(r"\(\?:[^)]*\)\?", "", name).split(), (keyword, name)


def test_keywords_hide_no_notice(spark):
    texts = ["Licensed under CC0 1.0", "under the PSF License", "licensed under the GNU GPL"]
    rows = find_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).select(F.transform("licenses", lambda d: d["label"])).collect()
    assert [set(r[0]) for r in rows] == [{"cc0-1.0"}, {"psf"}, {"gpl"}]


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "text string")).collect() == []

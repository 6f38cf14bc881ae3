"""Toxicity and quality on held-out labels, and quality measures against plain Python."""

import re
from collections import Counter

from pyspark.sql import functions as F

from kosha.llm.labelled import is_held_out
from kosha.llm.quality_classifier import fit_quality, quality_classifier_job, score_quality
from kosha.llm.quality_rules import RULES, first_rejection, judge_quality, quality_rules_job
from kosha.llm.toxicity import fit_toxicity, score_toxicity, toxicity_job

LABELS = "doc_id long, toxic int, quality int"


def read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_toxicity_on_held_out_labels(spark, sf001):
    scored = toxicity_job(spark, sf001).join(read(spark, sf001, "labels"), "doc_id").where("held_out")
    assert scored.where("predicted <> toxic").count() <= 0.05 * scored.count()


def test_quality_on_held_out_labels(spark, sf001):
    scored = quality_classifier_job(spark, sf001).join(read(spark, sf001, "labels"), "doc_id").where(is_held_out("doc_id"))
    assert scored.where("kept <> (quality = 1)").count() <= 0.05 * scored.count()


def test_rules_keep_good_documents(spark, sf001):
    judged = quality_rules_job(spark, sf001).join(read(spark, sf001, "labels"), "doc_id")
    good, bad = judged.where("quality = 1 and not base_failed"), judged.where("quality = 0")
    assert good.where("not kept").count() <= 0.02 * good.count() and bad.where("kept").count() <= 0.05 * bad.count()


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_python(spark):
    texts = [None, "", " \n\t", "a", "a b c d e", "a a a a a a a", "x y z w v " * 3 + "q", "one # two\none # two\n\n\n three |<>", "😀 é\x0b\x0cb\x1cc\x85d", "a b c d e f a b c d e g b c d e g", "b " * 3000]
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, measures string")
    rows = judge_quality(docs).collect()
    assert [tuple(r.measures) for r in rows] == [measures(t) for t in texts]
    assert all(r.too_poor and not r.kept for r in rows[:6])


def test_order_of_rules_does_not_change_the_verdict(spark, sf0001):
    docs = read(spark, sf0001, "documents")
    forward, backward = first_rejection(F.col("text"), list(RULES)), first_rejection(F.col("text"), list(RULES)[::-1])
    assert docs.where(forward.isNull() != backward.isNull()).count() == 0


def test_models_without_labels_and_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "a", "en"), (2, "", "a", "en"), (None, "some text", None, "en"), (3, "z" * 100_000, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(3, None, None), (None, 1, 1)], LABELS)
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert len(scored) == 5 and all(0 <= row.score < 0.5 for row in scored)
    assert score_quality(docs, fit_quality(docs, labels)).where("score between 0 and 1").count() == 5
    assert score_quality(docs.limit(0), [0.0] * 6).collect() == [] and judge_quality(docs.limit(0)).collect() == []


def test_prior_draws_small_sites_to_the_mean(spark):
    rows = [(i, "word " * 40 + "x" * (i % 7), "big", "p") for i in range(60)] + [(100, "||| ### $$$ %%%", "small", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    scored = {r.doc_id: r for r in score_quality(docs, [-5.0, 0.0, 0.0, 0.0, 0.0, 3.0]).collect()}
    assert scored[100].evidence < scored[100].site_quality < scored[0].site_quality

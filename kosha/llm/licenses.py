"""Licence notices in text, by ordered signature rules.

Each rule is a regular expression with a keyword.  A rule runs only on texts
that hold its keyword.  Where one detection lies inside another of equal or
better rank, the inner one is dropped.  All work on rows is done with built-in
functions.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.llm.license_rules import signatures
from kosha.llm.matches import let, places

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PHRASE = f"(?<= )(?:{'|'.join(PHRASES)})(?= )"
FOUND = "array<struct<start: int, end: int, rank: int, label: string, confidence: double>>"
RANKS = 4


def normal_words(text: Column) -> Column:
    """A text's words in lower case (A-Z only), with one space before and after each.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def count_words(words: Column) -> Column:
    """Number of words in a part of ``normal_words`` that begins and ends with a space."""
    return F.greatest(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) - 1, F.lit(0))


def _outermost(found: Column) -> Column:
    """Drop detections inside others of equal or better rank, in one sweep.

    Sorted by start and falling end, everything that can hold a detection comes
    before it, so the farthest end seen at each rank is enough to decide.
    """
    ordered = F.transform(
        F.array_sort(F.transform(found, lambda d: F.struct(d["start"].alias("start"), (-d["end"]).alias("back"), d["rank"].alias("rank"), d["label"].alias("label"), d["confidence"].alias("confidence")))),
        lambda d: F.struct(d["start"].alias("start"), (-d["back"]).alias("end"), d["rank"].alias("rank"), d["label"].alias("label"), d["confidence"].alias("confidence")),
    )
    state = F.struct(F.array(*[F.lit(-1)] * RANKS).alias("reach"), F.array().cast(FOUND).alias("kept"))

    def step(state: Column, d: Column) -> Column:
        reach = F.transform(state["reach"], lambda end, rank: F.when(rank >= d["rank"], F.greatest(end, d["end"])).otherwise(end))
        inside = F.get(state["reach"], d["rank"]) >= d["end"]
        kept = F.when(inside, state["kept"]).otherwise(F.concat(state["kept"], F.array(d)).cast(FOUND))
        return F.struct(reach.alias("reach"), kept.alias("kept"))

    return F.aggregate(ordered, state, step, lambda state: state["kept"])


def _detections(words: Column) -> Column:
    rules = signatures()
    table = F.from_json(
        F.lit(json.dumps([rule._asdict() | {"pattern": f"(?<= )(?:{rule.pattern})(?= )"} for rule in rules])),
        "array<struct<rank: int, label: string, keyword: string, pattern: string, confidence: double>>",
    )
    # Longer ones first: "cc" would also match at the start of "cc0".
    keywords = "|".join(sorted({rule.keyword for rule in rules}, key=lambda word: (-len(word), word)))

    def matched(rule: Column) -> Column:
        return F.transform(
            places(words, rule["pattern"]),
            lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["confidence"].alias("confidence")),
        ).cast(FOUND)

    present = F.array_distinct(F.regexp_extract_all(words, F.lit(f"(?<= )(?:{keywords})(?=v?[0-9]* )"), F.lit(0)))
    found = let(present, lambda present: F.flatten(F.transform(F.filter(table, lambda rule: F.array_contains(present, rule["keyword"])), matched)))
    return F.when(words.rlike(f" (?:{keywords})(?:v?[0-9]*) "), let(found, _outermost)).otherwise(F.array().cast(FOUND))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Add ``words`` (see ``normal_words``) and ``licenses``, the notices found in them.

    Each notice has ``start`` and ``end`` (characters of ``words``), ``rank``,
    ``label`` and ``confidence``.  Null and empty texts have none.  Other columns
    pass through; columns already named like the new ones are replaced.
    """
    words = docs.withColumn("words", normal_words(F.col("text")))
    return words.withColumn("licenses", _detections(F.col("words")))


def licenses_job(spark, base_dir: str) -> DataFrame:
    """Report licence phrases and notices of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = find_licenses(docs).withColumn("phrases", places(F.col("words"), PHRASE)).withColumn("n_words", count_words(F.col("words")))
    any_phrase = F.size("phrases") > 0
    word_at = lambda place: count_words(F.substring(F.col("words"), F.lit(1), place["start"]))
    label_of = F.create_map(*(F.lit(part) for pair in PHRASES.items() for part in pair))
    base = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: label_of[p["value"]])))
    labels = F.array_sort(F.array_union(base, F.transform("licenses", lambda found: found["label"])))
    confidence = F.coalesce(F.array_max(F.transform("licenses", lambda found: found["confidence"])), F.lit(0.0))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("phrases").cast("long").alias("n_base"),
        F.when(any_phrase, word_at(F.get("phrases", F.lit(0)))).cast("long").alias("first_word"),
        F.when(any_phrase, word_at(F.element_at("phrases", -1))).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(any_phrase, F.greatest(confidence, F.lit(0.8))).otherwise(confidence).alias("score"),
    )

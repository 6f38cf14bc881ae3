"""Rule-based quality filter that asks the most useful question first.

Each rule can reject a text.  A bounded sample shows how long a rule takes and
how much it rejects; rules then run in the order of rejections per second, and
a text that one rule rejects never reaches the next.  The order changes the
time, not the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.llm.matches import let
from kosha.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def count_characters(text: Column, characters: str) -> Column:
    """Number of characters in a class such as ``A-Z``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column) -> Column:
    """Words inside a five-word window that occurs at least twice in the text.

    Windows are compared by 64-bit hashes.  Sorting brings equal ones together,
    so the work grows with n log n.
    """

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))

        def shared(ordered: Column) -> Column:
            def repeated(entry: Column, place: Column) -> Column:
                before = F.when(place > 0, F.get(ordered, place - 1)["value"])
                after = F.get(ordered, place + 1)["value"]
                return F.when(entry["value"].eqNullSafe(before) | entry["value"].eqNullSafe(after), entry["at"])

            return F.array_sort(F.array_compact(F.transform(ordered, repeated)))

        def total(starts: Column) -> Column:
            gaps = F.transform(starts, lambda at, place: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, place + 1) - at, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        return let(let(placed, shared), total)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda at: F.xxhash64(*(F.get(words, at + i) for i in range(WINDOW)))
    )
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(
        let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found)))
    )


def text_measures(text: Column) -> Column:
    """Counts that quality decisions rest on, as one struct; a null text counts as empty."""

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count_characters(full, r"#*$%&|<>").cast("long").alias("n_symbols"),
            repeated_lines(full).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    full = F.coalesce(text, F.lit(""))
    return let(words_of(full), measured)


@dataclass(frozen=True)
class Rule:
    """A named test of a text column; texts for which it holds are rejected."""

    name: str
    rejects: Callable[[Column], Column]


RULES = (
    Rule("symbols", lambda text: count_characters(text, r"#*$%&|<>") > 0.02 * F.length(text)),
    Rule("capitals", lambda text: count_characters(text, "A-Z") > 0.3 * F.length(text)),
    Rule("exclamations", lambda text: count_characters(text, "!") > 0.02 * F.length(text)),
    Rule("digits", lambda text: count_characters(text, "0-9") > 0.5 * F.length(text)),
    Rule("long words", lambda text: F.length(text) > 25 * F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]+")) + 100),
    Rule("stutter", lambda text: 40 * F.regexp_count(text, F.lit(r"(?<!\S)(\S+) \1(?!\S)")) > F.length(text)),
    Rule("repeated lines", lambda text: 10 * repeated_lines(text) > 6 * F.size(F.split(text, "\n"))),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> list[Rule]:
    """Sort rules by the share of texts they reject per second, on about ``sample_rows`` texts.

    Only the order depends on the sample, so a poor one costs time, not correctness.
    """
    spark = docs.sparkSession
    total = docs.count()
    path = scratch_dir(spark, "rule-sample")
    docs.select("text").sample(min(1.0, sample_rows / max(total, 1)), seed=1).limit(2 * sample_rows).write.parquet(path)
    sample = spark.read.parquet(path)
    worth = {}
    for rule in rules:
        rejected = sample.agg(F.count_if(rule.rejects(F.col("text"))))
        rejected.collect()  # compiles the expression
        start = time.perf_counter()
        count = rejected.first()[0]
        worth[rule.name] = count / (time.perf_counter() - start)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_rejection(text: Column, rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the text; null if none does."""
    cascade = F
    for rule in rules:
        cascade = cascade.when(rule.rejects(text), F.lit(rule.name))
    return cascade if rules else F.lit(None).cast("string")


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> DataFrame:
    """Add ``measures`` (see ``text_measures``), ``too_poor`` and ``kept``.

    ``too_poor`` holds for texts of fewer than ten words and for those of which
    more than a fifth repeats itself.  ``kept`` is false for these and for texts
    that a rule rejects.  Null and empty texts are too poor.  Other columns pass
    through; columns already named like the new ones are replaced.
    """
    ordered = order_rules(docs, rules, sample_rows)
    measured = docs.withColumn("measures", text_measures(F.col("text")))
    few = F.col("measures.n_words") < 10
    repeated = 100 * F.col("measures.n_repeat_words") > 20 * F.col("measures.n_words")
    judged = measured.withColumn("too_poor", few | repeated)
    return judged.withColumn(
        "kept", F.when(F.col("too_poor"), F.lit(False)).otherwise(first_rejection(F.col("text"), ordered).isNull())
    )


def quality_rules_job(spark, base_dir: str) -> DataFrame:
    """Measure every document and decide whether it is good enough to train on."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "measures.*", F.col("too_poor").alias("base_failed"), "kept")

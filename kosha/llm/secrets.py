"""Secrets in text: fixed formats, and strings that look random to a Markov model.

Two character models, of random strings and of ordinary identifiers and words,
are trained from labelled strings.  A long run of key-like characters is
reported when the first model explains it far better than the second.
All work on rows is done with built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.llm.matches import let, places, replace_matches

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_RUN = r"[0-9a-f]+"
# Only runs long enough to count are matched; a run is never cut, so the result is the same.
LONG_ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
LONG_HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{32,}"
KEY_LIKE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
MASK = "[REDACTED]"

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start: int, place: int, end: int, kind: string>>"
BACKOFF = 10.0  # samples that the single-character frequencies count for
_FIRST, _CODES = 33, 94


class MarkovContrast:
    """Log-likelihood ratio of each character pair, random against ordinary."""

    def __init__(self, ratios: list[float]):
        self.ratios = ratios

    def score(self, value: Column) -> Column:
        """Sum of the ratios over a string of visible ASCII characters."""
        table = F.split(F.lit(",".join(f"{r:.3f}" for r in self.ratios)), ",").cast("array<double>")
        code = lambda at: F.ascii(F.substring(value, at, F.lit(1))) - _FIRST
        pairs = F.sequence(F.lit(1), F.length(value) - 1)
        return F.when(F.length(value) < 2, F.lit(0.0)).otherwise(
            F.aggregate(pairs, F.lit(0.0), lambda total, at: total + F.get(table, code(at) * _CODES + code(at + 1)))
        )


def fit_markov_contrast(samples: DataFrame) -> MarkovContrast:
    """Train both models from strings (``value``) labelled by ``is_random``.

    Pair counts are summed over all samples; the table they end in has one
    entry per pair of visible ASCII characters.  Nulls and pairs with other
    characters are ignored.  A pair with few samples falls back to how common its
    second character is.
    """
    pairs = samples.where("length(value) > 1 and is_random is not null").select(
        F.col("is_random").cast("boolean").alias("is_random"),
        F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda at: F.substring("value", at, F.lit(2)))).alias("pair"),
    )
    counts = (
        pairs.where(F.col("pair").rlike("^[!-~]{2}$")).groupBy("pair")
        .agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
        .collect()
    )
    logs = []
    for column in ("random", "ordinary"):
        table = [[0.0] * _CODES for _ in range(_CODES)]
        for row in counts:
            table[ord(row.pair[0]) - _FIRST][ord(row.pair[1]) - _FIRST] = float(row[column])
        single = [1.0 + sum(column) for column in zip(*table)]
        single = [n / sum(single) for n in single]
        logs.append([math.log((n + BACKOFF * share) / (sum(row) + BACKOFF)) for row in table for n, share in zip(row, single)])
    return MarkovContrast([a - b for a, b in zip(*logs)])


def labelled_strings(docs: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Training strings from the documents: known formats are random, words ordinary.

    Reads ``text`` of at most ``max_documents`` documents, those whose doc_id
    hashes lowest.  Values in a known secret format of 16 characters or more
    count as random; distinct words and identifiers of 4 to 16 characters count
    as ordinary.
    """
    chosen = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    known = F.array(
        F.regexp_extract_all("text", F.lit(ASSIGNMENT), F.lit(2)),
        F.regexp_extract_all("text", F.lit(LONG_ACCESS_KEY), F.lit(0)),
        F.regexp_extract_all("text", F.lit(LONG_HEX_RUN), F.lit(0)),
    )
    random = texts.select(F.explode(F.array_distinct(F.flatten(known))).alias("value")).where("length(value) >= 16 and value rlike '[0-9]'")
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z_][A-Za-z0-9_-]{3,15}(?![A-Za-z0-9+/_-])"), F.lit(0))).alias("value")).distinct()
    return random.select("value", F.lit(True).alias("is_random")).union(words.select("value", F.lit(False).alias("is_random")))


def _is_random(value: Column, model: MarkovContrast, evidence: float) -> Column:
    return model.score(value) > evidence


def find_secrets(docs: DataFrame, model: MarkovContrast, evidence: float = 12.0) -> DataFrame:
    """Add ``secrets``: all spans, ordered by start and kind.

    Each span has ``start`` and ``end`` (code points from 0, end exclusive) and
    ``kind``: ``assign`` (a secret-sounding name given a value of 8 characters
    or more; the span covers both), ``access`` (an access key id), ``hex`` (32
    or more hexadecimal digits) or ``random`` (a run of 20 or more key-like
    characters whose log-likelihood ratio exceeds ``evidence``, in nats).  Kinds
    may overlap.  Null and empty texts have no spans.  Other columns pass
    through; a column already named ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    given = F.filter(places(text, ASSIGNMENT), lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 2)) >= 8)
    found = [given, places(text, LONG_ACCESS_KEY), places(text, LONG_HEX_RUN)]
    found.append(F.filter(places(text, KEY_LIKE), lambda m: _is_random(m["value"], model, evidence)))

    def named(place: int) -> Column:
        return F.transform(
            found[place],
            lambda m: F.struct(m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"), F.lit(KINDS[place]).alias("kind")),
        ).cast(SPANS)

    spans = F.array_sort(F.concat(*(named(place) for place in range(len(KINDS)))))
    return docs.withColumn("secrets", spans)


def mask_secrets(docs: DataFrame, model: MarkovContrast, evidence: float = 12.0) -> DataFrame:
    """Replace every secret in ``text`` by a mask; names before a value stay.

    All rows and columns stay, texts without secrets unchanged, nulls included.
    """
    masked = F.lit(MASK)

    def assigned(match: Column) -> Column:
        value = F.length(F.regexp_extract(match, ASSIGNMENT, 2))
        return F.when(value >= 8, F.concat(F.substring(match, F.lit(1), F.length(match) - value), masked)).otherwise(match)

    text = replace_matches(F.col("text"), ASSIGNMENT, assigned)
    text = let(text, lambda t: replace_matches(t, LONG_ACCESS_KEY, lambda m: masked))
    text = let(text, lambda t: replace_matches(t, LONG_HEX_RUN, lambda m: masked))
    text = let(text, lambda t: replace_matches(t, KEY_LIKE, lambda m: F.when(_is_random(m, model, evidence), masked).otherwise(m)))
    return docs.withColumn("text", text)


def secrets_job(spark, base_dir: str) -> DataFrame:
    """Report the secrets of every document: counts, a digest and all spans."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, fit_markov_contrast(labelled_strings(docs)))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS[:3]),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
        count("random"),
    )

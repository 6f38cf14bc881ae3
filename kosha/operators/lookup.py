"""Key lookups into the entries table: prefix, initial letter, tag array, tokens.

Each lookup is an equi-join on a derived key instead of an index probe, so a
whole table of keys is answered in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.functions.text import ascii_words, prefix_key
from kosha.operators.integrity import assign_ids
from kosha.operators.ranking import ordinal_within


def search_texts(log: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Distinct non-null texts of a request log (every endpoint)."""
    texts = log.select("text").where(F.col("text").isNotNull())
    if not allow_empty:
        texts = texts.where(F.col("text") != F.lit(""))
    return texts.distinct()


def lookup_by_prefix(texts: DataFrame, entries: DataFrame, length: int = 49) -> DataFrame:
    """Entries whose first ``length`` characters equal a text's, ignoring case.

    Returns ``text, entry_id, lang, content``.
    """
    keys = texts.select("text", prefix_key(F.col("text"), length).alias("_key"))
    ents = entries.select(
        F.col("id").alias("entry_id"), "lang", "content", prefix_key(F.col("content"), length).alias("_key")
    ).where(F.col("_key").isNotNull())
    return keys.join(ents, "_key", "inner").select("text", "entry_id", "lang", "content").distinct()


def lookup_by_initial(entries: DataFrame) -> DataFrame:
    """Alphabetical browse index: ``initial, id, content, lang, position``.

    Entries with an empty initial are left out.  ``position`` numbers the
    entries of one initial by content (code-point order), then id.  One
    letter can hold a large share of the dictionary, so the numbering does
    not put a whole letter into one task.
    """
    src = (
        entries.where(F.col("initial").isNotNull() & (F.col("initial") != F.lit("")))
        .select("initial", "id", "content", "lang")
        .distinct()
    )
    ranked = ordinal_within(src, ["initial"], [F.col("content").asc(), F.col("id").asc()], "position")
    return ranked.select("initial", "id", "content", "lang", "position")


def lookup_by_tags(entries: DataFrame, tags: list[str]) -> DataFrame:
    """Entries whose whole tag array equals ``tags`` (same order, exact)."""
    wanted = F.array(*[F.lit(t) for t in tags]).cast("array<string>")
    return entries.where(F.col("tags") == wanted).select("id", "content", "lang", "tags").distinct()


def _word_bit(word: Column) -> Column:
    """One of 64 bits for each word; an entry with all words of a text also has all of their bits."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(word), F.lit(64)).cast("int"))


def match_tokens(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries whose stored tokens contain every ASCII word of a text.

    Returns ``text, entry_id, n_tokens``.  Each text is joined to the posting
    list of its rarest word only (ties: all of the rarest words, which is
    still exact since a match must contain every word).  Postings carry a
    signature of all words of their entry, which rules out nearly every entry
    that lacks a word of the text before any array is joined; what is left is
    checked with array functions.  Texts (some are hundreds of words long) are
    replaced by dense ids before their words are exploded, so only ids and words
    travel through the shuffles.
    """
    words = texts.select("text", ascii_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    ids = assign_ids(words, ["text"], 0).withColumnRenamed("id", "text_id")
    keyed = words.join(ids, "text", "inner")
    ents = entries.select(F.col("id").alias("entry_id"), "tokens").where(F.size("tokens") > 0).distinct()
    postings = ents.select(
        "entry_id", F.explode(F.array_distinct("tokens")).alias("word"),
        F.aggregate("tokens", F.lit(0).cast("long"), lambda bits, word: bits.bitwiseOR(_word_bit(word))).alias("entry_bits"),
    )
    freq = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    text_words = keyed.select("text_id", F.explode("words").alias("word")).join(freq, "word", "left")
    # A word absent from every entry (null df) makes the text match nothing.
    per_text = (
        text_words.groupBy("text_id")
        .agg(F.count("df").alias("_known"), F.count(F.lit(1)).alias("_n"), F.min("df").alias("_min_df"), F.bit_or(_word_bit(F.col("word"))).alias("text_bits"))
        .where(F.col("_known") == F.col("_n"))
        .select("text_id", "_min_df", "text_bits")
    )
    rarest = text_words.join(per_text, "text_id", "inner").where(F.col("df") == F.col("_min_df"))
    cands = (
        rarest.select("text_id", "text_bits", "word").join(postings, "word", "inner")
        .where(F.col("text_bits").bitwiseAND(F.col("entry_bits")) == F.col("text_bits"))
        .select("text_id", "entry_id")
    )
    # A text with more distinct words than an entry has tokens cannot match
    # it; the remaining pairs stop checking at the first missing word.
    checked = (
        cands.join(keyed.select("text_id", "words"), "text_id", "inner")
        .join(ents, "entry_id", "inner")
        .where(F.size("words") <= F.size("tokens"))
        .where(F.forall("words", lambda w: F.array_contains(F.col("tokens"), w)))
        .select("text_id", "entry_id", F.size("words").cast("int").alias("n_tokens"))
        .distinct()
    )
    return checked.join(ids, "text_id", "inner").select("text", "entry_id", "n_tokens")

"""Text operators over the entries table: sense fragments and cross-references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.functions.text import (
    KANNADA_BLOCK,
    has_latin_letter,
    has_script,
    keep_script,
    normalize_whitespace,
    split_senses,
    strip_script,
)


def filter_language(entries: DataFrame, lang: str) -> DataFrame:
    """``id, content`` of the entries written in ``lang`` (matched exactly);
    identical repeated rows count once."""
    return (
        entries.where(F.col("lang") == F.lit(lang))
        .where(F.col("content").isNotNull())
        .select("id", "content")
        .distinct()
    )


def filter_has_latin(df: DataFrame, column: str = "text") -> DataFrame:
    """Rows whose ``column`` holds at least one ASCII letter."""
    return df.where(has_latin_letter(F.col(column)))


def explode_fragments(df: DataFrame, column: str = "text") -> DataFrame:
    """One row per cleaned sense of ``column``: ``id, pos, content``."""
    return df.select("id", F.posexplode(split_senses(F.col(column))).alias("pos", "content")).select(
        "id", F.col("pos").cast("int").alias("pos"), "content"
    )


def flag_script(entries: DataFrame, block: str = KANNADA_BLOCK) -> DataFrame:
    """Entries with a ``has_script`` flag: does the content hold a character
    of the script block?"""
    return entries.withColumn("has_script", has_script(F.col("content"), block))


def clean_definitions(
    entries: DataFrame, lang: str = "english", block: str = KANNADA_BLOCK
) -> DataFrame:
    """Cleaned sense fragments of the definitions in ``lang``: ``id, pos, content``.

    For each definition: delete the script block, collapse white space, keep
    it only if an ASCII letter remains, split on ';' into trimmed non-empty
    senses without one final '.'.  ``pos`` numbers a definition's senses from
    0.  Everything is a narrow projection: no shuffle beyond removing
    identical repeated rows.
    """
    stripped = filter_language(entries, lang).select(
        "id", normalize_whitespace(strip_script(F.col("content"), block)).alias("text")
    )
    return explode_fragments(filter_has_latin(stripped, "text"), "text")


def extract_cross_references(
    entries: DataFrame, lang: str = "english", block: str = KANNADA_BLOCK
) -> DataFrame:
    """Script words written inside definitions: ``id, pos, term, rest``.

    Content is split on the single space character; every token holding a
    character of ``block`` gives its script characters (``term``) and the
    remaining characters (``rest``), with the token's 0-based position.
    """
    src = filter_language(entries, lang).where(has_script(F.col("content"), block))
    tokens = src.select("id", F.posexplode(F.split(F.col("content"), " ", -1)).alias("pos", "token"))
    return tokens.where(has_script(F.col("token"), block)).select(
        "id",
        F.col("pos").cast("int").alias("pos"),
        keep_script(F.col("token"), block).alias("term"),
        strip_script(F.col("token"), block).alias("rest"),
    )

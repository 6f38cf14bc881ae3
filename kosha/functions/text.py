"""Text expressions for dictionary content (Java regular expressions, JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Kannada Unicode block, U+0C80 to U+0CFF.
KANNADA_BLOCK = r"\x{0C80}-\x{0CFF}"

# The 29 characters Python's str.split() and str.strip() treat as white
# space: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.  Java's \s knows
# only 6 of them, so the class is spelled out.  U+200C is not white space.
WHITESPACE = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_script(c: Column, block: str = KANNADA_BLOCK) -> Column:
    """Delete every character of the script block, leaving no space behind."""
    return F.regexp_replace(c, f"[{block}]", "")


def keep_script(c: Column, block: str = KANNADA_BLOCK) -> Column:
    """Keep only the characters of the script block."""
    return F.regexp_replace(c, f"[^{block}]", "")


def has_script(c: Column, block: str = KANNADA_BLOCK) -> Column:
    """True when the text holds at least one character of the block."""
    return c.rlike(f"[{block}]")


def trim_whitespace(c: Column) -> Column:
    """Trim white space (the 29-character class) from both ends."""
    return F.regexp_replace(c, rf"\A{WHITESPACE}+|{WHITESPACE}+\z", "")


def normalize_whitespace(c: Column) -> Column:
    """Collapse each run of white space to one space and trim both ends."""
    return trim_whitespace(F.regexp_replace(c, f"{WHITESPACE}+", " "))


def has_latin_letter(c: Column) -> Column:
    """True when the text holds an ASCII letter a-z or A-Z."""
    return c.rlike("[a-zA-Z]")


def split_senses(c: Column) -> Column:
    """Split on ';', trim each part, drop empty parts, then remove one final
    '.' from each part (so ``'end .'`` keeps its space and ``'.'`` becomes
    an empty sense)."""
    parts = F.transform(F.split(c, ";", -1), trim_whitespace)
    parts = F.filter(parts, lambda p: p != F.lit(""))
    return F.transform(parts, lambda p: F.regexp_replace(p, r"\.\z", ""))


def ascii_words(c: Column) -> Column:
    """Distinct lower-cased maximal runs of ASCII letters."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(c, F.lit("([A-Za-z]+)"), 1), lambda w: F.lower(w))
    )


def prefix_key(c: Column, length: int = 49) -> Column:
    """Lower-cased first ``length`` characters (code points), for prefix lookups.

    Each character is mapped alone: a sigma at a word's end and a dotted capital
    I, which lower-casing whole words treats specially, match in either case.
    """
    return F.lower(F.translate(F.substring(c, 1, length), "Σİ", "σi"))

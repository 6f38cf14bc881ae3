"""Places of regular-expression matches in text columns, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def all_matches(text: Column, pattern: str | Column) -> Column:
    """The matched strings, leftmost first and not overlapping."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def places(text: Column, pattern: str | Column) -> Column:
    """Each match as ``start``, ``end`` (code points from 0, end exclusive) and ``value``.

    The stretches between matches are cut out once, so a start is a running
    sum of lengths rather than a new search of the text.
    """
    kind = "array<struct<start: int, end: int, value: string>>"

    def running(matches: Column) -> Column:
        pairs = F.zip_with(F.slice(F.split(text, F.lit(pattern)), F.lit(1), F.size(matches)), matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["value"])
            place = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(state["found"], F.array(place)).cast(kind).alias("found"))

        return F.aggregate(pairs, start, step, lambda state: state["found"])

    return let(all_matches(text, pattern), lambda m: F.when(F.size(m) > 0, running(m)).otherwise(F.array().cast(kind)))


def replace_matches(text: Column, pattern: str, replacement: Callable[[Column], Column]) -> Column:
    """The text with every match exchanged for ``replacement(match)``."""

    def rebuilt(matches: Column) -> Column:
        parts = F.zip_with(F.split(text, pattern), F.transform(matches, replacement), lambda gap, value: F.array(gap, value))
        return F.array_join(F.flatten(parts), "")

    return let(all_matches(text, pattern), lambda m: F.when(F.size(m) > 0, rebuilt(m)).otherwise(text))

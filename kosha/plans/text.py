"""Jobs over dictionary text: fragments, cross-references, lookups, tokens, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kosha.operators import lookup, metrics, text
from kosha.session import scratch_dir
from kosha.sources.tables import read_table

# Tag array looked up by the registered tag job: entries marked figurative.
FIGURATIVE_TAGS = ["fig"]


def write_fragments(fragments: DataFrame, path: str) -> DataFrame:
    """Store fragments as Parquet and return the stored table."""
    fragments.write.mode("errorifexists").parquet(path)
    return fragments.sparkSession.read.parquet(path)


def clean_definitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """English definitions cut into cleaned sense fragments, written as a table."""
    fragments = text.clean_definitions(read_table(spark, base_dir, "dict_entries"))
    return write_fragments(fragments, scratch_dir(spark, "fragments"))


def extract_cross_references_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kannada words written inside English definitions."""
    return text.extract_cross_references(read_table(spark, base_dir, "dict_entries"))


def lookup_by_prefix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries starting like each distinct logged search text."""
    texts = lookup.search_texts(read_table(spark, base_dir, "search_log"))
    return lookup.lookup_by_prefix(texts, read_table(spark, base_dir, "dict_entries"))


def lookup_by_initial_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alphabetical browse index by initial letter."""
    return lookup.lookup_by_initial(read_table(spark, base_dir, "dict_entries"))


def lookup_by_tags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries tagged exactly as figurative."""
    return lookup.lookup_by_tags(read_table(spark, base_dir, "dict_entries"), FIGURATIVE_TAGS)


def match_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries whose token list holds every word of a logged text."""
    texts = lookup.search_texts(read_table(spark, base_dir, "search_log"), allow_empty=True)
    return lookup.match_tokens(texts, read_table(spark, base_dir, "dict_entries"))


def latency_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative latency histogram per request stage."""
    return metrics.latency_histogram(read_table(spark, base_dir, "stage_timings"))

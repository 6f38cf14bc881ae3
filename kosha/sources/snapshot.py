"""Snapshots of the entries table: from a database or Parquet into a
columnar table partitioned by language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha import schemas

# Partition value standing for an empty language, which Hive-style paths
# cannot hold (an empty value would come back as null).
EMPTY_LANG_PARTITION = "~empty"

ENTRY_COLUMNS = [f.name for f in schemas.ENTRIES.fields]


def read_entries_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "entries",
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read the entries table from a database in ``num_partitions`` id ranges.

    The ranges divide the ids between the smallest and the largest one stored.
    The database's search-token column has no JDBC type and arrives as text;
    it becomes an array of tokens here.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT min(id) AS low, max(id) AS high FROM {table}) AS bounds", properties=props)
    lower_bound, upper_bound = id_range(bounds.first())
    props.setdefault("customSchema", "id BIGINT, guid STRING, content STRING, lang STRING, status STRING")
    rows = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
    return with_token_arrays(rows)


def id_range(bounds) -> tuple[int, int]:
    """Lower and upper bound of a partitioned read, from (smallest id, largest id).

    An empty table has null bounds and gives (0, 1).
    """
    low, high = bounds
    return (0, 1) if low is None else (int(low), int(high) + 1)


def with_token_arrays(rows: DataFrame) -> DataFrame:
    """Turn ``tokens`` from search-vector text, as in ``'cat':3 'o''clock':1,4``, into an array.

    Quotes and backslashes are doubled inside a token; positions are dropped.
    A column that is an array already stays.
    """
    if dict(rows.dtypes)["tokens"] != "string":
        return rows
    quoted = F.regexp_extract_all("tokens", F.lit(r"'((?:[^']|'')*)'"), F.lit(1))
    plain = F.transform(quoted, lambda t: F.replace(F.replace(t, F.lit("''"), F.lit("'")), F.lit("\\\\"), F.lit("\\")))
    return rows.withColumn("tokens", plain)


def snapshot_entries(entries: DataFrame, path: str) -> DataFrame:
    """Store one row per distinct entry row, partitioned by language.

    Values are copied unchanged (empty strings, nulls, invalid statuses
    included).  The partition column is a separate ``lang_partition`` so
    that an empty ``lang`` survives the round trip; ``lang`` itself stays in
    the data files.  Returns the stored table with the 13 entry columns.
    """
    rows = entries.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ENTRIES.fields]).distinct()
    part = F.when(F.col("lang") == F.lit(""), F.lit(EMPTY_LANG_PARTITION)).otherwise(F.col("lang"))
    rows.withColumn("lang_partition", part).write.mode("errorifexists").partitionBy("lang_partition").parquet(path)
    return read_snapshot(entries.sparkSession, path)


def read_snapshot(spark: SparkSession, path: str, lang: str | None = None) -> DataFrame:
    """Read a snapshot; with ``lang`` only that language's folder is scanned."""
    df = spark.read.parquet(path)
    if lang is not None:
        key = EMPTY_LANG_PARTITION if lang == "" else lang
        df = df.where(F.col("lang_partition") == F.lit(key))
    return df.select(*ENTRY_COLUMNS)

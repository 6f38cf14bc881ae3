"""New versions of stored tables that share every unchanged file with the old one.

A version is a folder with the files that were rewritten (``data``) and a list of
all files that count (``files``), most of which usually belong to older versions.
Keep the old files for as long as a version names them.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_files(spark: SparkSession, files: list[str], schema) -> DataFrame:
    """The rows of some Parquet files, named as Spark names them."""
    return spark.read.schema(schema).parquet(*map(unquote, files)) if files else spark.createDataFrame([], schema)


def listed_files(table: DataFrame) -> set[str]:
    """All files of a stored table, named as the ``_metadata`` column names them."""
    return {re.sub("^file:///", "file:/", file) for file in table.inputFiles()}


def touched_files(table: DataFrame, ids: DataFrame, columns: list[str]) -> list[str]:
    """Files of a stored table with a row that holds one of ``ids`` (one column) in one of ``columns``."""
    keys = ids.toDF("_key").distinct()
    held = (table.select(F.col(name).alias("_key"), F.col("_metadata.file_path").alias("file")) for name in columns)
    found = reduce(DataFrame.union, (rows.join(keys, "_key", "left_semi").select("file") for rows in held))
    return sorted(row.file for row in found.distinct().collect())


def write_version(table: DataFrame, touched: list[str], changed: DataFrame, path: str) -> None:
    """Write a version of ``table`` at ``path`` in which ``changed`` takes the place of the ``touched`` files."""
    spark = table.sparkSession
    changed.write.mode("errorifexists").parquet(f"{path}/data")
    written = listed_files(spark.read.parquet(f"{path}/data"))
    files = sorted(listed_files(table) - set(touched) | written)
    spark.createDataFrame([(file,) for file in files], "file string").coalesce(1).write.mode("errorifexists").parquet(f"{path}/files")


def read_version(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table version written by :func:`write_version`."""
    return read_files(spark, [row.file for row in spark.read.parquet(f"{path}/files").collect()], schema)

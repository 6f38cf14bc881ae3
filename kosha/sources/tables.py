"""Reading the dictionary tables from Parquet with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kosha import schemas
from kosha.session import ship_package


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    ship_package(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def with_added(table: DataFrame, added: DataFrame) -> DataFrame:
    """A stored table together with rows stored beside it; neither is copied."""
    return table.unionByName(added.select(table.columns))


@dataclass(frozen=True)
class Dictionary:
    """The four tables a search runs over."""

    entries: DataFrame
    relations: DataFrame
    vectors: DataFrame
    comments: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Dictionary":
        return cls(
            entries=read_table(spark, base_dir, "dict_entries"),
            relations=read_table(spark, base_dir, "dict_relations"),
            vectors=read_table(spark, base_dir, "sense_vectors"),
            comments=read_table(spark, base_dir, "dict_comments"),
        )

"""Numbering rows within groups that may be far too large for one task.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key
to a single task.  When one key can hold a large share of a table (one
initial letter of the alphabet, one very productive headword), that task
becomes the job.  ``ordinal_within`` computes the same numbers in three
bounded steps:

1. range-partition on ``(key, order)`` so a hot key spans many partitions;
2. number rows within each ``(key, partition)`` piece;
3. add, per piece, the row count of the key's earlier pieces (a small table
   of at most ``keys + partitions`` rows) through a join.

The range-partitioned pieces are checkpointed to the session's checkpoint
folder so both uses of them see one materialisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.session import reliable_checkpoint


def ordinal_within(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    name: str = "ordinal",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``keys`` group, by ``order``.

    ``order`` must be a total order within a group (end it with a unique
    column) so the numbering is deterministic.  ``keys`` may be empty for a
    single table-wide numbering.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [F.col(k).asc() for k in keys] + list(order)
    ranged = df.repartitionByRange(n, *sort_exprs).withColumn("_piece", F.spark_partition_id())
    local = reliable_checkpoint(
        ranged.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_piece").orderBy(*order)))
    )
    sizes = local.groupBy(*keys, "_piece").agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys, "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    joined = local.join(offsets, [*keys, "_piece"], "inner") if keys else local.join(offsets, ["_piece"])
    return joined.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_piece", "_local", "_offset"
    )


def ordinal_bounded(df: DataFrame, keys: list[str], order: list[Column], name: str = "ordinal") -> DataFrame:
    """Plain window numbering, for groups known to stay small."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def ordinal_by_buckets(
    df: DataFrame,
    prefix: list[str],
    number: str,
    name: str = "ordinal",
    bucket_width: int = 1 << 16,
    bucket: Column | None = None,
    tiebreak: list[str] = (),
) -> DataFrame:
    """Table-wide ``row_number`` in order of ``(*prefix, number)``.

    ``number`` is an integral column, unique within each ``prefix`` value
    (a line number, a generated id).  Rows are cut into order-preserving
    buckets ``(*prefix, number div bucket_width)``; each bucket is numbered
    on its own (bounded by ``bucket_width`` rows) and shifted by the row
    count of all earlier buckets, taken from a table with one row per
    bucket.  Nothing is sampled or materialised, so a recomputed task
    reproduces its numbers.  ``bucket`` may replace the default bucket
    expression (it must be monotone in ``number``); ``tiebreak`` columns
    order rows with equal ``number``.
    """
    if bucket is None:
        bucket = F.floor(F.col(number) / F.lit(bucket_width)).cast("long")
    keyed = df.withColumn("_bucket", bucket)
    order_cols = [*prefix, "_bucket"]
    within = [F.col(number).asc()] + [F.col(c).asc() for c in tiebreak]
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy(*order_cols).orderBy(*within)))
    sizes = keyed.groupBy(*order_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*[F.col(c).asc() for c in order_cols]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*order_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, order_cols, "inner")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )

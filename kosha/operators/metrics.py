"""Latency histograms of request stages, in the cumulative form metrics
exporters use (``le`` buckets plus count and sum)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default bucket bounds of the service's latency histograms, in seconds; a
# final +Infinity bucket is always added.
DEFAULT_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0)


def histogram_aggregates(bounds=DEFAULT_BOUNDS) -> list[Column]:
    """Aggregate columns: one cumulative count per bound, then count and sum."""
    cols = [
        F.count_if(F.col("seconds") <= F.lit(float(b))).alias(f"_le_{i}") for i, b in enumerate(bounds)
    ]
    # Summed as decimals so the total does not depend on the order rows
    # arrive in (or on how a stream splits them into micro-batches).
    # Infinite and NaN observations have no decimal form and are added after.
    finite = F.abs("seconds") < F.lit(float("inf"))
    exact = F.sum(F.when(finite, F.col("seconds")).cast("decimal(38,18)")).cast("double")
    other = F.sum(F.when(~finite, F.col("seconds")))
    cols += [
        F.count(F.lit(1)).alias("total_count"),
        F.when(other.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + other).alias("total_seconds"),
    ]
    return cols


def histogram_rows(agg: DataFrame, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Turn one aggregate row per metric into one row per (metric, le)."""
    pairs = [
        F.struct(F.lit(float(b)).alias("le"), F.col(f"_le_{i}").alias("bucket_count"))
        for i, b in enumerate(bounds)
    ]
    pairs.append(F.struct(F.lit(float("inf")).alias("le"), F.col("total_count").alias("bucket_count")))
    return agg.select(
        "metric", F.explode(F.array(*pairs)).alias("_b"), "total_count", "total_seconds"
    ).select(
        "metric",
        F.col("_b.le").alias("le"),
        F.col("_b.bucket_count").cast("long").alias("bucket_count"),
        F.col("total_count").cast("long").alias("total_count"),
        F.col("total_seconds").cast("double").alias("total_seconds"),
    )


def latency_histogram(timings: DataFrame, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """``metric, le, bucket_count, total_count, total_seconds`` over
    ``(metric, seconds)`` observations.  One partial aggregate per task and
    metric crosses the network, whatever the number of observations."""
    agg = timings.groupBy("metric").agg(*histogram_aggregates(bounds))
    return histogram_rows(agg, bounds)

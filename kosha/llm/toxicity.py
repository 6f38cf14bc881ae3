"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Each n-gram's presence is multiplied by the logarithm of how much more often
toxic texts contain it than others do.  A logistic regression on these scaled
features gives the score.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kosha.llm.labelled import is_held_out, labelled_sample
from kosha.llm.words import text_slices
from kosha.session import scratch_dir, ship_package

LENGTHS = (3, 4, 5)
BUCKET_BITS = 20
# Every character gives several n-grams of eight bytes, so slices are small.
SLICE_BYTES = 1 << 17
_PAD = " " * (max(LENGTHS) - 1)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngram_buckets(texts: pa.Array):
    """Hash the n-grams of every text: yields (buckets, row of each bucket) per length.

    Case is ignored and everything but letters counts as a space.  Texts are
    padded with spaces, so that no n-gram depends on a neighbouring row.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    rows = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
    whole = _PAD + pc.binary_join(rows, _PAD)[0].as_py() + _PAD
    codes = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + len(_PAD)
    row_of = np.repeat(np.arange(len(texts)), sizes)
    total = np.zeros(len(row_of), dtype=np.uint32)
    for length in range(1, max(LENGTHS) + 1):
        total = total + codes[length - 1 : length - 1 + len(row_of)] * np.uint32(pow(0x01000193, length, 1 << 32))
        if length in LENGTHS:
            mixed = (total ^ (total >> np.uint32(15)) ^ np.uint32(length)) * np.uint32(0x85EBCA6B)
            yield (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BUCKET_BITS), row_of


def _present(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of the buckets marked in ``wanted``."""
    found = []
    for buckets, row_of in ngram_buckets(texts):
        hits = np.flatnonzero(wanted[buckets])
        found.append((row_of[hits] << BUCKET_BITS) | buckets[hits])
    found = np.unique(np.concatenate(found))
    return found >> BUCKET_BITS, found & ((1 << BUCKET_BITS) - 1)


def _document_counts(batches):
    """Per task: how many texts of each label contain each bucket."""
    counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    everything = np.ones(1 << BUCKET_BITS, dtype=bool)
    for batch in batches:
        for label in (0, 1):
            texts = batch.column("text").filter(pc.equal(batch.column("label"), label))
            for part in text_slices(texts, SLICE_BYTES):
                counts[label] += np.bincount(_present(part, everything)[1], minlength=1 << BUCKET_BITS)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], names=["bucket", "clean", "toxic"]
    )


class ToxicityModel:
    """Bucket weights and an intercept; a score is the logistic of their sum."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, intercept: float):
        self.buckets, self.weights, self.intercept = buckets, weights, intercept

    def scorer(self):
        buckets, weights, intercept = self.buckets, self.weights, self.intercept

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            table = np.zeros(1 << BUCKET_BITS)
            table[buckets] = weights
            wanted, scores = table != 0, [np.empty(0)]
            for part in text_slices(texts, SLICE_BYTES):
                rows, found = _present(part, wanted)
                total = intercept + np.bincount(rows, weights=table[found], minlength=len(part))
                scores.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
            return pa.array(np.concatenate(scores))

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 5000, features: int = 512) -> ToxicityModel:
    """Fit the classifier on at most ``rows_per_class`` labelled texts of each kind.

    Counts of all n-grams in those texts pick the ``features`` that separate
    the labels best.  Without both kinds of text the model is a constant below
    one half unless most texts are toxic.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = scratch_dir(spark, "toxicity-sample")
    labelled_sample(docs, labels, "toxic", rows_per_class).repartition(8).write.parquet(path)
    sample = spark.read.parquet(path)
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), math.log((toxic + 0.5) / (clean + 1.5)))

    counts = sample.mapInArrow(_document_counts, "bucket long, clean long, toxic long")
    counts = counts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    in_clean, in_toxic = (F.col("clean") + 1) / (clean + 2), (F.col("toxic") + 1) / (toxic + 2)
    pooled = (F.col("clean") + F.col("toxic") + 1) / (clean + toxic + 2)
    best = (
        counts.select(
            "bucket",
            F.log(in_toxic / in_clean).alias("ratio"),
            (F.pow(in_toxic - in_clean, F.lit(2)) / (pooled * (1 - pooled))).alias("separation"),
        )
        .orderBy(F.desc("separation"), "bucket")
        .limit(features)
        .collect()
    )
    buckets = np.array([row.bucket for row in best])
    ratios = np.array([row.ratio for row in best])

    @arrow_udf("array<double>")
    def scaled_features(texts: pa.Array) -> pa.Array:
        place = np.full(1 << BUCKET_BITS, -1)
        place[buckets] = np.arange(len(buckets))
        rows = []
        for part in text_slices(texts, SLICE_BYTES):
            values = np.zeros((len(part), len(buckets)))
            row, found = _present(part, place >= 0)
            values[row, place[found]] = ratios[place[found]]
            rows.extend(values)
        return pa.array(rows, pa.list_(pa.float64()))

    training = sample.select(F.col("label").cast("double").alias("label"), array_to_vector(scaled_features("text")).alias("features"))
    fitted = LogisticRegression(maxIter=50, regParam=0.001, standardization=False).fit(training)
    return ToxicityModel(buckets, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, between 0 and 1: how likely the whole text is toxic.

    Null and empty texts get the score of a text without any known n-gram.
    Other columns pass through; a column already named ``score`` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("score", model.scorer()("text"))


def toxicity_job(spark, base_dir: str) -> DataFrame:
    """Score every document, with a model that never saw the held-out labels."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )

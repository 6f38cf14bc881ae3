"""Clean a corpus for training a language model, stage by stage.

Each stage is a function of (spark, docs, base_dir).  It works on all documents
that the stage before kept, and its result is written as Parquet before the next
stage reads it.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.decontamination import find_leaks
from kosha.llm.jaccard_join import similar_documents
from kosha.llm.narrowing import without_rows
from kosha.llm.pieces import encode_texts
from kosha.llm.secrets import fit_markov_contrast, labelled_strings, mask_secrets
from kosha.llm.toxicity import fit_toxicity, score_toxicity
from kosha.llm.vocabulary import read_model
from kosha.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_toxicity(docs, model).where("score < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Texts without words and rows without an id are in no group and stay.  Where
    ids repeat, a document is an id with its text: of equal rows one stays, and
    different texts are judged each on its own.
    """
    named = docs.where("doc_id is not null")
    repeated = not named.groupBy("doc_id").count().where("count > 1").isEmpty()
    key = F.xxhash64("doc_id", "text") if repeated else F.col("doc_id")
    named = named.withColumn("document", key)
    path = scratch_dir(spark, "near-copies")
    similar_documents(named.select(F.col("document").alias("doc_id"), "text")).write.parquet(path)
    copies = spark.read.parquet(path).where("doc_id <> component_id").select(F.col("doc_id").alias("document")).distinct()
    # Only ids travel; texts stay where they are.
    kept = without_rows(named, copies)
    if repeated:
        kept = kept.dropDuplicates(["document"])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return find_leaks(docs, items).where("size(leaks) = 0").select(docs.columns)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    masked = mask_secrets(docs, fit_markov_contrast(labelled_strings(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Turn the texts into vocabulary ids, ready for training."""
    return encode_texts(docs, read_model()).select("doc_id", "lang", "source", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_found_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the encoded corpus."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

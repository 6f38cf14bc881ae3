"""Embedding operators: fragments and requests in, labelled vectors out."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.functions.embedding import Embedder, RemoteEmbedder
from kosha.operators.ranking import ordinal_by_buckets
from kosha.session import scratch_dir

# Price the embedding service charges, in dollars per 1,000 tokens; the
# estimate applies it whichever model is chosen.
PRICE_PER_1000_TOKENS = 0.0001

# Most rounds in which texts are sent to a hosted service.
PAID_ROUNDS = 64


def sample_fragments(fragments: DataFrame, n: int | None, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, count)`` fragments drawn without replacement.

    Every fragment gets a seeded pseudo-random key (a hash of seed, id and
    position) and the ``n`` smallest keys are kept, so each fragment has the
    same chance and a seed repeats its draw.  The cut is a distributed
    numbering over order-preserving buckets of the key (a shift of the
    uniform 64-bit hash, sized for a few thousand rows per bucket), not a
    collect or a global sort.  ``n`` of ``None`` or 0 keeps every fragment.
    """
    if not n:
        return fragments
    total = fragments.count()
    if n >= total:
        return fragments
    shift = max(0, 64 - max(1, (total // 4096)).bit_length())
    keyed = fragments.withColumn("_key", F.xxhash64(F.lit(int(seed)), F.col("id"), F.col("pos")))
    ranked = ordinal_by_buckets(
        keyed, [], "_key", "_draw", bucket=F.shiftright(F.col("_key"), shift), tiebreak=["id", "pos"]
    )
    return ranked.where(F.col("_draw") <= F.lit(int(n))).drop("_key", "_draw")


def estimate_cost(fragments: DataFrame, embedder: Embedder, rate: float = PRICE_PER_1000_TOKENS) -> DataFrame:
    """One row: ``fragments, tokens, cost_usd`` for embedding ``fragments.content``."""
    counted = fragments.select(embedder.count_tokens(F.col("content")).alias("n_tokens"))
    return counted.agg(
        F.count(F.lit(1)).cast("long").alias("fragments"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("long").alias("tokens"),
    ).withColumn("cost_usd", F.col("tokens").cast("double") / F.lit(1000.0) * F.lit(rate))


def embed_texts(df: DataFrame, embedder: Embedder, text_col: str = "content", out_col: str = "embedding") -> DataFrame:
    """Add ``out_col``, embedding each distinct text once.

    Repeated texts (a popular phrase can be a large share of a log) are
    collapsed with a map-side combined ``distinct`` before the model runs,
    then joined back; equal texts therefore always share one vector.  The size
    of the vectors cannot be told from that of the texts, so the join never
    broadcasts them: they would pass through the driver.
    """
    texts = df.select(F.col(text_col).alias("_text")).distinct()
    vectors = texts.select("_text", embedder.embed(F.col("_text")).alias(out_col))
    return df.join(vectors.hint("merge"), df[text_col].eqNullSafe(vectors["_text"]), "inner").drop("_text")


def embed_requests(log: DataFrame, embedder: Embedder, endpoint: str = "embed") -> DataFrame:
    """Answer logged embedding requests: ``query_id, model, embedding, response``.

    Repeated rows of one request count once; a null text is the empty text.
    ``response`` is the JSON body ``{"model": ..., "data": {"embedding": [...]}}``.
    """
    reqs = (
        log.where(F.col("endpoint") == F.lit(endpoint))
        .select("query_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
        .distinct()
    )
    embedded = embed_texts(reqs, embedder, "text", "embedding")
    return embedded.select(
        "query_id",
        F.lit(embedder.label).alias("model"),
        "embedding",
        F.to_json(
            F.struct(
                F.lit(embedder.label).alias("model"),
                F.struct(F.col("embedding").alias("embedding")).alias("data"),
            )
        ).alias("response"),
    )


def embed_fragments(fragments: DataFrame, embedder: Embedder, with_content: bool = False) -> DataFrame:
    """``id, pos, model, embedding`` for every fragment, and its ``content`` if wanted."""
    embedded = embed_texts(fragments, embedder, "content", "embedding")
    text = ["content"] if with_content else []
    return embedded.select("id", "pos", F.lit(embedder.label).alias("model"), "embedding", *text)


def paid_vectors(spark: SparkSession, store: str, model: str) -> DataFrame:
    """``text_hash, embedding`` of every text that ``model`` has answered into ``store``."""
    schema = "text_hash string, embedding array<float>, model string"
    try:
        stored = spark.read.schema(schema).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], schema)
    # Two runs at once may both have paid for a text.
    return stored.where(F.col("model") == model).select("text_hash", "embedding").dropDuplicates(["text_hash"])


def pay_for_texts(texts: DataFrame, embedder: RemoteEmbedder, store: str, max_concurrency: int = 5) -> None:
    """Send the service every ``_text`` that ``store`` has no vector for, and store its answers.

    The texts go in rounds of ``max_concurrency`` tasks, and every round is stored
    before the next begins.  A task sends about one request, or more when
    ``PAID_ROUNDS`` rounds would not be enough.  A lost task repeats only its own
    requests, and a run that is broken off is taken up where it stopped.
    """
    spark = texts.sparkSession
    hashed = texts.select("_text", F.sha2(F.coalesce("_text", F.lit("")), 256).alias("text_hash")).dropDuplicates(["text_hash"])
    path = scratch_dir(spark, "unpaid-texts")
    unpaid = hashed.join(paid_vectors(spark, store, embedder.label).select("text_hash"), "text_hash", "left_anti")
    # A folder for each part, so that a round reads no other texts than its own.
    parts = unpaid.withColumn("part", F.pmod(F.xxhash64("text_hash"), F.lit(PAID_ROUNDS)).cast("int"))
    parts.repartition(PAID_ROUNDS, "part").write.partitionBy("part").parquet(path)
    unpaid = spark.read.schema("_text string, text_hash string, part int").parquet(path)
    rounds = min(PAID_ROUNDS, math.ceil(unpaid.count() / (max_concurrency * embedder.batch_size)))
    for number in range(rounds):
        first, end = number * PAID_ROUNDS // rounds, (number + 1) * PAID_ROUNDS // rounds
        part = unpaid.where((F.col("part") >= first) & (F.col("part") < end)).repartition(max_concurrency)
        answers = part.select("text_hash", embedder.embed(F.col("_text")).alias("embedding"), F.lit(embedder.label).alias("model"))
        answers.write.mode("append").partitionBy("model").parquet(store)


def embed_fragments_with_service(
    fragments: DataFrame, embedder: RemoteEmbedder, max_concurrency: int = 5, store: str | None = None
) -> DataFrame:
    """``id, pos, model, embedding`` through a hosted service.

    Each distinct text is sent once, and ``store``, a folder of paid vectors, is
    asked first.  Kept from run to run, it limits the price to new texts; without
    one, the vectors of this run are kept in a folder of its own.
    """
    spark = fragments.sparkSession
    store = store or scratch_dir(spark, "paid-vectors")
    pay_for_texts(fragments.select(F.col("content").alias("_text")), embedder, store, max_concurrency)
    hashed = fragments.withColumn("text_hash", F.sha2(F.coalesce("content", F.lit("")), 256))
    joined = hashed.join(paid_vectors(spark, store, embedder.label).hint("merge"), "text_hash")
    return joined.select("id", "pos", F.lit(embedder.label).alias("model"), "embedding")

"""Document quality from the text itself and from where it was found.

A logistic regression on a few measures of the text gives each document's own
evidence.  Hosts and the paths below them then get a posterior mean quality:
a path is drawn towards its host and a host towards the whole corpus, the more
so the fewer documents it has.  How strongly is estimated from the data
(empirical Bayes).  All sums are grouped aggregates, so a host with a large
share of the corpus is no special case.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.llm.labelled import labelled_sample
from kosha.llm.matches import let
from kosha.llm.quality_rules import count_characters, words_of
from kosha.session import scratch_dir

FEATURES = ("symbols", "capitals", "exclamations", "variety", "length")


def quality_features(text: Column) -> Column:
    """Shares of odd characters, of distinct words, and the logarithm of the length."""
    full = F.coalesce(text, F.lit(""))
    size = F.length(full) + 1
    variety = let(words_of(full), lambda words: F.size(F.array_distinct(words)) / F.pow(F.size(words) + 1, F.lit(0.8)))
    return F.struct(
        F.least(F.lit(1.0), 20 * count_characters(full, r"#*$%&|<>") / size).alias("symbols"),
        F.least(F.lit(1.0), 3 * count_characters(full, "A-Z") / size).alias("capitals"),
        F.least(F.lit(1.0), 20 * count_characters(full, "!") / size).alias("exclamations"),
        variety.alias("variety"),
        (F.log(size) / 10).alias("length"),
    )


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 5000) -> list[float]:
    """Weights of ``FEATURES`` and the intercept, from a bounded sample of labelled texts.

    Without both labels all weights are zero: every text is then as good as any other.
    """
    path = scratch_dir(docs.sparkSession, "quality-sample")
    sample = labelled_sample(docs, labels, "quality", rows_per_class)
    sample.select("label", quality_features(F.col("text")).alias("f")).select("label", "f.*").write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)
    if sample.select("label").distinct().count() < 2:
        return [0.0] * (len(FEATURES) + 1)
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    fitted = LogisticRegression(maxIter=50, regParam=0.0001).fit(ready)
    return [*map(float, fitted.coefficients), float(fitted.intercept)]


def _logit(share: Column) -> Column:
    share = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))
    return F.log(share / (1 - share))


def _prior_weight(groups: DataFrame, mean: float, within: float) -> float:
    """How many documents the prior counts for: variance inside groups over variance between them."""
    row = groups.agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.count("*").alias("groups"),
        F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - mean, F.lit(2))).alias("spread"),
    ).first()
    if not row.n or row.groups < 2:
        return 1.0
    between = (row.spread - (row.groups - 1) * within) / (row.n - row.squares / row.n)
    return min(1e6, max(1.0, within / max(between, 1e-9)))


def score_quality(docs: DataFrame, weights: list[float], host: str = "source", path: str = "lang") -> DataFrame:
    """Score each document between 0 and 1; higher is better.

    Reads ``doc_id``, ``text`` and the columns named by ``host`` and ``path``;
    returns ``doc_id``, ``evidence`` (from the text alone), ``site_quality``
    (the posterior mean of its path) and ``score``, which combines them.  Null
    hosts and paths form groups of their own; null texts count as empty.  Rows
    that repeat are scored alike.
    """
    features = F.col("f")
    total = sum((features[name] * weight for name, weight in zip(FEATURES, weights)), F.lit(weights[-1]))
    stored = scratch_dir(docs.sparkSession, "quality-evidence")
    docs.select("doc_id", F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"), quality_features(F.col("text")).alias("f")).select(
        "doc_id", "host", "path", (1 / (1 + F.exp(-total))).alias("evidence")
    ).write.parquet(stored)
    scored = docs.sparkSession.read.parquet(stored)

    overall = scored.agg(F.avg("evidence").alias("mean"), F.var_pop("evidence").alias("within")).first()
    mean, within = overall.mean or 0.5, max(overall.within or 0.0, 1e-9)
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("total"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    host_weight, path_weight = _prior_weight(hosts, mean, within), _prior_weight(paths, mean, within)
    hosts = hosts.select(F.col("host").alias("own_host"), ((F.col("total") + host_weight * mean) / (F.col("n") + host_weight)).alias("host_quality"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("own_host"))).select(
        F.col("host").alias("own_host"),
        F.col("path").alias("own_path"),
        ((F.col("total") + path_weight * F.col("host_quality")) / (F.col("n") + path_weight)).alias("site_quality"),
    )
    combined = _logit(F.col("evidence")) + _logit(F.col("site_quality")) - _logit(F.lit(mean))
    return scored.join(
        paths, F.col("host").eqNullSafe(F.col("own_host")) & F.col("path").eqNullSafe(F.col("own_path"))
    ).select("doc_id", "evidence", "site_quality", (1 / (1 + F.exp(-combined))).alias("score"))


def quality_classifier_job(spark, base_dir: str) -> DataFrame:
    """Score every document and keep those that are more likely good than not."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.withColumn("kept", F.col("score") >= 0.5)

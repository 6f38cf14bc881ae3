"""Build jobs: price and embed fragments, dump and load vectors, rebuild the store.

Anything a task could compute differently on a retry (paid or random model
output) is written once and read back before it is used twice.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.functions.embedding import Embedder, HashingEmbedder
from kosha.operators.ann import AnnIndex, assign_cells, build_ann_index, load_ann_index, update_ann_index
from kosha.operators.embed import embed_fragments, embed_requests, embed_texts, estimate_cost, sample_fragments
from kosha.operators.integrity import assign_ids
from kosha.operators.similarity import (
    SearchConfig,
    exact_candidates,
    top_k_per_probe,
    valid_probes,
    valid_vectors,
)
from kosha.operators.text import clean_definitions
from kosha.functions.vectors import is_valid_vector
from kosha.session import scratch_dir
from kosha.sources.tables import read_table, with_added
from kosha.sources.vector_dumps import (
    dump_name,
    load_vector_dumps,
    parse_dump_rows,
    read_vector_dump,
    write_vector_dump,
)

log = logging.getLogger("kosha.build")

DEFAULT_MODEL = HashingEmbedder(dim=384)


def fragments_to_embed(entries: DataFrame, n: int | None = None, seed: int = 0) -> DataFrame:
    """The cleaned fragments of a run: all of them, or a seeded sample of ``n``."""
    return sample_fragments(clean_definitions(entries), n, seed)


def report_cost(fragments: DataFrame, embedder: Embedder) -> dict:
    """Compute and log the token total and price before anything is embedded."""
    row = estimate_cost(fragments, embedder).first()
    report = {"fragments": row["fragments"], "tokens": row["tokens"], "cost_usd": row["cost_usd"]}
    log.warning(
        "embedding %d fragments with %s: %d tokens, $%.6f",
        report["fragments"], embedder.label, report["tokens"], report["cost_usd"],
    )
    return report


def build_fragment_embeddings(
    entries: DataFrame,
    out_dir: str,
    embedder: Embedder = DEFAULT_MODEL,
    n: int | None = None,
    seed: int = 0,
    run_date: datetime.date | None = None,
    dump_content: bool = False,
):
    """Clean, sample, price, embed and dump.

    Writes ``out_dir/embeddings`` (Parquet, the vectors of record) and a CSV
    dump named by model and run date under ``out_dir``.  Returns the stored
    embeddings (``id, pos, model, embedding``), the dump path and the cost
    report.
    """
    spark = entries.sparkSession
    fragments = fragments_to_embed(entries, n, seed)
    report = report_cost(fragments, embedder)
    stored_path = f"{out_dir}/embeddings"
    embedded = embed_fragments(fragments, embedder, with_content=dump_content)
    embedded.write.mode("errorifexists").parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    dump_path = f"{out_dir}/{dump_name(embedder.label, run_date)}"
    write_vector_dump(stored, dump_path, with_content=dump_content)
    return stored, dump_path, report


def estimate_embedding_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token total and price of embedding every cleaned fragment."""
    fragments = fragments_to_embed(read_table(spark, base_dir, "dict_entries"))
    return estimate_cost(fragments, DEFAULT_MODEL)


def build_fragment_embeddings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embed every cleaned fragment with the default model and dump the vectors."""
    stored, _, _ = build_fragment_embeddings(
        read_table(spark, base_dir, "dict_entries"), scratch_dir(spark, "fragment-embeddings")
    )
    return stored.select("id", "pos", "model", "embedding")


def embed_queries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every logged embedding request with the default model."""
    return embed_requests(read_table(spark, base_dir, "search_log"), DEFAULT_MODEL)


def load_dumps(rows: DataFrame, existing_vectors: DataFrame, out_dir: str, dim: int = 384):
    """Load dump rows: write the accepted lines to ``out_dir/accepted`` and the
    rejects to ``out_dir/quarantine``; returns the stored accepted lines.

    The existing table is left where it is; ``with_added`` reads both as one."""
    spark = rows.sparkSession
    accepted, quarantine = load_vector_dumps(rows, existing_vectors, dim)
    accepted_path = f"{out_dir}/accepted"
    accepted.write.mode("errorifexists").parquet(accepted_path)
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(accepted_path)


def load_vector_dumps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate exported vector rows and load the good ones as new vectors."""
    out_dir = scratch_dir(spark, "load-dumps")
    existing = read_table(spark, base_dir, "sense_vectors")
    return load_dumps(read_table(spark, base_dir, "vector_dumps"), existing, out_dir)


def exact_topk_over_dumps(probe: DataFrame, dump_rows: DataFrame, cfg: SearchConfig = SearchConfig()) -> DataFrame:
    """Best dump lines for the given probe(s), scored straight from the dump text.

    Candidates are the lines a load would accept that carry an entry id and a
    non-zero vector.  Returns ``hit_rank, entry_id, file, line, relatedness``
    (plus ``query_id``).
    """
    parsed = parse_dump_rows(dump_rows, cfg.dim).where(
        F.col("rule").isNull() & F.col("entry_id").isNotNull() & F.col("vector").isNotNull()
    )
    vectors = parsed.select("file", "line", "entry_id", F.col("vector").alias("embedding"))
    cands = exact_candidates(valid_probes(probe, cfg.dim), valid_vectors(vectors, cfg.dim), ["file", "line", "entry_id"], cfg)
    ranked = top_k_per_probe(
        cands, cfg.k, [F.col("relatedness").desc(), F.col("file").asc(), F.col("line").asc()]
    )
    return ranked.select(
        "query_id", F.col("hit_rank").cast("int").alias("hit_rank"), "entry_id", "file", "line", "relatedness"
    )


def exact_topk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten best dump lines for the first logged probe vector (smallest query id)."""
    probes = read_table(spark, base_dir, "probe_vectors")
    first = probes.agg(F.min("query_id")).first()[0]
    probe = probes.where(F.col("query_id") == F.lit(first)).select("query_id", "embedding")
    return exact_topk_over_dumps(probe, read_table(spark, base_dir, "vector_dumps")).drop("query_id")


def rebuild_vector_store(
    entries: DataFrame,
    existing_vectors: DataFrame,
    out_dir: str,
    embedder: Embedder = DEFAULT_MODEL,
    n: int | None = None,
    seed: int = 0,
    num_cells: int = 16,
    run_date: datetime.date | None = None,
):
    """The whole build: embed, dump (with fragment text), load, re-index.

    ``out_dir/accepted`` holds the loaded rows; ``out_dir/index`` is the rebuilt
    cell index over ``existing_vectors`` and them.
    Returns the appended rows ``id, entry_id, embedding, content``.
    """
    spark = entries.sparkSession
    _, dump_path, _ = build_fragment_embeddings(
        entries, f"{out_dir}/build", embedder, n, seed, run_date, dump_content=True
    )
    stored = load_dumps(read_vector_dump(spark, dump_path), existing_vectors, out_dir, embedder.dim)
    table = with_added(existing_vectors.select("id", "entry_id", "embedding"), stored)
    build_ann_index(table, num_cells, embedder.dim, seed, path=f"{out_dir}/index")
    return stored.select("id", "entry_id", "embedding", "content")


def rebuild_vector_store_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the vector table and index from the dictionary with the default model."""
    return rebuild_vector_store(
        read_table(spark, base_dir, "dict_entries"),
        read_table(spark, base_dir, "sense_vectors"),
        scratch_dir(spark, "rebuild"),
    )


def refresh_vector_store(
    entries: DataFrame, index: AnnIndex, last_id: int, out_dir: str, embedder: Embedder = DEFAULT_MODEL
) -> DataFrame:
    """Bring a stored index up to date with the edited dictionary.

    Vectors of entries that no longer exist are dropped.  Fragments of
    definitions without any vector are embedded, get ids above ``last_id`` and
    join the cell of the most similar stored centroid.  Everything else stays as
    stored, so the cost follows the edits, and a second run changes nothing.

    ``out_dir/added`` holds the new vectors with their text.  Returns all vectors
    of the refreshed index: ``id, entry_id, pos, content, embedding, cell``, with
    ``pos`` and ``content`` only for those added now.
    """
    spark = entries.sparkSession
    known = entries.select(F.col("id").alias("entry_id")).where("entry_id is not null").distinct()
    covered = index.vectors.select("entry_id").distinct()
    missing = clean_definitions(entries).withColumnRenamed("id", "entry_id").join(covered, "entry_id", "left_anti")
    missing.write.mode("errorifexists").parquet(f"{out_dir}/missing")
    missing = spark.read.parquet(f"{out_dir}/missing")
    report_cost(missing, embedder)
    ids = assign_ids(missing.select("entry_id", "pos"), ["entry_id", "pos"], last_id)
    embedded = embed_texts(missing.join(ids, ["entry_id", "pos"]), embedder)
    embedded.where(is_valid_vector(F.col("embedding"), embedder.dim)).write.mode("errorifexists").parquet(f"{out_dir}/embedded")
    usable = spark.read.parquet(f"{out_dir}/embedded")
    placed = assign_cells(usable, index.centroids, embedder.dim, keep=["id", "entry_id", "pos", "content", "embedding"])
    placed.write.mode("errorifexists").parquet(f"{out_dir}/added")
    added = spark.read.parquet(f"{out_dir}/added")
    vectors = update_ann_index(index, known, added).vectors
    return vectors.join(added.select("id", "pos", "content"), "id", "left").select(
        "id", "entry_id", "pos", "content", "embedding", "cell"
    )


def refresh_vector_store_job(spark: SparkSession, base_dir: str, index_path: str | None = None) -> DataFrame:
    """Refresh the index of the stored vectors from the dictionary with the default model."""
    from kosha.plans.ann import build_index

    vectors = read_table(spark, base_dir, "sense_vectors")
    index = load_ann_index(spark, index_path) if index_path else build_index(spark, base_dir)
    last_id = max(int(df.agg(F.max("id")).first()[0] or 0) for df in (vectors, index.vectors))
    return refresh_vector_store(read_table(spark, base_dir, "dict_entries"), index, last_id, scratch_dir(spark, "refresh"))

"""Exact top-k cosine search between a table of probes and a table of vectors.

Spark has no dot-product function and a cross join would materialise every
(probe, vector) pair as a row, so scoring runs in a NumPy kernel inside
Arrow-batched tasks.  Each task scores its slice of vectors against a block
of probes with one matrix product and emits only the candidates that can be
in a probe's top k (the k best of its slice plus exact ties).  A final
``row_number`` window per probe, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle, keeps the top k.  At most
``k x slices`` rows per probe ever cross the network.

Two physical paths, chosen by a size check on the probe side:

* **broadcast** - when the probe matrix fits in ``broadcast_bytes`` it is
  shipped to every task once and the vector table is scanned in place, with
  no shuffle of the large side;
* **blocked** - otherwise probes are hashed into blocks of
  ``probes_per_block`` and vectors into blocks of ``vectors_per_block``; a
  cogroup on (block of probes, block of vectors) hands each task one bounded
  block pair.  Nothing passes through the driver and no group is unbounded.

Scores are recomputed for the surviving candidates with a compensated sum in
a fixed order, so identical vectors always tie exactly and ties break by the
caller's order columns, independent of the path or the batch layout.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosha.functions.vectors import (
    DEFAULT_DIM,
    accurate_norms,
    accurate_rowsum,
    arrow_list_to_matrix,
    is_valid_vector,
)
from kosha.session import reliable_checkpoint, ship_package


@dataclass(frozen=True)
class SearchConfig:
    """Tuning knobs of the similarity kernels."""

    k: int = 10
    dim: int = DEFAULT_DIM
    # Largest probe matrix (rows x dim x 8 bytes) shipped to every task.
    broadcast_bytes: int = 64 << 20
    # Block sizes of the blocked path.
    probes_per_block: int = 32768
    vectors_per_block: int = 32768
    # Memory for one score matrix inside a task.
    score_budget_bytes: int = 32 << 20
    # Candidates within this distance of the k-th best score are kept, so
    # rounding in the matrix product can never lose a true top-k vector.
    margin: float = 1e-9
    # Force a path ("broadcast" or "blocked"); None lets the size check decide.
    path: str | None = None


# ---------------------------------------------------------------------------
# Kernel
# ---------------------------------------------------------------------------


def select_candidates(
    Q: np.ndarray,
    V: np.ndarray,
    k: int,
    margin: float = 1e-9,
    budget_bytes: int = 32 << 20,
    order: np.ndarray | None = None,
):
    """The k best vectors of every probe and their exact cosine scores.

    A single-precision matrix product picks, for every probe (row of ``Q``), the
    rows of ``V`` that can be among its k best: those whose score is at least a
    bound below the k-th best, less ``margin`` and the largest rounding error of
    the product.  These are scored again exactly, a few thousand at a time, and
    equal scores are decided by ``order`` (the place of each vector among its
    peers, row order by default).  Returns ``(vector_index, probe_index, score)``
    with at most k entries per probe, however many vectors tie.
    """
    m, n = V.shape[0], Q.shape[0]
    if m == 0 or n == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(0, dtype=np.float64)
    order = np.arange(m) if order is None else order
    qn = accurate_norms(Q)
    vn = accurate_norms(V)
    units = _single_units(V, vn)
    slack = np.float32(margin + 4 * (V.shape[1] + 4) * np.finfo(np.float32).eps)
    chunk = max(1, int(budget_bytes // max(1, m * 8)))
    rows = max(1, int(budget_bytes // (V.shape[1] * 8 * 4)))
    out = []
    for lo in range(0, n, chunk):
        hi = min(n, lo + chunk)
        S = _single_units(Q[lo:hi], qn[lo:hi]) @ units.T
        if m > k:
            qi, vi = np.divmod(np.flatnonzero(S >= (_kth_best_bound(S, k) - slack)[:, None]), m)
        else:
            qi, vi = np.divmod(np.arange(S.size), m)
        qi += lo
        scores = np.empty(len(vi), dtype=np.float64)
        for at in range(0, len(vi), rows):
            v, q = vi[at : at + rows], qi[at : at + rows]
            scores[at : at + rows] = accurate_rowsum(V[v].astype(np.float64) * Q[q]) / (vn[v] * qn[q])
        best = _first_per_probe(qi, scores, order[vi], k)
        out.append((vi[best], qi[best], scores[best]))
    vi, qi, scores = (np.concatenate(part) for part in zip(*out))
    return vi.astype(np.int64), qi.astype(np.int64), scores


def _single_units(mat: np.ndarray, norms: np.ndarray, rows: int = 4096) -> np.ndarray:
    """The rows of ``mat`` at length one, in single precision."""
    units = np.empty(mat.shape, dtype=np.float32)
    for lo in range(0, len(mat), rows):
        units[lo : lo + rows] = mat[lo : lo + rows] / norms[lo : lo + rows, None]
    return units


def _kth_best_bound(S: np.ndarray, k: int, width: int = 32) -> np.ndarray:
    """For every row a value that at least k of its scores reach.

    The k-th largest of the maxima of disjoint groups is such a value, close to
    the k-th best score, and far cheaper than that on long rows.
    """
    groups = S.shape[1] // width
    if groups >= 4 * k:
        S = S[:, : groups * width].reshape(len(S), width, groups).max(axis=1)
    return np.partition(S, S.shape[1] - k, axis=1)[:, S.shape[1] - k]


def _first_per_probe(probes: np.ndarray, scores: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k entries of each probe with the highest score, ties by ``order``."""
    by_probe = np.lexsort((order, -scores, probes))
    sorted_probes = probes[by_probe]
    first = np.searchsorted(sorted_probes, sorted_probes, side="left")
    return by_probe[np.arange(len(by_probe)) - first < k]


def key_order(table: pa.Table | pa.RecordBatch, key_cols: list[str]) -> np.ndarray:
    """Place of each row when sorted by the key columns, ascending with nulls first."""
    by_key = pc.sort_indices(table, sort_keys=[(c, "ascending") for c in key_cols], null_placement="at_start").to_numpy()
    order = np.empty(len(by_key), dtype=np.int64)
    order[by_key] = np.arange(len(by_key))
    return order


def keep_best(found: list[pa.RecordBatch], key_cols: list[str], k: int) -> list[pa.RecordBatch]:
    """Cut candidates collected over several batches to k per probe."""
    table = pa.Table.from_batches(found).combine_chunks()
    best = _first_per_probe(
        table.column("query_id").to_numpy(), table.column("relatedness").to_numpy(), key_order(table, key_cols), k
    )
    return table.take(pa.array(best)).combine_chunks().to_batches()


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------


def valid_probes(probes: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Probes with a usable vector: ``query_id, embedding``."""
    return probes.where(is_valid_vector(F.col("embedding"), dim)).select("query_id", "embedding")


def valid_vectors(vectors: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Stored vectors that can be hits: non-null, ``dim`` wide, non-zero."""
    return vectors.where(is_valid_vector(F.col("embedding"), dim))


def _output_schema(vectors: DataFrame, key_cols: list[str]) -> T.StructType:
    fields = [T.StructField("query_id", T.LongType(), True)]
    by_name = {f.name: f for f in vectors.schema.fields}
    for c in key_cols:
        fields.append(T.StructField(c, by_name[c].dataType, True))
    fields.append(T.StructField("relatedness", T.DoubleType(), True))
    return T.StructType(fields)


def _probe_matrix(table: pa.Table, dim: int):
    qids = table.column("query_id").to_numpy()
    Q = arrow_list_to_matrix(table.column("embedding"), dim, dtype=None)
    return qids, Q


# ---------------------------------------------------------------------------
# Broadcast path
# ---------------------------------------------------------------------------


def _broadcast_candidates(
    probes: DataFrame,
    vectors: DataFrame,
    key_cols: list[str],
    cfg: SearchConfig,
    probe_cells: np.ndarray | None = None,
    probe_table: pa.Table | None = None,
    cell_col: str | None = None,
) -> DataFrame:
    spark = vectors.sparkSession
    ship_package(spark)
    if probe_table is None:
        probe_table = probes.select("query_id", "embedding").toArrow()
    qids, Q = _probe_matrix(probe_table, cfg.dim)
    by_cell = None
    if probe_cells is not None:
        # Inverted lists: for every cell, the probes that probe it.
        by_cell = {}
        for j, row in enumerate(probe_cells):
            for cell in row:
                by_cell.setdefault(int(cell), []).append(j)
        by_cell = {c: np.asarray(v, dtype=np.int64) for c, v in by_cell.items()}
    bc = spark.sparkContext.broadcast((qids, Q, by_cell))
    schema = _output_schema(vectors, key_cols)
    k, dim, margin, budget = cfg.k, cfg.dim, cfg.margin, cfg.score_budget_bytes
    cols = list(dict.fromkeys(key_cols + ["embedding"] + ([cell_col] if cell_col else [])))

    def emit(batch, rows, probes, vi, qi, sc, qids_):
        take = pa.array(rows[vi])
        arrays = [pa.array(qids_[probes[qi]], type=pa.int64())]
        arrays += [batch.column(c).take(take) for c in key_cols]
        arrays.append(pa.array(sc, type=pa.float64()))
        return pa.RecordBatch.from_arrays(arrays, names=schema.fieldNames())

    def run(batches):
        qids_, Q_, by_cell_ = bc.value
        everyone = np.arange(len(qids_), dtype=np.int64)
        found, kept = [], 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            V = arrow_list_to_matrix(batch.column("embedding"), dim, dtype=None)
            order = key_order(batch, key_cols)
            if by_cell_ is None:
                groups = [(np.arange(len(V)), everyone)]
            else:
                # Each vector is scored only against the probes of its cell.
                vcell = batch.column(cell_col).to_numpy(zero_copy_only=False)
                groups = []
                for cell in np.unique(vcell):
                    probes = by_cell_.get(int(cell))
                    if probes is not None:
                        groups.append((np.nonzero(vcell == cell)[0], probes))
            for rows, probes in groups:
                Qsub = Q_ if probes is everyone else Q_[probes]
                Vsub = V if len(rows) == len(V) else V[rows]
                vi, qi, sc = select_candidates(Qsub, Vsub, k, margin, budget, order[rows])
                if len(vi):
                    found.append(emit(batch, rows, probes, vi, qi, sc, qids_))
            # Carry the best k of every probe on; cut when twice as many have gathered.
            if sum(len(part) for part in found) > 2 * max(kept, k * len(qids_)):
                found = keep_best(found, key_cols, k)
                kept = sum(len(part) for part in found)
        if found:
            yield from keep_best(found, key_cols, k)

    return vectors.select(*cols).mapInArrow(run, schema)


# ---------------------------------------------------------------------------
# Blocked path
# ---------------------------------------------------------------------------


def _blocked_kernel(key_cols: list[str], schema: T.StructType, cfg: SearchConfig):
    k, dim, margin, budget = cfg.k, cfg.dim, cfg.margin, cfg.score_budget_bytes
    arrow_schema = pa.schema(
        [pa.field("query_id", pa.int64())]
        + [pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields[1:-1]]
        + [pa.field("relatedness", pa.float64())]
    )

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return arrow_schema.empty_table()
        qids, Q = _probe_matrix(left, dim)
        V = arrow_list_to_matrix(right.column("embedding"), dim, dtype=None)
        vi, qi, sc = select_candidates(Q, V, k, margin, budget, key_order(right, key_cols))
        take = pa.array(vi, type=pa.int64())
        arrays = [pa.array(qids[qi], type=pa.int64())]
        arrays += [right.column(c).take(take) for c in key_cols]
        arrays.append(pa.array(sc, type=pa.float64()))
        return pa.Table.from_arrays(arrays, schema=arrow_schema)

    return run


def _arrow_type(dtype: T.DataType):
    mapping = {
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.StringType: pa.string(),
        T.DoubleType: pa.float64(),
    }
    for spark_type, arrow_type in mapping.items():
        if isinstance(dtype, spark_type):
            return arrow_type
    raise TypeError(f"unsupported key column type {dtype}")


def _blocked_candidates(
    probes: DataFrame,
    vectors: DataFrame,
    key_cols: list[str],
    cfg: SearchConfig,
    n_probes: int,
    cell_chunks: dict[int, int] | None = None,
    n_vectors: int | None = None,
    cell_col: str | None = None,
) -> DataFrame:
    """Cogroup on (cell, probe block, vector block); every group is bounded.

    ``probes`` may carry ``cell_col`` (one row per probed cell); ``vectors``
    then carries its own cell.  Without cells everything is one cell.
    """
    ship_package(probes.sparkSession)
    p_blocks = max(1, math.ceil(n_probes / cfg.probes_per_block))
    if cell_col is None:
        v_blocks = max(1, math.ceil((n_vectors or 0) / cfg.vectors_per_block))
        chunks_of_p = F.lit(v_blocks)
        chunks_of_v = F.lit(v_blocks)
        p_cell = F.lit(0)
        v_cell = F.lit(0)
    else:
        pairs = []
        for cell, chunks in sorted(cell_chunks.items()):
            pairs += [F.lit(int(cell)), F.lit(int(chunks))]
        chunk_map = F.create_map(*pairs)
        chunks_of_p = F.coalesce(F.element_at(chunk_map, F.col(cell_col)), F.lit(1))
        chunks_of_v = chunks_of_p
        p_cell = F.col(cell_col)
        v_cell = F.col(cell_col)

    # Group keys are bigint on both sides, so both hash alike.
    left = probes.select(
        p_cell.cast("long").alias("_cell"),
        F.pmod(F.xxhash64("query_id"), F.lit(p_blocks)).cast("long").alias("_pblock"),
        F.explode(F.sequence(F.lit(0).cast("long"), (chunks_of_p - 1).cast("long"))).alias("_vblock"),
        "query_id",
        "embedding",
    )
    right = vectors.select(
        v_cell.cast("long").alias("_cell"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(p_blocks - 1).cast("long"))).alias("_pblock"),
        F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), chunks_of_v).cast("long").alias("_vblock"),
        *key_cols,
        "embedding",
    )
    schema = _output_schema(vectors, key_cols)
    keys = ["_cell", "_pblock", "_vblock"]
    # An explicit partition count keeps adaptive execution from folding
    # many compute-heavy block pairs into a few tasks (their bytes are few).
    n = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left.repartition(n, *keys).groupBy(*keys)
        .cogroup(right.repartition(n, *keys).groupBy(*keys))
        .applyInArrow(_blocked_kernel(key_cols, schema, cfg), schema)
    )


# ---------------------------------------------------------------------------
# Public operators
# ---------------------------------------------------------------------------


def top_k_per_probe(candidates: DataFrame, k: int, order: list[Column], rank_col: str = "hit_rank") -> DataFrame:
    """Keep the k best rows per ``query_id`` by ``order``, numbered 1..k."""
    w = Window.partitionBy("query_id").orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def max_broadcast_probes(cfg: SearchConfig) -> int:
    return max(1, cfg.broadcast_bytes // (cfg.dim * 8))


def _bounded_probe_table(probes: DataFrame, cfg: SearchConfig) -> pa.Table | None:
    """The probe table when it passes the size check, else None.

    Collects at most ``max_broadcast_probes + 1`` rows, so an oversized probe
    side never reaches the driver whole.
    """
    if cfg.path == "blocked":
        return None
    selected = probes.select("query_id", "embedding")
    limit = max_broadcast_probes(cfg)
    head = selected.limit(limit + 1).toArrow()
    if cfg.path == "broadcast" and head.num_rows > limit:
        raise ValueError(f"more than {limit} probes exceed the broadcast budget")
    return head if head.num_rows <= limit else None


def exact_candidates(
    probes: DataFrame,
    vectors: DataFrame,
    key_cols: list[str],
    cfg: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Per-slice top-k candidates of an exact scan: ``query_id, *key_cols, relatedness``.

    ``probes`` needs ``query_id, embedding`` and ``vectors`` ``key_cols`` plus
    ``embedding``; both must already hold only valid vectors.
    """
    # Probe vectors may come from a costly model; compute them once, before
    # their number decides how they travel.
    probes = reliable_checkpoint(probes)
    head = _bounded_probe_table(probes, cfg)
    if head is not None:
        return _broadcast_candidates(probes, vectors, key_cols, cfg, probe_table=head)
    n_probes = probes.count()
    n_vectors = vectors.count()
    return _blocked_candidates(probes, vectors, key_cols, cfg, n_probes, n_vectors=n_vectors)


def knn_join(
    probes: DataFrame,
    vectors: DataFrame,
    cfg: SearchConfig = SearchConfig(),
) -> DataFrame:
    """The k stored vectors most similar to each probe, by cosine.

    Probes (``query_id, embedding``) and stored vectors (``id, entry_id,
    embedding``) take part only when valid.  Ties break by vector id.
    Returns ``query_id, hit_rank, embedding_id, entry_id, relatedness``.
    """
    p = valid_probes(probes, cfg.dim)
    v = valid_vectors(vectors, cfg.dim).select("id", "entry_id", "embedding")
    cands = exact_candidates(p, v, ["id", "entry_id"], cfg)
    ranked = top_k_per_probe(cands, cfg.k, [F.col("relatedness").desc(), F.col("id").asc()])
    return ranked.select(
        "query_id",
        F.col("hit_rank").cast("int").alias("hit_rank"),
        F.col("id").alias("embedding_id"),
        "entry_id",
        "relatedness",
    )

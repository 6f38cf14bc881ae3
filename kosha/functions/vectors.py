"""Vector expressions and the NumPy helpers the similarity kernels share.

Column expressions stay inside the JVM (higher-order functions over
``array<float>``); the NumPy helpers run inside Arrow-batched tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DIM = 384


def squared_norm(vec: Column) -> Column:
    """Sum of squares of the elements, in double."""
    return F.aggregate(
        vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def dot(a: Column, b: Column) -> Column:
    """Dot product in double; null when the lengths differ."""
    return F.when(F.size(a) == F.size(b), F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    ))


def cosine_similarity(a: Column, b: Column) -> Column:
    """dot(a, b) / (|a| |b|); null for a zero vector instead of an error."""
    denom = F.sqrt(squared_norm(a)) * F.sqrt(squared_norm(b))
    return F.try_divide(dot(a, b), F.when(denom > 0, denom))


def cosine_distance(a: Column, b: Column) -> Column:
    """1 - cosine similarity (the ``<=>`` operator of vector databases)."""
    return F.lit(1.0) - cosine_similarity(a, b)


def is_valid_vector(vec: Column, dim: int = DEFAULT_DIM) -> Column:
    """Non-null, exactly ``dim`` elements and a finite, non-zero norm.

    NaN sorts above every number, so the upper bound excludes it too.
    """
    norm = squared_norm(vec)
    return vec.isNotNull() & (F.size(vec) == F.lit(dim)) & (norm > F.lit(0.0)) & (norm < F.lit(float("inf")))


# ---------------------------------------------------------------------------
# NumPy helpers (executed inside tasks)
# ---------------------------------------------------------------------------


def accurate_rowsum(products: np.ndarray) -> np.ndarray:
    """Row sums with Neumaier compensation, in a fixed element order.

    Float32 inputs multiply exactly in float64, so the only rounding is in
    the sum.  A compensated sum in a fixed order is nearly exact and, more
    importantly, gives bit-identical results for identical rows wherever they
    sit in a batch, so copies of one vector tie exactly and the id decides.
    """
    cols = np.ascontiguousarray(products.T)
    s = np.zeros(cols.shape[1], dtype=np.float64)
    c = np.zeros_like(s)
    for x in cols:
        t = s + x
        c += np.where(np.abs(s) >= np.abs(x), (s - t) + x, (x - t) + s)
        s = t
    return s + c


def accurate_norms(mat: np.ndarray, rows: int = 4096) -> np.ndarray:
    """Length of every row in double precision, worked out ``rows`` at a time."""
    norms = np.empty(len(mat), dtype=np.float64)
    for lo in range(0, len(mat), rows):
        part = mat[lo : lo + rows].astype(np.float64)
        norms[lo : lo + rows] = np.sqrt(accurate_rowsum(part * part))
    return norms


def stack_vectors(values, dim: int) -> np.ndarray:
    """Turn a sequence of equal-length arrays into an ``(n, dim)`` float64 matrix."""
    if len(values) == 0:
        return np.zeros((0, dim), dtype=np.float64)
    return np.asarray(np.stack([np.asarray(v, dtype=np.float64) for v in values]), dtype=np.float64)


def arrow_list_to_matrix(arr, dim: int, dtype=np.float64) -> np.ndarray:
    """A pyarrow list<float> array whose rows all have ``dim`` elements -> matrix.

    With a ``dtype`` of None the elements keep their stored type and are not copied.
    """
    import pyarrow as pa

    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, dim), dtype=dtype)
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return (flat if dtype is None else flat.astype(dtype)).reshape(n, dim)

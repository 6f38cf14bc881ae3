"""Exact Jaccard join of documents on word shingles, by pivots and distance windows.

The Jaccard distance is a metric, but nearly all pairs of unrelated texts lie at
distance one, so documents alone make no useful pivots for a whole corpus.  The
join therefore narrows in three steps:

1. *Regions.*  Each document falls into the regions of its nearest pivot
   shingles: the shingles that come first in random orders of all shingles.
   ``regions_for`` sets how many orders are combined, so that two documents at
   the threshold share no region with a chance below one in a million.
2. *Pivot documents.*  Every document of a region is compared with the region's
   pivot.  Documents within the threshold are linked to it, which settles all
   pairs among them.
3. *Windows.*  What is left in a region is split recursively around pivots.  The
   triangle inequality bounds how far apart two similar documents can lie, so
   those near a border are copied across it.  Survivors are compared exactly.

All links reported come from exact set sizes, never from an estimate.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kosha.llm.components import connected_components
from kosha.llm.narrowing import only_documents, without_rows
from kosha.llm.words import as_longs, hash_words, mix, shingle, text_slices
from kosha.session import reliable_checkpoint, scratch_dir, ship_package

PROFILE_PARTS = 128
BLOCK_ROWS = 2000
LEAF_ROWS = 256


def regions_for(percent: int, missed: float = 1e-6) -> tuple[int, int]:
    """Number of orders combined in one region, and of regions per document.

    Takes the most selective regions that need at most 40 per document.
    """
    similarity, best = percent / 100, (1, 40)
    for orders in range(1, 9):
        regions = math.ceil(math.log(missed) / math.log1p(-(similarity**orders))) if similarity < 1 else 1
        if regions <= 40:
            best = (orders, regions)
    return best


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, an empty one has none."""
    if len(hashes) == 0:
        return hashes
    return np.unique(shingle(hashes, min(width, len(hashes))))


def fingerprint(shingles: np.ndarray) -> np.uint64:
    """A hash of a whole shingle set."""
    return np.sum(mix(shingles ^ np.uint64(len(shingles))), dtype=np.uint64)


def _shingle_sets(texts: pa.Array, width: int):
    for part in text_slices(texts):
        hashes, bounds = hash_words(part)
        for row in range(len(part)):
            yield shingle_set(hashes[bounds[row] : bounds[row + 1]], width)


def _lowest_shingles(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(values), 1024):
        ranks = (values[start : start + 1024] ^ offsets[:, None]) * factors[:, None]
        np.minimum(lowest, ranks.min(axis=1), out=lowest)
    return lowest


def _describe(width: int, orders: int, regions: int):
    """Column function: shingle count, fingerprint, regions and profile of a text."""
    random = np.random.default_rng(20)
    factors = random.integers(0, 2**32, orders * regions, dtype=np.uint32) | np.uint32(1)
    offsets = random.integers(0, 2**32, orders * regions, dtype=np.uint32)
    places = np.arange(1, orders * regions + 1, dtype=np.uint64).reshape(regions, orders)

    @arrow_udf("n_shingles long, fingerprint long, regions array<long>, profile binary")
    def describe(texts: pa.Array) -> pa.Array:
        counts, prints, keys, ends, profiles = [], [], [], [0], []
        for found in _shingle_sets(texts, width):
            counts.append(len(found))
            prints.append(fingerprint(found))
            if len(found):
                lowest = _lowest_shingles(found, factors, offsets).astype(np.uint64).reshape(regions, orders)
                keys.append(mix(np.sum(mix(lowest + (places << np.uint64(32))), axis=1, dtype=np.uint64)))
            ends.append(ends[-1] + (regions if len(found) else 0))
            parts = np.bincount((found & np.uint64(PROFILE_PARTS - 1)).astype(np.int64), minlength=PROFILE_PARTS)
            profiles.append(parts.astype("<u4").tobytes())
        keys = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        return pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int64()),
                pa.array(as_longs(np.array(prints, dtype=np.uint64))),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(as_longs(keys))),
                pa.array(profiles, pa.binary()),
            ],
            names=["n_shingles", "fingerprint", "regions", "profile"],
        )

    return describe


def _shingles(width: int):
    @arrow_udf("fingerprint long, shingles array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(texts):
            sets = list(_shingle_sets(part, width))
            prints = np.array([fingerprint(found) for found in sets], dtype=np.uint64)
            ends = np.concatenate(([0], np.cumsum([len(found) for found in sets]))).astype(np.int32)
            values = pa.ListArray.from_arrays(pa.array(ends), pa.array(as_longs(np.concatenate(sets))))
            parts.append(pa.StructArray.from_arrays([pa.array(as_longs(prints)), values], names=["fingerprint", "shingles"]))
        kind = pa.struct([("fingerprint", pa.int64()), ("shingles", pa.list_(pa.int64()))])
        return pa.concat_arrays([part.cast(kind) for part in parts]) if parts else pa.array([], kind)

    return shingles


def close_pairs(
    profiles: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int, rows: np.ndarray | None = None
) -> set[tuple[int, int]]:
    """Row pairs of different groups that the distance bounds can't rule out.

    A profile counts a set's members in fixed parts of the universe.  The sum
    of absolute differences of two profiles never exceeds the number of members
    that only one set has, and it is a metric: large inputs are split around
    pivots, and rows near a border join both sides.
    """
    if rows is None:
        rows = np.arange(len(sizes))
    if len(rows) <= LEAF_ROWS:
        return _compare_all(profiles, sizes, groups, percent, rows)
    radius = (100 - percent) * 2 * int(sizes[rows].max()) // (100 + percent)
    pivots = rows[np.linspace(0, len(rows) - 1, 8).astype(int)]
    distances = np.stack([np.abs(profiles[rows] - profiles[p]).sum(axis=1) for p in pivots])
    home = distances.argmin(axis=0)
    near = distances <= distances.min(axis=0) + 2 * radius
    parts = [rows[near[p]] for p in range(len(pivots)) if (home == p).any()]
    if sum(len(part) ** 2 for part in parts) > 0.75 * len(rows) ** 2:
        return _compare_all(profiles, sizes, groups, percent, rows)
    return set().union(*(close_pairs(profiles, sizes, groups, percent, part) for part in parts))


def _compare_all(profiles, sizes, groups, percent, rows) -> set[tuple[int, int]]:
    found = set()
    for place, row in enumerate(rows[:-1]):
        others = rows[place + 1 :]
        others = others[groups[others] != groups[row]]
        apart = np.abs(profiles[others] - profiles[row]).sum(axis=1)
        close = others[(100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[row])]
        found.update((min(row, other), max(row, other)) for other in close.tolist())
    return found


def _window_pairs(percent: int):
    def pairs(table: pa.Table) -> pa.Table:
        prints = table["fingerprint"].to_numpy()
        profiles = np.frombuffer(b"".join(table["profile"].to_pylist()), "<u4").astype(np.int32)
        found = close_pairs(
            profiles.reshape(len(prints), PROFILE_PARTS),
            table["n_shingles"].to_numpy(),
            table["root"].to_numpy(),
            percent,
        )
        left, right = (np.array([p[i] for p in found], dtype=np.int64) for i in (0, 1))
        return pa.table({"a": prints[left], "b": prints[right]})

    return pairs


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets are similar enough, by exact set sizes."""
    left = sets.select(F.col("fingerprint").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("fingerprint").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.where((100 + percent) * shared >= percent * (F.size("left") + F.size("right"))).select("a", "b")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by chains of links between similar texts.

    Two documents link when their sets of distinct ``width``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100.  A text of fewer words
    is one shingle.  Reads ``doc_id`` and ``text``; returns one row per input
    row with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id that links reach from it, itself included.

    Null and empty texts link with nothing.  Rows with a null doc_id can't be
    named as partners: they link with nothing and have a null component.  Rows
    that repeat a doc_id count as one document.  An empty table gives an empty
    result.  Other columns are ignored.

    Equal texts collapse first, by a 64-bit fingerprint of the shingle set, so
    thousands of copies cost no more than one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    orders, regions = regions_for(percent)
    path = scratch_dir(spark, "shingle-sets")
    described = docs.select("doc_id", _describe(width, orders, regions)("text").alias("d"))
    described.select("doc_id", "d.*").write.parquet(f"{path}/described")
    described = spark.read.parquet(f"{path}/described")

    texts = (
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
    )
    copies = (
        described.where("n_shingles > 0 and doc_id is not null").select("doc_id", "fingerprint")
        .join(texts, "fingerprint").where("doc_id <> first_id").select("doc_id", "fingerprint")
    )
    placed = without_rows(described.where("n_shingles > 0 and doc_id is not null"), copies).select(
        "fingerprint", F.explode("regions").alias("region")
    )
    shared = placed.groupBy("region").agg(F.min("fingerprint").alias("first"), F.max("fingerprint").alias("last"))
    members = reliable_checkpoint(placed.join(shared.where("first <> last").select("region"), "region").distinct())
    sizes = members.groupBy("region").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("fingerprint").cast("decimal(38,0)")).alias("members")
    )
    members = members.join(sizes, "region")
    # The original of a family of copies shares regions with most of them, which
    # makes it the pivot that settles most pairs.
    central = members.groupBy("fingerprint").agg(F.sum("n").alias("company"))
    pivots = members.join(central, "fingerprint").groupBy("region", "members").agg(F.max_by("fingerprint", "company").alias("pivot"))
    # Regions with the same members need to be joined only once.
    pivots = pivots.groupBy("members").agg(F.min_by("region", "region").alias("region"), F.min_by("pivot", "region").alias("pivot"))
    members = reliable_checkpoint(members.select("region", "fingerprint", "n").join(pivots.select("region", "pivot"), "region"))

    wanted = members.select("fingerprint").distinct().join(texts, "fingerprint")
    wanted = reliable_checkpoint(wanted)
    sets = (
        only_documents(docs.select("doc_id", "text"), wanted.select(F.col("first_id").alias("doc_id")))
        .join(wanted.select(F.col("first_id").alias("doc_id"), F.col("fingerprint").alias("wanted")), "doc_id")
        .select("wanted", _shingles(width)("text").alias("s"))
    )
    sets.select("wanted", "s.*").write.parquet(f"{path}/sets")
    # Filtering only now keeps the optimizer from hashing all texts below the join.
    sets = spark.read.parquet(f"{path}/sets").where("wanted = fingerprint").select("fingerprint", "shingles")

    to_pivot = members.where("fingerprint <> pivot").select(F.col("fingerprint").alias("a"), F.col("pivot").alias("b"))
    links = reliable_checkpoint(_links(to_pivot.distinct(), sets, percent))
    roots = connected_components(links)

    rooted = members.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    open_regions = rooted.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    profiles = described.where("n_shingles > 0").select("fingerprint", "n_shingles", "profile").dropDuplicates(["fingerprint"])
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    block = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    left = (
        rooted.join(open_regions.select("region"), "region", "left_semi")
        .join(profiles, "fingerprint")
        .withColumn("block", block)
        # Every two blocks of a large region meet in a group of their own.
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "region", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "fingerprint", "n_shingles", "profile", "root",
        )
    )
    pairs = left.groupBy("region", "low", "high").applyInArrow(_window_pairs(percent), "a long, b long")
    more = _links(reliable_checkpoint(pairs.distinct()), sets, percent)
    # The roots found so far stand for the first links, already contracted.
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    named = (
        texts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "root").select("fingerprint", "component_id")
    return described.select("doc_id", "n_shingles", "fingerprint").join(named, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def near_copies_job(spark, base_dir: str) -> DataFrame:
    """Link documents that share at least 90% of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), width=3, percent=90)

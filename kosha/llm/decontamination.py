"""Benchmark items hidden in documents, by size-partitioned MinHash containment search.

A short item is a tiny part of a long document, so comparing whole documents
would miss it.  Items are grouped by size, and for each group the document is
seen as overlapping windows a little longer than the items.  An item and the
window around it then agree on several of their lowest shingle hashes, at any
document length.  Every candidate is verified on exact shingle sets.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kosha.llm.words import hash_words, shingle, text_slices
from kosha.session import reliable_checkpoint, ship_package

ORDERS = 24
BLOCK_BYTES = 32 << 20
LEAKS = "array<struct<item_id: long, containment: double>>"


class ItemIndex:
    """The lowest hashes of a block of items, by item size."""

    def __init__(self, items: list[tuple[int | None, str]], width: int, threshold: float):
        random = np.random.default_rng(7)
        self.factors = random.integers(0, 2**32, ORDERS, dtype=np.uint32) | np.uint32(1)
        self.offsets = random.integers(0, 2**32, ORDERS, dtype=np.uint32)
        self.width, self.threshold = width, threshold
        self.items = []
        by_size: dict[int, list[int]] = {}
        for item_id, text in items:
            found = np.unique(shingle(hash_words(pa.array([text], pa.string()))[0], width))
            if len(found):
                by_size.setdefault(len(found).bit_length() - 1, []).append(len(self.items))
                self.items.append((item_id, found))
        self.sizes = {size: self._lowest(members) for size, members in sorted(by_size.items())}

    def ranks(self, shingles: np.ndarray, order: int) -> np.ndarray:
        return ((shingles >> np.uint64(32)).astype(np.uint32) ^ self.offsets[order]) * self.factors[order]

    def _lowest(self, members: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each order: the sorted lowest hashes and their items."""
        found = []
        for order in range(ORDERS):
            lowest = np.array([self.ranks(self.items[m][1], order).min() for m in members], dtype=np.uint32)
            by_rank = np.argsort(lowest, kind="stable")
            found.append((lowest[by_rank], np.array(members)[by_rank]))
        return found

    @cached_property
    def tables(self) -> tuple[np.uint32, dict[tuple[int, int], np.ndarray]]:
        """Which hash prefixes occur, by size and order; built where it is used, never sent."""
        bits = min(22, len(self.items).bit_length() + 8)
        shift, tables = np.uint32(32 - bits), {}
        for size, lowest in self.sizes.items():
            for order, (ranks, _) in enumerate(lowest):
                tables[size, order] = np.zeros(1 << bits, dtype=bool)
                tables[size, order][ranks >> shift] = True
        return shift, tables

    def candidates(self, shingles: np.ndarray, row_ends: np.ndarray) -> np.ndarray:
        """(row, item) pairs for which a window of the row agrees with the item."""
        found = [np.empty((0, 2), dtype=np.int64)]
        shift, tables = self.tables
        for order in range(ORDERS):
            blocks, step = self.ranks(shingles, order), 1
            for size, lowest in self.sizes.items():
                # Windows start every `step` shingles and hold any item of this size.
                while step < (1 << size) // 2:
                    if len(blocks) % 2:
                        blocks = np.append(blocks, np.uint32(0xFFFFFFFF))
                    blocks, step = np.minimum(blocks[::2], blocks[1::2]), step * 2
                span = 5 if step > 1 else (2 << size) - 1
                windows = np.concatenate((blocks, np.full(span - 1, 0xFFFFFFFF, dtype=np.uint32)))
                count = len(blocks)
                lowest_in = windows[:count]
                for step_on in range(1, span):
                    lowest_in = np.minimum(lowest_in, windows[step_on : step_on + count])
                ranks, members = lowest[order]
                places = np.flatnonzero(tables[size, order][lowest_in >> shift])
                left = np.searchsorted(ranks, lowest_in[places], side="left")
                right = np.searchsorted(ranks, lowest_in[places], side="right")
                hits = right - left
                places, item = np.repeat(places, hits), np.repeat(left, hits)
                item = members[item + np.arange(len(item)) - np.repeat(np.cumsum(hits) - hits, hits)]
                # A window may reach into the following rows.
                first = np.searchsorted(row_ends, places * step, side="right")
                last = np.searchsorted(row_ends, (places + span) * step - 1, side="right")
                rows = np.minimum(last, len(row_ends) - 1) - first + 1
                row = np.repeat(first, rows) + np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
                found.append(np.stack((row, np.repeat(item, rows)), axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, texts: pa.Array) -> list[list[dict]]:
        hashes, bounds = hash_words(texts)
        leaks: list[list[dict]] = [[] for _ in range(len(texts))]
        shingles = shingle(hashes, self.width)
        if not len(shingles) or not self.items:
            return leaks
        for row, item in self.candidates(shingles, bounds[1:]).tolist():
            item_id, wanted = self.items[item]
            own = shingles[bounds[row] : max(bounds[row], bounds[row + 1] - self.width + 1)]
            share = float(np.isin(wanted, own).mean())
            if share >= self.threshold:
                leaks[row].append({"item_id": item_id, "containment": share})
        return leaks


def _search(index: ItemIndex):
    @arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        return pa.array([row for part in text_slices(texts) for row in index.search(part)], kind)

    return search


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Add ``leaks``: the benchmark items that each document contains.

    A document contains an item when it holds at least ``threshold`` of the
    item's distinct ``width``-word shingles.  Items of fewer words are too short
    to be evidence and never match, nor do null and empty texts (on either
    side): such documents get an empty list.  Repeated rows are each judged
    alike, an item listed twice is reported twice, and a null item_id is
    reported as null.  Other columns pass through; a column already named
    ``leaks`` is replaced.

    Items travel to the documents in blocks of at most 32 MB of text, so a
    benchmark of any size is searched; each further block costs one more pass.
    """
    ship_package(docs.sparkSession)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    found = docs.withColumn("leaks", F.array().cast(LEAKS))
    for block in range(blocks):
        members = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).orderBy("item_id", "text")
        index = ItemIndex([tuple(row) for row in members.collect()], width, threshold)
        if block:
            found = reliable_checkpoint(found)
        leaks = _search(index)("text")
        found = found.withColumn("leaks", F.concat("leaks", leaks) if block else leaks)
    return found


def benchmark_leaks_job(spark, base_dir: str) -> DataFrame:
    """List every benchmark item found in a document, with the share of it found."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    found = find_leaks(docs, items).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.containment")

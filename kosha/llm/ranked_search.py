"""Ranked lexical search for benchmark items, by the Best Position Algorithm.

1. One pass over the texts keeps what the search needs: how long each document
   is, and how often it holds each term of the items.  Document frequencies and
   the average length are plain aggregates of that table.
2. Every task turns its documents into impact lists: for each term, the
   documents in order of how much the term adds to their score.  An item reads
   the lists of its terms from the top.  Each document met is looked up in all
   lists at once, which gives its whole score and marks its places there.
3. The first unmarked place of a list bounds what the list can still add to any
   document not met yet.  The search ends when the sum of these bounds is below
   the last of the best scores.  It goes on when they are equal, because a tie
   can still go to a smaller doc_id.
4. The best documents of all tasks are ranked per item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kosha.llm.words import hash_words, text_slices
from kosha.session import scratch_dir, ship_package

ITEM_BYTES = 8 << 20
LIST_ENTRIES = 2_000_000
FIRST_READ = 32
RANKED = "item_id long, rank int, doc_id long, score long"

# Terms consist of ASCII letters and digits and of all characters beyond ASCII.
IN_TERM = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def _term_counts(wanted: np.ndarray):
    """Column function: number of terms in a text, and the count of each wanted one.

    ``wanted`` holds sorted term hashes; ``terms`` are places in it.
    """

    @arrow_udf("n_terms long, terms array<int>, counts array<int>")
    def term_counts(texts: pa.Array) -> pa.Array:
        sizes, ends, terms, counts = [np.empty(0, np.int64)], [np.zeros(1, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for part in text_slices(texts):
            hashes, bounds = hash_words(part, IN_TERM)
            place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            hits = np.flatnonzero(wanted[place] == hashes)
            row = np.searchsorted(bounds, hits, side="right") - 1
            found, times = np.unique(row * len(wanted) + place[hits], return_counts=True)
            sizes.append(np.diff(bounds))
            ends.append(ends[-1][-1] + np.cumsum(np.bincount(found // len(wanted), minlength=len(part))))
            terms.append(found % len(wanted))
            counts.append(times)
        ends = pa.array(np.concatenate(ends), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c), pa.int32())) for c in (terms, counts)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), *lists], names=["n_terms", "terms", "counts"])

    return term_counts


class ImpactLists:
    """The documents of each term, those first to which it adds most.

    ``rows`` (numbers of documents, from 0), ``terms`` and ``impacts`` (above 0)
    describe one entry each.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((-impacts, terms))
        self.rows, self.impacts = rows[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.n_rows = int(rows.max()) + 1 if len(rows) else 0
        keys = terms[order] * self.n_rows + self.rows
        self.places = np.argsort(keys)
        self.keys = keys[self.places]
        self.searches = 0
        # The last search that met a document, and that marked a place in a list.
        self.met, self.marked = np.zeros(self.n_rows, np.int64), np.zeros(len(rows), np.int64)

    def look_up(self, terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Impact of each term (down) on each document (across); marks their places."""
        wanted = (terms[:, None] * self.n_rows + rows).ravel()
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        held = np.flatnonzero(self.keys[at] == wanted)
        places = self.places[at[held]]
        self.marked[places] = self.searches
        found = np.zeros(len(wanted), np.int64)
        found[held] = self.impacts[places]
        return found.reshape(len(terms), len(rows))

    def search(self, terms: np.ndarray, repeats: np.ndarray, limit: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them all of the best ``limit`` that score ``least`` or more."""
        self.searches += 1
        held = self.starts[terms + 1] > self.starts[terms]
        terms, repeats = terms[held], repeats[held]
        starts, ends = self.starts[terms], self.starts[terms + 1]
        best_position = starts.copy()
        rows, scores, depth, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, FIRST_READ
        while len(terms):
            reads = starts[:, None] + np.arange(depth, depth + step)
            new = np.unique(self.rows[reads[reads < ends[:, None]]])
            new = new[self.met[new] != self.searches]
            self.met[new] = self.searches
            rows, scores = np.append(rows, new), np.append(scores, repeats @ self.look_up(terms, new))
            for i, (place, end) in enumerate(zip(best_position.tolist(), ends.tolist())):
                unmarked = self.marked[place:end] != self.searches
                best_position[i] = place + unmarked.argmax() if unmarked.any() else end
            unread = best_position < ends
            threshold = int(repeats[unread] @ self.impacts[best_position[unread]])
            if len(scores) >= limit:
                least = max(least, int(np.partition(scores, -limit)[-limit]))
            if not unread.any() or threshold < least:
                break
            depth, step = depth + step, step * 2
        return rows, scores


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches until they hold about LIST_ENTRIES entries."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= LIST_ENTRIES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _impact_lists(block: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int) -> ImpactLists:
    column = {name: block[name].combine_chunks() for name in ("n_terms", "terms", "counts")}
    rows = np.repeat(np.arange(len(block)), np.diff(column["terms"].offsets.to_numpy()))
    terms, counts = (column[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
    lengths = 75 + 25 * column["n_terms"].to_numpy() * n_docs // n_terms
    impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * lengths[rows]))
    kept = impacts > 0
    return ImpactLists(rows[kept], terms[kept], impacts[kept], len(weights))


def _searcher(items: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, limit: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for block in _blocks(batches):
            ids = block["doc_id"].to_numpy()
            lists = _impact_lists(block, weights, n_docs, n_terms)
            for i, (_, terms, repeats) in enumerate(items):
                docs, scores = best[i]
                least = int(scores[-1]) if len(scores) == limit else 0
                rows, found = lists.search(terms, repeats, limit, least)
                docs, scores = np.append(docs, ids[rows]), np.append(scores, found)
                order = np.lexsort((docs, -scores))[:limit]
                best[i] = docs[order], scores[order]
        item_ids = np.repeat(np.array([item[0] for item in items], np.int64), [len(docs) for docs, _ in best])
        docs, scores = (np.concatenate(c) for c in zip(*best))
        yield pa.RecordBatch.from_arrays([pa.array(item_ids), pa.array(docs), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return search


def _items(rows: list) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
    """All terms of the items, sorted, and per item its terms (as places there) and their counts."""
    hashes, bounds = hash_words(pa.array([row.text for row in rows], pa.string()), IN_TERM)
    wanted, places = np.unique(hashes, return_inverse=True)
    parts = (np.unique(places[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:]))
    return wanted, [(row.item_id, *part) for row, part in zip(rows, parts) if len(part[0])]


def rank_documents(docs: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """List the ``limit`` documents that match each item best.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, A-Z
    counted as a-z.  A document's score sums, over the terms of the item,
    repeats included, the weight of the term (higher the fewer documents hold
    it) times a share that rises with its count and falls with the length of the
    document.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``;
    equal scores rank by doc_id, and documents that score 0 are left out.

    Null and empty texts have no terms: such items have no rows, and such
    documents neither match nor count.  Rows with a null id can't be named and
    are left out.  Documents that repeat a doc_id are ranked one by one; items
    that repeat an item_id are one item with the terms of their distinct texts.
    An empty table gives an empty result.  Other columns are ignored.

    Items travel to the documents in blocks of about 8 MB of text.  A block
    reads the texts once and stores the counts of its own terms only.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    items = (
        items.where("item_id is not null and text is not null")
        .groupBy(F.col("item_id").cast("long").alias("item_id"))
        .agg(F.concat_ws("\n", F.array_sort(F.collect_set("text"))).alias("text"))
    )
    blocks = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // ITEM_BYTES + 1
    ranked = spark.createDataFrame([], RANKED)
    for block in range(blocks):
        wanted, searched = _items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect())
        if not searched:
            continue
        path = scratch_dir(spark, "term-counts")
        docs.select("doc_id", _term_counts(wanted)("text").alias("t")).select("doc_id", "t.*").where("n_terms > 0").write.parquet(path)
        counted = spark.read.parquet(path)
        n_docs, n_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
        frequencies = np.zeros(len(wanted), np.int64)
        for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequencies[term] = held
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequencies + 1))).astype(np.int64)
        search = _searcher(searched, weights, n_docs, n_terms, limit)
        best = counted.mapInArrow(search, "item_id long, doc_id long, score long").where("score > 0")
        rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= limit)
        ranked = ranked.union(best.select("item_id", "rank", "doc_id", "score"))
    return ranked


def benchmark_search_job(spark, base_dir: str) -> DataFrame:
    """Find the 20 documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return rank_documents(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))

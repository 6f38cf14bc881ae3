"""Fuzzy passages that documents share, by collinear chaining of k-mer seeds.

1. Exact copies of a text are set aside: they share all of it with the first one.
2. Every other document is reduced to seeds: a quarter of its five-word k-mers,
   chosen by their own hash, so an edit hides only the seeds it touches.  A run
   without a chosen k-mer gives its lowest one.
3. Every two holders of a rare seed are matched.  A common seed is joined with each
   common seed that follows within a passage's length, and every two holders of
   such a link are matched if it is rare.  Holders of a common link share about
   a passage already, so all are matched with the smallest doc_id among them.
   A passage in a third of the corpus then costs a few matches per document.
4. The matches of two documents are chained through a Fenwick tree: in order in
   both texts, with a cost for gaps.
5. The stretches around each chain are aligned word by word, cut where the texts
   differ, extended at both ends, and kept if long and similar enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kosha.llm.narrowing import only_documents, without_rows
from kosha.llm.words import as_longs, hash_words, mix, shingle, text_slices
from kosha.session import scratch_dir, ship_package

WIDTH = 5
RUN = 16
MARGIN = 32
LONGEST_GAP = 64
GAP_COST = 1 / LONGEST_GAP
# K-mers with a lower hash are seeds wherever they stand.
CHOSEN = np.uint64(1 << 62)
# Seeds with more holders are common.
FEW = 16
# Words beside a seed that are compared, by one bit each, before any text is read.
BESIDE = 16
SHORT_CHAIN = 8
SLICE_ROWS = 128
# Chains of a single match that are compared at once.
SINGLE_MATCHES = 4096
# Stretches of text begin and end at multiples of BLOCK words, so that documents that
# share a passage ask for the same stretch of its source.
BLOCK = 64

WORD = r"[^\x20\x09-\x0D]+"
CHAINS = (
    "array<struct<own_first: int, own_last: int, source_first: int, source_last: int, "
    "chains: array<struct<at: array<int>, source_at: array<int>>>>>"
)
PASSAGES = "array<struct<start_word: int, n_words: int, source_start_word: int, source_n_words: int, identity: double>>"


def _slide(values: np.ndarray, choose) -> np.ndarray:
    """``choose`` over each run of RUN values (a power of two)."""
    step = 1
    while step < RUN:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def seed_places(kmers: np.ndarray) -> np.ndarray:
    """Places of all k-mers with a low hash, and of the lowest one of every run."""
    if len(kmers) < RUN:
        return np.flatnonzero((kmers < CHOSEN) | (kmers == kmers.min())) if len(kmers) else np.empty(0, np.int64)
    lowest = _slide(kmers, np.minimum)
    padding = np.zeros(RUN - 1, dtype=kmers.dtype)
    return np.flatnonzero((kmers < CHOSEN) | (_slide(np.concatenate((padding, lowest, padding)), np.maximum) == kmers))


def _following_bits(hashes: np.ndarray) -> np.ndarray:
    """One bit of each of the BESIDE words from every place on, the nearest lowest."""
    bits = np.concatenate((hashes & np.uint64(1), np.zeros(BESIDE, np.uint64))).astype(np.int32)
    step = 1
    while step < BESIDE:
        bits[:-step] |= bits[step:] << step
        step *= 2
    return bits & ((1 << BESIDE) - 1)


def _in_slices(rows: Iterable[list], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from an iterable, holding few rows as Python objects at a time."""
    parts, rows = [pa.array([], pa.list_(kind))], iter(rows)
    while part := list(islice(rows, SLICE_ROWS)):
        parts.append(pa.array(part, pa.list_(kind)))
    return pa.concat_arrays(parts)


def _distinct_seeds():
    @arrow_udf("array<long>")
    def seeds(texts: pa.Array) -> pa.Array:
        found, ends = [np.empty(0, np.uint64)], [0]
        for part in text_slices(texts):
            hashes, bounds = hash_words(part)
            for row in range(len(part)):
                kmers = shingle(hashes[bounds[row] : bounds[row + 1]], WIDTH)
                found.append(np.unique(kmers[seed_places(kmers)]))
                ends.append(ends[-1] + len(found[-1]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(as_longs(np.concatenate(found))))

    return seeds


def _first_places(keys: np.ndarray) -> np.ndarray:
    """Whether each key stands at its first place."""
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _seeds():
    @arrow_udf("array<struct<seed: long, at: int, first: boolean, beside: int>>")
    def seeds(texts: pa.Array) -> pa.Array:
        columns, ends = [[np.empty(0, kind)] for kind in (np.uint64, np.int32, bool, np.int32)], [0]
        for part in text_slices(texts):
            hashes, bounds = hash_words(part)
            right, left = _following_bits(hashes), _following_bits(hashes[::-1])
            for row in range(len(part)):
                kmers = shingle(hashes[bounds[row] : bounds[row + 1]], WIDTH)
                places = seed_places(kmers)
                whole = places + bounds[row]
                beside = left[len(hashes) - whole] << BESIDE | right[whole + WIDTH]
                for column, values in zip(columns, (kmers[places], places.astype(np.int32), _first_places(kmers[places]), beside)):
                    column.append(values)
                ends.append(ends[-1] + len(places))
        values = [np.concatenate(column) for column in columns]
        found = pa.StructArray.from_arrays(
            [pa.array(as_longs(values[0])), *map(pa.array, values[1:])], names=["seed", "at", "first", "beside"]
        )
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    return seeds


def _links(min_words: int):
    """Column function: a key for every two common seeds that fit into one passage."""
    reach = max(WIDTH, min_words - WIDTH)

    @arrow_udf("array<struct<seed: long, at: int, first: boolean>>")
    def links(found: pa.Array) -> pa.Array:
        columns, ends = [[np.empty(0, kind)] for kind in (np.uint64, np.int32, bool)], [0]
        for row in range(len(found)):
            seeds = found[row].values
            at, values = seeds.field("at").to_numpy(), seeds.field("seed").to_numpy().view(np.uint64)
            keys, places = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
            for step in range(1, len(at)):
                apart = at[step:] - at[:-step]
                if apart.min() > reach:
                    break
                wanted = (apart >= WIDTH) & (apart <= reach)
                keys.append(mix(values[:-step][wanted] * np.uint64(3) + values[step:][wanted]))
                places.append(at[:-step][wanted])
            keys, places = np.concatenate(keys), np.concatenate(places)
            order = np.argsort(places, kind="stable")
            for column, made in zip(columns, (keys[order], places[order], _first_places(keys[order]))):
                column.append(made)
            ends.append(ends[-1] + len(keys))
        values = [np.concatenate(column) for column in columns]
        made = pa.StructArray.from_arrays([pa.array(as_longs(values[0])), *map(pa.array, values[1:])], names=["seed", "at", "first"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), made)

    return links


class HighestBefore:
    """A Fenwick tree that gives the highest value put in at any place before another."""

    def __init__(self, size: int):
        self.values: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.values):
            if value > self.values[place]:
                self.values[place] = value
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        best = self.values[0]
        while place:
            best = max(best, self.values[place])
            place &= place - 1
        return best


def _cut_at_gaps(chain: list[int], at: list[int], source_at: list[int]) -> list[list[int]]:
    """Cut a chain where neighbours are more than LONGEST_GAP words apart in either text."""
    parts = [chain[:1]]
    for a, b in zip(chain, chain[1:]):
        if max(at[b] - at[a], source_at[b] - source_at[a]) > LONGEST_GAP:
            parts.append([])
        parts[-1].append(b)
    return parts


def chain_matches(at: list[int], source_at: list[int]) -> list[list[int]]:
    """Split distinct matches into chains that run forward in both texts; returns their indices.

    A chain scores one per match minus GAP_COST for each word between matches.
    Neighbours in a chain are at most LONGEST_GAP words apart in either text.
    """
    order = sorted(range(len(at)), key=lambda i: (at[i], -source_at[i]))
    if len({a - b for a, b in zip(at, source_at)}) == 1:
        return _cut_at_gaps(order, at, source_at)
    rank = {place: i for i, place in enumerate(sorted(set(source_at)))}
    tree, before, score = HighestBefore(len(rank)), [-1] * len(at), [1.0] * len(at)
    for i in order:
        distance = GAP_COST * (at[i] + source_at[i]) / 2
        best, j = tree.before(rank[source_at[i]])
        if best > distance:
            score[i], before[i] = 1 + best - distance, j
        tree.put(rank[source_at[i]], (score[i] + distance, i))
    used, chains = [False] * len(at), []
    for i in sorted(order, key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains += _cut_at_gaps(chain[::-1], at, source_at)
    return chains


def neighbouring(chains: list[tuple[list[int], list[int]]]) -> list[dict]:
    """Put chains whose stretches touch in both texts together, with those stretches in blocks."""
    groups: list[dict] = []
    for at, source_at in sorted(chains):
        first, last = max(at[0] - BLOCK, 0) // BLOCK, (at[-1] + WIDTH + BLOCK) // BLOCK
        source_first, source_last = max(source_at[0] - BLOCK, 0) // BLOCK, (source_at[-1] + WIDTH + BLOCK) // BLOCK
        group = groups[-1] if groups else None
        if group and first <= group["own_last"] and source_first <= group["source_last"] and group["source_first"] <= source_last:
            group["own_last"] = max(last, group["own_last"])
            group["source_first"] = min(source_first, group["source_first"])
            group["source_last"] = max(source_last, group["source_last"])
        else:
            group = {"own_first": first, "own_last": last, "source_first": source_first, "source_last": source_last, "chains": []}
            groups.append(group)
        group["chains"].append({"at": at, "source_at": source_at})
    return groups


def _packed_match() -> Column:
    """A match as one number, which takes less room and time to collect than a struct."""
    at, source_at, alike = (F.col(name).cast("long") for name in ("at", "source_at", "alike"))
    return F.shiftleft(at, 32).bitwiseOR(F.shiftleft(source_at, 1)).bitwiseOR(alike)


def _chains():
    """Column function: the chains of the matches that ``_packed_match`` gives."""
    chain = pa.struct([("at", pa.list_(pa.int32())), ("source_at", pa.list_(pa.int32()))])
    edges = [(name, pa.int32()) for name in ("own_first", "own_last", "source_first", "source_last")]

    def chained(row: pa.Scalar) -> list[dict]:
        found: dict[tuple[int, int], bool] = {}
        # In order, so that equally good chains are told apart alike in every run.
        packed = np.sort(row.values.to_numpy())
        for *place, alike in zip((packed >> 32).tolist(), (packed >> 1 & 0x7FFFFFFF).tolist(), (packed & 1).tolist()):
            found[tuple(place)] = alike or found.get(tuple(place), False)
        (at, source_at), alike = zip(*found), list(found.values())
        kept = (c for c in chain_matches(at, source_at) if at[c[-1]] - at[c[0]] >= SHORT_CHAIN or any(alike[i] for i in c))
        return neighbouring([([at[i] for i in c], [source_at[i] for i in c]) for c in kept])

    @arrow_udf(CHAINS)
    def chains(matches: pa.Array) -> pa.Array:
        return _in_slices(map(chained, matches), pa.struct([*edges, ("chains", pa.list_(chain))]))

    return chains


def _stretches():
    """Column function: the word hashes (32 bits each) of the wanted blocks of a text."""

    def cut(texts: pa.Array, wanted: pa.Array) -> Iterator[list[dict]]:
        ranges = iter(wanted)
        for part in text_slices(texts):
            hashes, bounds = hash_words(part)
            for start, end in zip(bounds, bounds[1:]):
                words = hashes[start:end].astype(np.uint32)
                yield [r | {"words": words[r["first"] * BLOCK : (r["last"] + 1) * BLOCK].tobytes()} for r in next(ranges).as_py()]

    @arrow_udf("array<struct<first: int, last: int, words: binary>>")
    def stretches(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        return _in_slices(cut(texts, wanted), pa.struct([("first", pa.int32()), ("last", pa.int32()), ("words", pa.binary())]))

    return stretches


def _equal_words(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence of two short stretches."""
    if len(left) == len(right) and (left == right).all():
        return len(left)
    # One bit for each word of the left; a bit is cleared where the subsequence grows.
    places: dict[int, int] = {}
    for i, word in enumerate(left.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = free = (1 << len(left)) - 1
    for word in right.tolist():
        hit = free & places.get(word, 0)
        free = (free + hit | free - hit) & every
    return len(left) - free.bit_count()


def equal_between(own: np.ndarray, source: np.ndarray, at: list[int], source_at: list[int]) -> list[int]:
    """Equal words between each match of a chain and the next.

    Stretches that are equal throughout, as most are, are told by one comparison for
    the whole chain.
    """
    if len(at) < 2:
        return []
    starts, source_starts = np.array(at), np.array(source_at)
    sizes, source_sizes = np.diff(starts), np.diff(source_starts)
    shifted = np.arange(at[0], at[-1]) + np.repeat((source_starts - starts)[:-1], sizes)
    same = own[at[0] : at[-1]] == source[np.minimum(shifted, len(source) - 1)]
    equal = np.add.reduceat(same, starts[:-1] - at[0], dtype=np.int64)
    for i in np.flatnonzero((equal < sizes) | (sizes != source_sizes)):
        equal[i] = _equal_words(own[at[i] : at[i + 1]], source[source_at[i] : source_at[i + 1]])
    return equal.tolist()


def _extension(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """How far two stretches stay alike from their start, and how many words are equal.

    A different word costs as much as three equal ones gain.
    """
    reach = matching = 0
    while True:
        size = min(len(left) - reach, len(right) - reach, MARGIN)
        equal = left[reach : reach + size] == right[reach : reach + size]
        gain = np.cumsum(np.where(equal, 1, -3))
        if not size or gain.max() <= 0:
            return reach, matching
        step = int(gain.argmax()) + 1
        reach, matching = reach + step, matching + int(equal[:step].sum())


def _reach(own: np.ndarray, source: np.ndarray, at: np.ndarray, source_at: np.ndarray, left: np.ndarray, step: int, enough: int) -> np.ndarray:
    """How far ``_extension`` comes from many pairs of places; it may stop at ``enough`` words.

    ``left`` is the number of words from each pair of places on, and ``step`` the direction.
    """
    reach, active = np.zeros(len(at), dtype=np.int64), np.arange(len(at))
    while len(active):
        away = reach[active, None] + np.arange(MARGIN)
        inside = away < left[active, None]
        away = np.where(inside, away, 0) * step
        equal = (own[at[active, None] + away] == source[source_at[active, None] + away]) & inside
        gain = np.cumsum(np.where(equal, np.int16(1), np.int16(-3)), axis=1, dtype=np.int16)
        further = gain.max(axis=1) > 0
        active = active[further]
        reach[active] += gain[further].argmax(axis=1) + 1
        active = active[reach[active] < enough]
    return reach


def without_short(own: pa.Array, source: pa.Array, moved: np.ndarray, source_moved: np.ndarray, chains: pa.Array, min_words: int) -> pa.Array:
    """Drop chains of a single match that don't reach ``min_words`` words, as most don't.

    ``own`` and ``source`` have the words of a stretch in each row, and ``moved`` and
    ``source_moved`` the places where these stretches begin.
    """
    flat, sizes = chains.flatten(), chains.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(chains)), sizes)
    single = np.flatnonzero(flat.field("at").value_lengths().to_numpy() == 1)
    kept = np.ones(len(flat), dtype=bool)
    for lo in range(0, len(single), SINGLE_MATCHES):
        some = single[lo : lo + SINGLE_MATCHES]
        sides = []
        for words, skipped, name in ((own, moved, "at"), (source, source_moved, "source_at")):
            ends = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset :][: len(words) + 1] // 4
            place = flat.field(name).take(pa.array(some)).flatten().to_numpy() - skipped[row[some]]
            start = ends[row[some]].astype(np.int64)
            sides.append((np.frombuffer(words.buffers()[2], dtype=np.uint32), start + place, place, ends[row[some] + 1] - start - place))
        (own_words, at, before, after), (source_words, source_at, source_before, source_after) = sides
        reach = _reach(own_words, source_words, at, source_at, np.minimum(after, source_after), 1, min_words)
        reach += _reach(own_words, source_words, at - 1, source_at - 1, np.minimum(before, source_before), -1, min_words)
        kept[some] = reach >= min_words
    ends = np.concatenate(([0], np.cumsum(np.bincount(row[kept], minlength=len(chains)))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat.filter(pa.array(kept)))


def align(own: np.ndarray, source: np.ndarray, at: list[int], source_at: list[int], between: list[int]) -> tuple[int, int, int, int, float]:
    """Align one chain: start and length in both texts, and the share of equal words.

    ``between`` is what ``equal_between`` gives for the chain.
    """
    before, equal_before = _extension(own[: at[0]][::-1], source[: source_at[0]][::-1])
    after, equal_after = _extension(own[at[-1] :], source[source_at[-1] :])
    equal = equal_before + equal_after + sum(between)
    start, source_start = at[0] - before, source_at[0] - before
    size, source_size = at[-1] + after - start, source_at[-1] + after - source_start
    return start, size, source_start, source_size, equal / max(size, source_size, 1)


def similar_parts(at: list[int], source_at: list[int], between: list[int]) -> list[tuple[int, int]]:
    """Cut a chain where the texts differ for longer than they were alike before.

    Returns the first and last match of each part.  Words count as in ``_extension``.
    """
    parts, first, last, total, best = [], 0, 0, WIDTH, WIDTH
    for i in range(1, len(at)):
        size = max(at[i] - at[i - 1], source_at[i] - source_at[i - 1])
        total += 4 * between[i - 1] - 3 * size
        if total <= 0:
            parts.append((first, last))
            first, last, total, best = i, i, WIDTH, WIDTH
        elif total >= best:
            last, best = i, total
    return [*parts, (first, last)]


def find_passages(own: np.ndarray, source: np.ndarray, chains: list[dict], min_words: int, identity: float) -> list[tuple]:
    """Align all chains of two texts; a part inside a passage already found is skipped."""
    found, seen = [], np.zeros(len(own) + 1, dtype=bool)
    for chain in sorted(chains, key=lambda c: (c["at"][0] - c["at"][-1], c["at"][0])):
        at, source_at = chain["at"], chain["source_at"]
        if seen[at[0]] and seen[at[-1]]:
            continue
        between = equal_between(own, source, at, source_at)
        for first, last in similar_parts(at, source_at, between):
            if seen[at[first]] and seen[at[last]]:
                continue
            passage = align(own, source, at[first : last + 1], source_at[first : last + 1], between[first:last])
            if passage[1] >= min_words and passage[4] >= identity:
                found.append(passage)
                seen[passage[0] : passage[0] + passage[1]] = True
    return found


def _aligner(min_words: int, identity: float):
    names = ["start_word", "n_words", "source_start_word", "source_n_words", "identity"]
    kinds = [pa.int32()] * 4 + [pa.float64()]

    def aligned(own: pa.Scalar, own_first: pa.Scalar, source: pa.Scalar, source_first: pa.Scalar, chains: pa.Scalar) -> list[dict]:
        if not len(chains):
            return []
        skipped, source_skipped = own_first.as_py() * BLOCK, source_first.as_py() * BLOCK
        moved = [
            {"at": (c["at"].values.to_numpy() - skipped).tolist(), "source_at": (c["source_at"].values.to_numpy() - source_skipped).tolist()}
            for c in chains
        ]
        texts = (np.frombuffer(value.as_buffer(), dtype=np.uint32) for value in (own, source))
        return [
            dict(zip(names, (start + skipped, size, source_start + source_skipped, source_size, share)))
            for start, size, source_start, source_size, share in find_passages(*texts, moved, min_words, identity)
        ]

    @arrow_udf(PASSAGES)
    def passages(own: pa.Array, own_first: pa.Array, source: pa.Array, source_first: pa.Array, chains: pa.Array) -> pa.Array:
        moved, source_moved = (first.to_numpy().astype(np.int64) * BLOCK for first in (own_first, source_first))
        chains = without_short(own, source, moved, source_moved, chains, min_words)
        return _in_slices(map(aligned, own, own_first, source, source_first, chains), pa.struct(list(zip(names, kinds))))

    return passages


def _alike(min_words: int) -> Column:
    """Whether the words left or right of a match look alike, up to two words shifted.

    A passage of 50 words reaches at least BESIDE words to one side of a short
    chain.  Shorter passages may not, so all their matches count.
    """
    if min_words < SHORT_CHAIN + WIDTH + 2 * BESIDE:
        return F.lit(True)
    tests = []
    for side in (0, BESIDE):
        own, other = (F.shiftright(name, side).bitwiseAND(F.lit((1 << BESIDE) - 1)) for name in ("beside", "source_beside"))
        for shift in range(3):
            kept = (1 << (BESIDE - shift)) - 1
            for a, b in ((own, other), (other, own))[: 1 + bool(shift)]:
                tests.append(F.bit_count(F.shiftright(a, shift).bitwiseXOR(b).bitwiseAND(F.lit(kept))) <= 3)
    return reduce(Column.__or__, tests)


def _matches(held: DataFrame, alike: Column) -> DataFrame:
    """Match the holders of each seed: every two of them if it is rare, else all with the smallest.

    ``held`` has a row per place, with the number of ``holders`` and the ``lowest`` of them.
    """
    payload = [name for name in ("doc_id", "at", "beside") if name in held.columns]
    sources = held.where(f"first and (holders <= {FEW} or doc_id = lowest)").select("seed", *(F.col(name).alias(f"source_{name}") for name in payload))
    return held.join(sources, "seed").where("doc_id > source_doc_id").select("doc_id", "source_doc_id", "at", "source_at", alike.alias("alike"))


def _copies(docs: DataFrame, min_words: int) -> DataFrame:
    """Texts of ``min_words`` words or more that an earlier document has exactly."""
    texts = docs.select("doc_id", "mark", F.length("text").alias("size"))
    first = texts.groupBy("mark", "size").agg(F.min("doc_id").alias("source_doc_id"), F.max("doc_id").alias("last")).where("source_doc_id < last")
    # Words are counted once for all copies of a text.
    counted = only_documents(docs, first.select(F.col("source_doc_id").alias("doc_id")).distinct()).select(
        F.col("doc_id").alias("source_doc_id"), "mark", F.regexp_count("text", F.lit(WORD)).alias("n_words")
    )
    first = first.drop("last").join(counted.distinct(), ["source_doc_id", "mark"]).where(f"n_words >= {int(min_words)}")
    return texts.join(first, ["mark", "size"]).where("doc_id > source_doc_id").drop("size").distinct()


def shared_passages(docs: DataFrame, min_words: int = 50, identity: float = 0.8) -> DataFrame:
    """List passages of at least ``min_words`` words that also occur in another document.

    Returns one row per passage and source: ``doc_id``, ``source_doc_id`` (a
    document with a smaller id), where the passage starts in both, its length in
    words, and ``identity``, the share of equal words, at least the given one.
    Of several sources found for the same words, the smallest is named; sources
    that cover a passage differently have a row each.  The smallest document that
    holds a passage appears only as a source.  An exact copy of a text has one
    row, which covers all of it; the passages inside are listed for the first copy.

    Null and empty texts have no passages, and rows with a null doc_id can't be
    named and are left out.  Rows that repeat a doc_id count as one document
    and repeat its passages at most.  An empty table gives no rows.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # A shorter text has too few words.
    docs = docs.select("doc_id", "text").where(f"doc_id is not null and length(text) >= {2 * int(min_words) - 1}").withColumn("mark", F.xxhash64("text"))
    path = scratch_dir(spark, "passages")
    _copies(docs, min_words).write.parquet(f"{path}-copies")
    copies = spark.read.parquet(f"{path}-copies")
    distinct = without_rows(docs, copies.select("doc_id", "mark")).select("doc_id", "text")

    seeds = distinct.select(F.explode(_distinct_seeds().asNondeterministic()("text")).alias("seed"))
    shared = seeds.groupBy("seed").agg(F.count("*").alias("holders")).where("holders > 1")
    placed = distinct.select("doc_id", F.inline(_seeds().asNondeterministic()("text")))
    placed.join(shared, "seed").write.parquet(f"{path}-seeds")
    held = spark.read.parquet(f"{path}-seeds")
    lowest = held.groupBy("seed").agg(F.min("doc_id").alias("lowest"))

    common = held.where(f"holders > {FEW}").groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("at", "seed"))).alias("seeds"))
    common.write.parquet(f"{path}-common")
    links = spark.read.parquet(f"{path}-common").select("doc_id", F.inline(_links(min_words).asNondeterministic()("seeds")))
    holders = links.where("first").groupBy("seed").agg(F.count("*").alias("holders"), F.min("doc_id").alias("lowest")).where("holders > 1")
    matches = _matches(held.join(lowest, "seed"), _alike(min_words)).union(_matches(links.join(holders, "seed"), F.lit(True)))
    # A document has at most FEW matches for each of its seeds and links.
    pairs = (
        matches.groupBy("doc_id", "source_doc_id")
        .agg(F.collect_set(_packed_match()).alias("matches"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("alike").alias("alike"))
        .where(F.col("alike") | (F.col("last") - F.col("first") >= SHORT_CHAIN))
    )
    pairs.select("doc_id", "source_doc_id", F.inline(_chains().asNondeterministic()("matches"))).write.parquet(f"{path}-chains")
    chained = spark.read.parquet(f"{path}-chains")

    sides = [chained.select(F.col(name).alias("doc_id"), F.struct(F.col(f"{side}_first").alias("first"), F.col(f"{side}_last").alias("last")).alias("blocks")) for name, side in (("doc_id", "own"), ("source_doc_id", "source"))]
    wanted = sides[0].union(sides[1]).groupBy("doc_id").agg(F.collect_set("blocks").alias("wanted"))
    texts = only_documents(distinct, wanted.select("doc_id")).dropDuplicates(["doc_id"])
    texts.join(wanted, "doc_id").select("doc_id", F.inline(_stretches().asNondeterministic()("text", "wanted"))).write.parquet(f"{path}-stretches")
    stretches = spark.read.parquet(f"{path}-stretches")
    own = stretches.toDF("doc_id", "own_first", "own_last", "own_words")
    source = stretches.toDF("source_doc_id", "source_first", "source_last", "source_words")
    both = chained.join(own, ["doc_id", "own_first", "own_last"]).join(source, ["source_doc_id", "source_first", "source_last"])
    aligned = both.select("doc_id", "source_doc_id", F.inline(_aligner(min_words, identity)("own_words", "own_first", "source_words", "source_first", "chains")))
    rest = [F.min_by(name, "source_doc_id").alias(name) for name in ("source_start_word", "source_n_words", "identity")]
    named = aligned.groupBy("doc_id", "start_word", "n_words").agg(F.min("source_doc_id").alias("source_doc_id"), *rest)
    start = F.lit(0)
    whole = copies.select("doc_id", "source_doc_id", start.alias("start_word"), "n_words", start.alias("source_start_word"), F.col("n_words").alias("source_n_words"), F.lit(1.0).alias("identity"))
    return named.select(aligned.columns).union(whole)


def shared_passages_job(spark, base_dir: str) -> DataFrame:
    """Find passages of 50 words or more that repeat across documents."""
    return shared_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))

"""Encoding texts into vocabulary pieces and back, by shared-prefix Viterbi search.

Every word is marked at its start and split into the pieces with the best total
score.  The distinct words of a batch are sorted, which walks their trie depth
first: the scores up to the prefix shared with the previous word are kept, and
only the rest is searched.  Characters without a piece become bytes, so decoding
always restores the text.
"""

from __future__ import annotations

import math
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kosha.llm.vocabulary import open_model, read_model
from kosha.llm.words import text_slices
from kosha.session import ship_package

MARK = "▁"
REMEMBERED = 120_000
REMEMBERED_BYTES = 1 << 31
DECODED = 1 << 16


def piece_scores(scores: list[float]) -> list[float]:
    """Log-probabilities of the pieces.

    Merge-based vocabularies store minus the rank of each piece instead; by
    Zipf's law a piece's frequency is then about one over its rank.
    """
    if all(score <= 0 and score == int(score) for score in scores):
        return [-math.log(2 - score) for score in scores]
    return scores


def _pack(*ids: int) -> bytes:
    return np.array(ids, dtype=np.int32).tobytes()


class PieceCoder:
    """The vocabulary of one model, with the words already split."""

    def __init__(self, model: bytes):
        processor = open_model(model)
        ids = range(processor.get_piece_size())
        plain = [i for i in ids if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) or processor.is_byte(i))]
        scores = dict(zip(plain, piece_scores([processor.get_score(i) for i in plain])))
        self.byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(processor.is_byte(i) for i in self.byte_ids):
            raise ValueError("the vocabulary has no byte pieces, so it can't encode every text")
        # Tries of the pieces that begin a word and of all others: a node maps the next
        # character to a node, and None to the score and packed id of a piece that ends there.
        self.first: dict = {}
        self.inner: dict = {}
        for i in plain:
            piece = processor.id_to_piece(i)
            if MARK not in piece[1:]:
                node = self.first if piece[0] == MARK else self.inner
                for character in piece:
                    node = node.setdefault(character, {})
                node[None] = (scores[i], _pack(i))
        self.byte_score = min(scores.values(), default=0.0) - 1.0
        self.output = [b""] * len(ids)
        for i in plain:
            self.output[i] = processor.id_to_piece(i).replace(MARK, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.output[i] = bytes([byte])
        # Words split lately, and those of the time before; a word in use moves back to the first.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.remembered = 0

    def split(self, words: list[str]) -> dict[str, bytes]:
        """The best pieces of each word, mark included; words are distinct and sorted."""
        found, previous = {}, ""
        inner, byte_score, byte_ids = self.inner, self.byte_score, self.byte_ids
        # Entry i: best score of the first i characters, where its last piece starts, that
        # piece, and the pieces still growing there, by start.
        score, start, last, growing = [0.0], [0], [b""], [[(0, self.first)]]
        for word in words:
            marked = MARK + word
            kept = len(commonprefix((previous, marked)))
            del score[kept + 1 :], start[kept + 1 :], last[kept + 1 :], growing[kept + 1 :]
            for end in range(kept, len(marked)):
                character = marked[end]
                best, origin, ids, alive = -math.inf, end, None, []
                for begin, node in growing[end]:
                    node = node.get(character)
                    if node is not None:
                        alive.append((begin, node))
                        piece = node.get(None)
                        if piece is not None and score[begin] + piece[0] > best:
                            best, origin, ids = score[begin] + piece[0], begin, piece[1]
                if character not in inner or ids is None:
                    # A mark inside a word is a character of the text, not a space.
                    spelled = character.encode() if end else b" "
                    total = score[end] + byte_score * len(spelled)
                    if total > best:
                        best, origin, ids = total, end, _pack(*(byte_ids[byte] for byte in spelled))
                alive.append((end + 1, inner))
                score.append(best)
                start.append(origin)
                last.append(ids)
                growing.append(alive)
            path, end = [], len(marked)
            while end:
                path.append(last[end])
                end = start[end]
            path.reverse()
            found[word] = b"".join(path)
            previous = marked
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as packed 32-bit integers; none for null and empty texts."""
        rows = [text.split(" ") if text else () for text in texts]
        known, older = self.known, self.older
        missing = set().union(*rows).difference(known)
        known.update((word, older[word]) for word in missing if word in older)
        known.update(self.split(sorted(missing.difference(older))))
        encoded = [b"".join(map(known.__getitem__, row)) for row in rows]
        self.remembered += sum(map(len, encoded))
        if len(known) > REMEMBERED or self.remembered > REMEMBERED_BYTES:
            self.known, self.older, self.remembered = {}, known, 0
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        stretches = (ids[at : at + DECODED].tolist() for at in range(0, len(ids), DECODED))
        return b"".join(b"".join(map(self.output.__getitem__, stretch)) for stretch in stretches)[1:].decode()


@lru_cache(maxsize=2)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


class _IdLists:
    """A column of id lists that grows in one buffer, so a batch is never held twice."""

    def __init__(self):
        self.ids, self.ends, self.missing = bytearray(), [0], []

    def add(self, row: bytes, missing: bool):
        self.ids += row
        self.ends.append(len(self.ids) // 4)
        self.missing.append(missing)

    def column(self) -> pa.Array:
        ids = pa.Array.from_buffers(pa.int32(), self.ends[-1], [None, pa.py_buffer(self.ids)])
        return pa.ListArray.from_arrays(pa.array(self.ends, pa.int32()), ids, mask=pa.array(self.missing, pa.bool_()))


def _encoder(model: bytes):
    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder, found = _coder(model), _IdLists()
        for part in text_slices(texts):
            values = part.to_pylist()
            for text, row in zip(values, coder.encode(values)):
                found.add(row, text is None)
        return found.column()

    # Otherwise the optimizer would encode once more for every use of the result.
    return encode.asNondeterministic()


def _round_trip(model: bytes):
    @arrow_udf("piece_ids array<int>, restored boolean")
    def encode(texts: pa.Array) -> pa.Array:
        coder, found, restored = _coder(model), _IdLists(), []
        for part in text_slices(texts):
            values = part.to_pylist()
            for text, row in zip(values, coder.encode(values)):
                found.add(row, text is None)
                restored.append(coder.decode(np.frombuffer(row, np.int32)) == (text or ""))
        return pa.StructArray.from_arrays([found.column(), pa.array(restored, pa.bool_())], names=["piece_ids", "restored"])

    return encode.asNondeterministic()


def _decoder(model: bytes):
    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        coder, missing = _coder(model), rows.is_null().to_pylist()
        ends, first = rows.offsets.to_pylist(), rows.offsets[0].as_py() if len(rows.offsets) else 0
        ids = rows.flatten().to_numpy(zero_copy_only=False)
        texts = (coder.decode(ids[a - first : b - first]) for a, b in zip(ends, ends[1:]))
        return pa.array((None if null else text for null, text in zip(missing, texts)), pa.string())

    return decode


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``piece_ids``: the whole text as ids of the model's vocabulary.

    An empty text has no ids and a null text has null.  Other columns pass
    through; a column already named ``piece_ids`` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("piece_ids", _encoder(model)("text"))


def decode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``: the exact text that ``piece_ids`` was made from; null stays null."""
    ship_package(docs.sparkSession)
    return docs.withColumn("text", _decoder(model)("piece_ids"))


def encode_and_check(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``piece_ids`` as ``encode_texts`` does, and ``restored``: whether decoding gives the text back.

    Both directions run in one worker, so the ids needn't travel to a second one.
    A null text counts as restored.  Columns already named so are replaced.
    """
    ship_package(docs.sparkSession)
    coded = docs.withColumn("piece_ids", _round_trip(model)("text"))
    return coded.withColumns({"restored": F.col("piece_ids.restored"), "piece_ids": F.col("piece_ids.piece_ids")})


def encoded_documents_job(spark, base_dir: str) -> DataFrame:
    """Encode every document, decode it again and report whether the text came back."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_check(docs, read_model()).select(
        "doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), "piece_ids", "restored"
    )

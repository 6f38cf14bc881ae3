"""Token counts of whole texts under a SentencePiece model."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kosha.llm.vocabulary import open_model, read_model
from kosha.llm.words import text_slices
from kosha.session import ship_package

BATCH_BYTES = 4 << 20
REMEMBERED = 200_000


@lru_cache(maxsize=2)
def splits_at_spaces(model: bytes) -> bool:
    """Whether no piece runs across the start of a word, so texts may be cut there."""
    processor = open_model(model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    cuts = all("▁" not in piece.lstrip("▁") for piece in pieces)
    return cuts and processor.encode("a  b", out_type=str) == ["▁a", "▁", "▁b"]


class TokenCounter:
    """Counts tokens of texts, encoding each distinct stretch of a batch once."""

    def __init__(self, model: bytes):
        self.processor = open_model(model)
        self.cuts = splits_at_spaces(model)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if not self.cuts:
            return [len(ids) for ids in self.processor.encode(texts, num_threads=1)]
        texts = [text.replace("▁", " ") for text in texts]  # the model's own sign for a space
        known, rows = self.known, [text.split(" ") for text in texts]
        new = list(set().union(*rows).difference(known)) if rows else []
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(set().union(*rows))
        known.update(zip(new, map(len, self.processor.encode(new, num_threads=1))))
        # An empty stretch lies between two spaces, whose mark is then a token of its own.
        # Runs of spaces may share tokens, so texts with them are encoded whole where they occur.
        known[""] = 1
        counts = []
        for text, row in zip(texts, rows):
            if not text:
                counts.append(0)
            elif "  " in text or text[0] == " " or text[-1] == " ":
                counts.append(self._count_runs(text))
            else:
                counts.append(sum(map(known.__getitem__, row)))
        return counts

    def _count_runs(self, text: str) -> int:
        """Cut before each run of spaces; a run stays with the word that follows."""
        total, stretch = 0, []
        for word in (" " + text).split(" ")[1:]:
            stretch.append(word)
            if word:
                total += self._encoded(" ".join(stretch))
                stretch = []
        return total + (self._encoded(" ".join(stretch)) if stretch else 0)

    def _encoded(self, stretch: str) -> int:
        # The encoder marks the start of a text like a space, but adds nothing to an empty one.
        return self.known.get(stretch) or (len(self.processor.encode(stretch)) if stretch else 1)


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def _lengths(model: bytes):
    @arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        counter, counts = _counter(model), []
        for part in text_slices(pc.fill_null(texts, ""), BATCH_BYTES):
            counts.append(np.array(counter.count(part.to_pylist()), dtype=np.int64))
        return pa.array(np.concatenate(counts) if counts else np.empty(0, np.int64))

    return lengths


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``n_tokens``: the number of tokens the model's own library gives the whole text.

    No begin, end or other special token is added.  Texts are encoded in batches
    of about equal bytes and cut between words where the vocabulary allows it,
    so that a long text needs little memory and a frequent word is encoded once.
    Only lengths leave the Python worker.  Null and empty texts have no tokens.
    Other columns pass through; a column already named ``n_tokens`` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("n_tokens", _lengths(model)("text"))


def token_counts_job(spark, base_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context window."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, read_model()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )

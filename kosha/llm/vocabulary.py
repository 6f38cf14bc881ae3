"""SentencePiece model files, read where the job starts and opened once per Python worker."""

from __future__ import annotations

import os
from functools import lru_cache

import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """Bytes of a model file; by default the one in the folder ``TOKENIZER_DIR`` names.

    Tasks receive the bytes, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def open_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)

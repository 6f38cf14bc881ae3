"""Piece coding: exact round trips, and best splits against trying every split."""

import math
import os

import numpy as np
import pytest

from kosha.llm.pieces import MARK, PieceCoder, decode_pieces, encode_and_check, encode_texts, encoded_documents_job, piece_scores
from kosha.llm.vocabulary import open_model, read_model

TEXTS = [
    "", " ", "   ", "a", " leading and trailing  ", "tabs\tand\n\nlines \n", "café 日本語 😀 \x00", f"{MARK}marks{MARK} {MARK}",
    "<s> </s> <unk> <0x41>", "word " * 5000, "x" * 20_000, "the theory of the thesis then", None,
]


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_texts_come_back_exactly(spark, model):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, piece_ids int")
    encoded = encode_texts(docs, model)
    rows = decode_pieces(encoded.withColumnRenamed("text", "original"), model).collect()
    assert len(rows) == len(TEXTS) and all(row.text == row.original for row in rows)
    sizes = {row.doc_id: row.piece_ids for row in rows}
    assert sizes[0] == [] and sizes[len(TEXTS) - 1] is None


def test_checked_encoding_gives_the_same_ids(spark, model):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, restored string")
    plain = {row.doc_id: row.piece_ids for row in encode_texts(docs, model).collect()}
    checked = encode_and_check(docs, model).collect()
    assert {row.doc_id: row.piece_ids for row in checked} == plain
    assert all(row.restored is True for row in checked)


def test_forgotten_words_are_split_alike(model, monkeypatch):
    texts = [f"the {i} words that come and go {i % 3}" for i in range(50)]
    expected = PieceCoder(model).encode(texts)
    monkeypatch.setattr("kosha.llm.pieces.REMEMBERED", 5)
    coder = PieceCoder(model)
    assert [coder.encode([text])[0] for text in texts] == expected


def test_empty_table(spark, model):
    assert encode_texts(spark.createDataFrame([], "text string"), model).collect() == []
    assert encode_and_check(spark.createDataFrame([], "text string"), model).collect() == []


def test_every_document_of_a_corpus(spark, sf0001):
    assert encoded_documents_job(spark, sf0001).where("not restored or n_pieces = 0").count() == 0


def test_splits_have_the_best_score(model):
    processor = open_model(model)
    ids = [i for i in range(processor.get_piece_size()) if not (processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i))]
    scores = dict(zip(map(processor.id_to_piece, ids), piece_scores([processor.get_score(i) for i in ids])))

    def best(marked):
        totals = [0.0] + [-math.inf] * len(marked)
        for end in range(1, len(marked) + 1):
            for begin in range(end):
                totals[end] = max(totals[end], totals[begin] + scores.get(marked[begin:end], -math.inf))
        return totals[-1]

    words = sorted(["the", "there", "thereof", "therefore", "internationalisation", "a", "zqxjk", "straße", "thethethe", "Ärger"])
    for word, packed in PieceCoder(model).split(words).items():
        pieces = [processor.id_to_piece(int(i)) for i in np.frombuffer(packed, np.int32)]
        assert "".join(pieces) == MARK + word
        assert sum(scores[p] for p in pieces) == pytest.approx(best(MARK + word))

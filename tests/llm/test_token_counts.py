"""Token counts against the tokenizer library on whole texts."""

import os
import random

from kosha.llm.token_counts import TokenCounter, count_tokens, token_counts_job
from kosha.llm.vocabulary import open_model, read_model

MODEL = "piece_bpe_32k.model"


def test_odd_texts_match_the_library():
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    draw = random.Random(1)
    parts = [" ", "  ", "   ", "a", "b", "\n", "▁", "é", "<s>", "\x00", "\t", "the ", "日本", "😀", "  \n"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(5000)]
    assert TokenCounter(model).count(texts) == [len(ids) for ids in open_model(model).encode(texts)]


def test_documents_match_the_library(spark, sf0001):
    processor = open_model(read_model())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in token_counts_job(spark, sf0001).collect():
        tokens = len(processor.encode(texts[row.doc_id]))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), tokens, tokens > 4096)


def test_null_empty_and_no_rows(spark):
    docs = spark.createDataFrame([(None, 7), ("", 7), ("x " * 50_000, 7)], "text string, n_tokens int")
    model = read_model()
    assert [r.n_tokens for r in count_tokens(docs, model).collect()][:2] == [0, 0]
    assert count_tokens(docs.limit(0), model).collect() == []

"""The corpus pipeline, stage by stage, on the small tables and on odd rows."""

import pytest

import corpus_pipeline
from kosha.llm.decontamination import find_leaks
from kosha.llm.jaccard_join import similar_documents


@pytest.fixture(scope="module")
def stages(spark, sf0001, tmp_path_factory):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made-up odd rows: nulls in every column, an empty and a repeated row.
    odd = [(None, None, None, None, None), (10**6, "", "en", "s", 0), (10**6 + 1, "some odd row here", None, None, 3)]
    docs = docs.union(spark.createDataFrame(odd + odd[2:], docs.schema))
    kept = [docs]
    for place, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path_factory.mktemp("stage") / str(place))
        stage(spark, kept[-1], sf0001).write.parquet(path)
        kept.append(spark.read.parquet(path))
    return kept


def test_stages_keep_columns_and_take_effect(spark, sf0001, stages):
    docs, clean, distinct, decontaminated, masked, encoded = stages
    assert all(stage.columns == docs.columns for stage in stages[:-1])
    toxic = spark.read.parquet(f"{sf0001}/labels.parquet").where("toxic = 1")
    assert clean.join(toxic, "doc_id").count() <= 1 and clean.count() > 0.8 * docs.count()
    assert similar_documents(distinct).where("doc_id <> component_id").count() == 0
    assert find_leaks(decontaminated, spark.read.parquet(f"{sf0001}/benchmark.parquet")).where("size(leaks) > 0").count() == 0
    assert masked.count() == decontaminated.count() == encoded.count()
    assert distinct.where("doc_id is null").count() == 1 and distinct.where("doc_id = 1000001").count() == 1


def test_stages_accept_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    assert all(stage(spark, docs, sf0001).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_repeated_ids_lose_no_text(spark):
    """Made-up rows: one id with two texts, one of which has a copy under another id."""
    first, second = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    rows = [(1, first, "en", "s", 1), (1, second, "en", "s", 1), (1, second, "en", "s", 1), (2, first + " more", "en", "s", 1), (None, first, "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 3 and (1, second) in kept and (None, first) in kept
    assert kept.count((1, first)) + kept.count((2, first + " more")) == 1

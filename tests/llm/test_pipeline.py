import corpus_pipeline
from feedmatch.llm.common import materialize


def test_stages_hand_on_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), "stage_test")
        assert docs.columns == columns, name
        if name != "source mix":
            assert 0 < docs.count() < before, name
            before = docs.count()
    index = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert index.count() == docs.count()


def test_empty_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), "stage_test")
        assert docs.count() == 0

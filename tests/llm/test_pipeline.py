import os

import corpus_pipeline


def test_stages_clean_the_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.simpleString() == before.schema.simpleString()
        assert 0 < kept.count() <= docs.count()
        docs = kept
    ids = corpus_pipeline.run(spark, folder)
    assert ids.count() == docs.count() and ids.where("n_tokens > 0").count() == docs.where("text != ''").count()

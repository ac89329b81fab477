"""The stages of the corpus pipeline, one after another."""

import corpus_pipeline


def test_stages_on_odd_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = docs.checkpoint()
        assert 0.5 * before < docs.count() <= before, name
        assert docs.where("n_chars != length(text)").count() == 0
        before = docs.count()
    assert docs.where("text is null").count() == 0


def test_run_returns_token_ids(spark, data_dir):
    found = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert found.columns == ["doc_id", "source", "lang", "token_ids", "text"]
    assert found.where("size(token_ids) > 0").count() > 100

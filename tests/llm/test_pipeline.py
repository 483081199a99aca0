import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_columns(spark, folder, empty_folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = kept.count()
        kept = stage(spark, kept, folder)
        assert kept.columns == documents.columns
        assert 0 < kept.count() < before, name
    left = {row["doc_id"] for row in kept.collect()}
    assert not left & {1_001, 1_002, 1_003, 1_004}
    assert len(left & set(range(0, 240, 6))) > 36
    assert corpus_pipeline.run(spark, empty_folder).count() == 0

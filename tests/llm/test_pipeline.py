import corpus_pipeline
from made_up import ODD, documents, sentence


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    passage = sentence(77, 40)
    clean = [(i, sentence(i, 120, 5000), f"s{i % 4}") for i in range(200)]
    texts = [*clean, (300, clean[0][1], "s1"), (301, clean[1][1] + " end", "s1"),
             (302, f"{sentence(302, 80, 5000)} {passage}", "s2"), (303, "too short", "s2"),
             *((400 + i, text, None) for i, text in enumerate(ODD[:4]))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == spark.read.parquet(f"{tmp_path}/documents.parquet").columns, name
    assert {r.doc_id for r in docs.collect()} == set(range(200))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.shard for r in result.collect()} == set(range(8))
    assert {r.doc_id for r in result.collect()} <= set(range(200))

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left = {}
    for name, stage in list(stages.items())[:3]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        left[name] = {r["doc_id"] for r in out.select("doc_id").collect()}
        assert 0 < len(left[name]) < docs.count()
    final = corpus_pipeline.run(spark, folder)
    ids = {r["doc_id"] for r in final.select("doc_id").collect()}
    assert ids and ids <= left["quality rules"] & left["benchmark decontamination"]
    assert {r["shard"] for r in final.select("shard").distinct().collect()} <= set(range(8))
    assert corpus_pipeline.drop_near_copies(spark, docs.where("false"), folder).count() == 0

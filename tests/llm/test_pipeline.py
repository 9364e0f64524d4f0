import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_packs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes, now = [docs.count()], docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = corpus_pipeline.materialize(stage(spark, now, sf001))
        assert now.columns == docs.columns, name
        sizes.append(now.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.3 * sizes[0], sizes
    packed = corpus_pipeline.STAGES[-1][1](spark, now, sf001)
    assert packed.select("doc_id").distinct().count() == sizes[4]
    assert packed.where("ids IS NULL OR length(ids) <> 4 * length").count() == 0

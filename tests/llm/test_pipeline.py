"""Every stage of the corpus pipeline on small tables with nulls and repeated rows."""

import corpus_pipeline


def test_stages_on_odd_tables(spark, odd_dir):
    docs, left = spark.read.parquet(f"{odd_dir}/documents.parquet"), None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.columns == docs.columns, name
        docs = out.checkpoint()
        assert 0 < docs.count() <= (left or 1000)
        left = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()

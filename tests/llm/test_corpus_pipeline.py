"""The whole pipeline over the small documents table."""

from corpus_pipeline import STAGES, run


def test_run(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = docs
    for _, stage in STAGES[:2]:
        kept = stage(spark, kept, root)
        assert kept.columns == docs.columns
    assert 0.5 * docs.count() < kept.count() < docs.count()
    packed = run(spark, root)
    assert {"sequence_id", "doc_id"} <= set(packed.columns) and packed.count() > 0

"""The corpus pipeline on the smallest sample."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_pack_everything(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns and before * 0.7 < docs.count() <= before
        before = docs.count()
    assert docs.select("text").distinct().count() == before
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty() and packed.count()

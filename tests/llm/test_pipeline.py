"""The corpus pipeline end to end on the smallest table set."""

import os

from corpus_pipeline import STAGES, run


def test_stages_keep_the_columns_and_end_in_sequences(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    before = docs.count()
    for name, stage in STAGES[:2]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert 0 < docs.count() <= before
    assert run(spark, sf_small).where("offset + length > 4096").count() == 0

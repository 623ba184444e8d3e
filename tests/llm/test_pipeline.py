"""The corpus pipeline over the sample tables."""

from __future__ import annotations

import corpus_pipeline
from starmend.sources.tables import read_parquet_table


def test_pipeline_keeps_columns_and_ends_in_token_ids(spark, small_dir):
    docs = read_parquet_table(spark, small_dir, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    result = corpus_pipeline.run(spark, small_dir)
    assert result.count() == sizes[-1]
    assert result.where("n_tokens <> size(token_ids) or n_tokens = 0").count() == 0

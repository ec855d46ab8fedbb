"""The corpus pipeline on the smallest tables, on an empty table and on one with nulls."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(10**9, None, None, None, None), (10**9 + 1, "", "en", None, 0)], docs.schema)
    for start in (docs.union(odd).union(docs.limit(3)), docs.limit(0)):
        rows = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, folder)
            assert kept.columns == docs.columns
            assert kept.count() <= rows.count()
            rows = kept
        pieces = corpus_pipeline.STAGES[-1][1](spark, rows, folder)
        assert pieces.select("doc_id").distinct().count() == rows.count()
        assert bool(start.count()) == bool(rows.count())

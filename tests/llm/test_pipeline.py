"""The corpus pipeline on a folder of tables."""

from __future__ import annotations

import corpus_pipeline
from landfall.llm import jobs


def test_pipeline_keeps_clean_documents(spark, sf):
    documents = jobs.table(spark, sf, "documents")
    docs, counts = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf)
        assert docs.dtypes == documents.dtypes, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    assert corpus_pipeline.run(spark, sf).where("n_tokens > 0").count() == counts[-1]


def test_pipeline_keeps_one_of_equal_rows(spark, sf):
    documents = jobs.table(spark, sf, "documents").orderBy("doc_id").limit(200)
    rows = documents.union(documents.where("doc_id % 3 = 0"))
    once, twice = (corpus_pipeline.drop_near_copies(spark, docs, sf) for docs in (documents, rows))
    assert sorted(r["doc_id"] for r in twice.collect()) == sorted(r["doc_id"] for r in once.collect())


def test_pipeline_stages_accept_odd_tables(spark, odd):
    documents = jobs.table(spark, odd, "documents")
    for docs in (documents.limit(0), documents.union(documents.limit(30))):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, odd).count() <= docs.count()


def test_pipeline_stages_keep_columns_of_any_name(spark, odd):
    documents = jobs.table(spark, odd, "documents").limit(40).selectExpr("*", "1 as hits", "'x' as component", "2 as spans", "3 as count")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, odd)
        assert kept.dtypes == documents.dtypes
        assert {tuple(r) for r in kept.select("hits", "component", "spans", "count").distinct().collect()} <= {(1, "x", 2, 3)}

"""The whole corpus pipeline on the small sample tables."""

import os

import corpus_pipeline
from feedloom.session import stored, work_dir


def test_stages_filter_and_leave_only_the_result(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents, docs = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in corpus_pipeline.STAGES:
        before = documents if docs is None else docs
        docs = stored(stage(spark, before, folder))
        ids, earlier = ({row.doc_id for row in table.select("doc_id").collect()} for table in (docs, before))
        assert ids and ids <= earlier, name
        assert docs.columns[:len(documents.columns)] == documents.columns, name
    expected = sorted(docs.collect())
    work = work_dir(spark).removeprefix("file:")
    known = set(os.listdir(work))
    result = corpus_pipeline.run(spark, folder)
    assert sorted(result.collect()) == expected
    assert len(set(os.listdir(work)) - known) == 1
    assert set(documents.columns) < set(result.columns)

"""All stages in a row over the documents table."""

from tests.conftest import data_dir

import corpus_pipeline
from lakehold.llm.contamination import contaminated
from lakehold.llm.near_duplicates import near_duplicates


def test_stages_keep_the_table_and_take_effect(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    schema, left = docs.schema.simpleString(), [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.schema.simpleString() == schema, name
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[0] > left[1] and left[-1] > left[0] / 2
    assert contaminated(docs, items).isEmpty() and near_duplicates(docs).where("NOT kept").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}

"""The corpus pipeline over a small set of tables."""

import corpus_pipeline
from hostwatch.sources.tables import read_table


def test_stages_keep_columns_and_pack_what_is_left(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = read_table(spark, tables, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns, name
        assert docs.count() <= before
        before = docs.count()
    assert before > 100
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()

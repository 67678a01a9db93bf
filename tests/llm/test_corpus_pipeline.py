"""The whole way from stored documents to training sequences, on tables with odd rows."""

import corpus_pipeline
from scour.session import read_table


def test_every_stage_keeps_the_columns_of_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    ids = {r[0] for r in docs.select("doc_id").collect()}
    sizes = [len(ids)]
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, odd_dir)
        assert after.columns == docs.columns
        kept = {r[0] for r in after.select("doc_id").collect()}
        assert kept <= ids
        sizes.append(len(kept))
    assert sizes[0] > sizes[1] > 0 and sizes[0] > sizes[2] > 0 and sizes[3] == sizes[0]


def test_the_pipeline_fills_sequences(spark, odd_dir):
    pieces = corpus_pipeline.run(spark, odd_dir).where("bin_id IS NOT NULL")
    fullest = pieces.groupBy("bin_id").sum("n_words").agg({"sum(n_words)": "max"}).first()[0]
    assert pieces.count() > 0 and fullest <= 2048

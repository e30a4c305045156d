"""The corpus pipeline from the documents table to token ids."""

import os

import corpus_pipeline
from homestat.llm.tables import read_table


def test_pipeline_keeps_rows_of_the_smallest_table_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    ids = [r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").collect()]
    texts = {r.doc_id: r.text or "" for r in read_table(spark, root, "documents").select("doc_id", "text").collect()}
    kept = [texts[i] for i in ids]
    assert len(ids) == len(set(ids)) and len(kept) == len(set(kept)) and set(kept) <= set(texts.values())
    assert len(kept) > len(set(texts.values())) / 2

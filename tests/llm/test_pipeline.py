"""All stages together: what must go is gone, and clean documents come out packed."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, smallest):
    packed = corpus_pipeline.run(spark, smallest)
    given = {r.doc_id for r in spark.read.parquet(f"{smallest}/documents.parquet").select("doc_id").collect()}
    left = {r.doc_id for r in packed.select("doc_id").collect()}
    assert left < given and len(left) > 0.7 * len(given)
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048

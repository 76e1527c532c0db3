"""The pipeline on a small corpus: every stage's decisions take effect."""

from corpus_pipeline import STAGES, run
from tidemark.llm.corpus import table


def test_stages_keep_document_columns_and_the_result_decodes(spark, sf001):
    docs = table(spark, sf001, "documents")
    for name, stage in STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf001).columns == docs.columns, name
    out = run(spark, sf001)
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    rows = out.collect()
    assert 0.5 * len(texts) < len(rows) < len(texts)
    assert all(row["text"] == texts[row["doc_id"]] for row in rows)

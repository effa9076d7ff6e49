"""Each stage of the pipeline takes effect on its own input. Credentials are made up for the test."""

import re

import corpus_pipeline
from tests.llm.support import removed_words, similar_documents


def test_stages_over_the_table(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    docs, texts = documents, []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test")
        if docs.columns == documents.columns:
            rows = docs.collect()
            assert all(r["n_chars"] == len(r["text"] or "") for r in rows if r["text"] is not None)
            texts.append({r["doc_id"]: r["text"] for r in rows})
    clean, single, cut, hidden = texts
    assert len(clean) < documents.count()
    groups = similar_documents(list(clean.items()))
    assert single == {i: t for i, t in clean.items() if groups[i][1] == i}
    left = {i: kept for i, (n, gone, kept) in removed_words(list(single.items()), 50).items() if gone < n or not n}
    assert {i: " ".join(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in cut.items()} == left
    assert hidden == {i: t and re.sub(r'(token = ")\w+"', r'\1[redacted]"', t) for i, t in cut.items()}
    assert {r["doc_id"] for r in docs.collect()} == set(hidden)


def test_odd_and_missing_rows(spark, sf001):
    rows = [(1, None, "en", "a", 0, 1), (2, "", None, None, None, 2), (None, "some text", "en", "a", 9, 3), (2, "other text", "en", "a", 10, 4)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, id int"
    for given in (rows, []):
        docs = spark.createDataFrame(given, schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test")
            assert docs.count() == len(given), name
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "id"]
        assert corpus_pipeline.pack(spark, docs, sf001).count() == len(given)

"""Languages are recognized in texts that training did not see."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirelake.llm.language import fit_language_model, identify_language, keep_identified

# Made-up sentences of common words.
WORDS = {"en": "the and of with from that this have which their would about people",
         "de": "der und von mit aus dass diese haben welche ihre würde über leute"}


def corpus(make_docs):
    texts, langs = [], {}
    for lang, known in WORDS.items():
        listed = known.split()
        for i in range(60):
            langs[len(texts)] = lang
            texts.append(" ".join(listed[i * k % len(listed)] for k in range(1, 9)))
    return make_docs(texts, langs)


def test_known_and_unknown_words(make_docs, odd_texts):
    model = fit_language_model(corpus(make_docs))
    texts = ["The people of that", "diese Leute würden", "withs thats", *odd_texts]
    found = {r.doc_id: r for r in identify_language(make_docs(texts), model).collect()}
    assert [found[i].lang_pred for i in range(3)] == ["en", "de", "en"]
    for number, text in enumerate(texts):
        assert 0 <= found[number].score <= 1
        assert (found[number].lang_pred == "und") == (not any(c.isalpha() for c in text or "")), text


def test_documents_without_a_language_go(make_docs):
    docs = corpus(make_docs).withColumn("a.b", F.lit("own"))
    assert keep_identified(docs).columns == docs.columns
    assert set(keep_identified(docs).collect()) == set(docs.collect())
    unknown = fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_language(docs, unknown).collect()} == {"und"}

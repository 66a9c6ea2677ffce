"""Toxic sentences are told from clean ones, also when an insult is disguised."""

from __future__ import annotations

import random

from hirelake.llm.toxicity import fit_toxicity_model, score_toxicity

# Made-up sentences; the insults are mild ones.
CLEAN = "the river ran along a quiet meadow while children played music under tall green trees".split()
INSULTS = ["blockhead", "nitwit", "dimwit", "scoundrel"]


def sentence(*more):
    found = random.choices(CLEAN, k=9) + list(more)
    random.shuffle(found)
    return " ".join(found) + "."


def test_unseen_and_disguised_insults(spark, make_docs, odd_texts):
    random.seed(6)
    texts = [f"{sentence()} {sentence(*random.sample(INSULTS, i % 2))}" for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    model = fit_toxicity_model(make_docs(texts), labels)
    toxic = [sentence("Nitwit!"), sentence("block.head"), sentence("n i t w i t"), sentence() * 50 + " " + sentence("scoundrel")]
    clean = [sentence(), sentence() * 50, *odd_texts]
    rows = {r.doc_id: r for r in score_toxicity(make_docs(toxic + clean), model).collect()}
    assert [rows[i].predicted for i in range(len(rows))] == [1] * len(toxic) + [0] * len(clean)
    assert all(0 <= r.score <= 1 and (r.score >= 0.5) == r.predicted for r in rows.values())


def test_without_both_labels_nothing_is_toxic(spark, make_docs):
    docs = make_docs(["nitwit", None])
    model = fit_toxicity_model(docs, spark.createDataFrame([(0, 1)], "doc_id long, toxic int"))
    assert {r.predicted for r in score_toxicity(docs, model).collect()} == {0}

"""The join finds the links and groups that comparing all pairs of texts finds."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from hirelake.llm.near_duplicates import drop_similar, join_similar
from hirelake.llm.text import words


def plainly(texts):
    """Group, first copy and number of links of each document."""
    found = [tuple(words(text)) for text in texts]
    copy = [found.index(w) if w else i for i, w in enumerate(found)]
    grams = {i: {w[j:j + 5] for j in range(max(1, len(w) - 4))} for i, w in enumerate(found) if w and copy[i] == i}
    group, links = list(copy), [0] * len(texts)
    for a, b in combinations(grams, 2):
        if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (group[copy[i]], copy[i], links[copy[i]]) for i in range(len(texts))}


@pytest.mark.parametrize("block_documents", [2000, 7])
def test_links_and_groups_equal_all_pairs(make_docs, odd_texts, block_documents):
    random.seed(5)
    texts = list(odd_texts)
    for _ in range(6):
        base = [f"w{random.randrange(400)}" for _ in range(random.randrange(5, 150))]
        for _ in range(8):
            changed = list(base)
            for _ in range(random.randrange(4)):
                changed[random.randrange(len(changed))] = f"n{random.randrange(99)}"
            texts.append(" ".join(changed))
    rows = join_similar(make_docs(texts), block_documents=block_documents).collect()
    assert {r.doc_id: (r.class_id, r.copy_of, r.n_links) for r in rows} == plainly(texts)


def test_one_document_of_each_group_stays(make_docs):
    text = " ".join(f"word{i}" for i in range(60))
    docs = make_docs([None, text, text.upper() + "!", text + " end", "other", None, ""])
    kept = drop_similar(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5, 6]
    assert drop_similar(docs.limit(0)).count() == 0

"""Fingerprints tell exactly how many passages two texts share."""

from __future__ import annotations

import random

from hirelake.llm.fingerprints import add_fingerprints, compare_fingerprints, fingerprints, likeness


def test_likeness_equals_that_of_the_passages():
    random.seed(4)
    pairs = []
    for size in (0, 1, 3, 40, 2000):
        for added in (0, 1, 30, 900):
            one = [f"passage {random.random()}".replace(".", "") for _ in range(size)]
            pairs.append((one, one[:size // 2] + [f"other {random.randrange(10 ** 9)}" for _ in range(added)]))
    alike, differing = likeness(*[fingerprints([".\n".join(pair[side]) for pair in pairs]) for side in (0, 1)])
    for (one, other), like, count in zip(pairs, alike, differing):
        one, other = set(one), set(other)
        assert count == len(one ^ other) and abs(like - (len(one & other) / len(one | other) if one | other else 1)) < 1e-9


def test_odd_rows(make_docs, odd_texts):
    marked = add_fingerprints(make_docs(odd_texts), {"text": "mark", "text_2": "other"})
    rows = {r.doc_id: r for r in compare_fingerprints(marked, "mark", "other").collect()}
    assert rows[0].mark == rows[1].mark == rows[3].mark and rows[6].mark == rows[7].mark != rows[4].mark
    assert all(r.likeness == 0 for r in rows.values()) and len(rows) == len(odd_texts)
    assert add_fingerprints(make_docs([]), {"text": "mark"}).count() == 0

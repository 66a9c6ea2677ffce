"""Benchmark windows are found where a search at every word finds them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hirelake.llm.decontaminate import drop_contaminated, find_benchmark_passages
from hirelake.llm.text import words


def plainly(text, items):
    found, hit, listed = words(text), set(), set()
    for item, other in items:
        wanted = words(other)
        size = min(13, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for start in range(len(found) - size + 1):
            if tuple(found[start:start + size]) in windows:
                hit.update(range(start, start + size))
                listed.add(str(item))
    return len(found), len(hit), sorted(listed), bool(hit) and 20 * len(hit) >= len(found)


def test_hits_equal_a_search_at_every_word(spark, make_docs, odd_texts):
    random.seed(3)
    pick = lambda size: " ".join(random.choices(["ab", "Ba", "c1", "é"], k=size))
    items = [(10, pick(30)), (9, pick(14)), (100, pick(3)), (7, "é"), (8, None), (6, "..."), (5, pick(13))]
    texts = odd_texts + [pick(60) for _ in range(40)] + [f"{pick(9)}, {items[0][1].upper()} {pick(5)}", items[1][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for bytes_at_once in (1 << 20, 40):
        rows = find_benchmark_passages(make_docs(texts), benchmark, pass_bytes=bytes_at_once).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == {
            number: plainly(text, items) for number, text in enumerate(texts)}


def test_only_contaminated_documents_go(spark, make_docs):
    passage = " ".join(f"word{i}" for i in range(20))
    docs = make_docs([passage, passage + " filler" * 1000, "clean", None]).withColumns(
        {name: F.lit("own") for name in ("items", "n_words", "a.b")})
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and set(kept.collect()) == set(docs.where("doc_id > 0").collect())
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4

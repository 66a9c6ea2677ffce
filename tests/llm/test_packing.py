"""Packed sequences hold every token once, and are as few as the lower bound allows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirelake.llm.packing import best_fit, least_sequences, pack_documents, pack_pieces, read_tokenizer



@pytest.fixture(scope="module")
def tokenizer_file():
    """A tokenizer from the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.fail("set TOKENIZER_DIR to the folder holding byte_bpe_50k.json")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_tokens_are_read_back_from_the_sequences(make_docs, odd_texts, tokenizer_file):
    texts = [*odd_texts, "it 's  two\n words ", "a <|endoftext|> b", "tab\tand   space", *("short text " * i for i in range(40))]
    rows = pack_documents(make_docs(texts), read_tokenizer(tokenizer_file)).toPandas().sort_values(["sequence_id", "offset"])
    for _, held in rows.groupby("sequence_id"):
        assert held.offset.tolist() == (held.length.cumsum() - held.length).tolist() and held.length.sum() <= 2048
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for number, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == tokenizer.encode(texts[number] or "", add_special_tokens=False).ids + [0], texts[number]
        assert (pieces.length[1:] == 2048).all() and pieces.start.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
    assert rows.doc_id.nunique() == len(texts)


def test_many_groups_need_hardly_more_sequences_than_the_bound(spark):
    pieces = spark.range(6000).selectExpr("id AS doc_id", "0 AS piece", "1 + pmod(hash(id), 900) AS length")
    packed = pack_pieces(pieces, 2048, group_pieces=1000).toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048 and len(packed) == 6000
    assert packed.sequence_id.nunique() <= least_sequences(packed.length.to_numpy(), 2048) + 2
    assert pack_pieces(pieces.limit(0)).count() == 0


def test_bound_never_exceeds_a_packing():
    random = np.random.default_rng(2)
    for size in (1, 3, 10, 200):
        lengths = random.integers(1, 101, size)
        assert least_sequences(lengths, 100) <= best_fit(lengths, 100).max() + 1
    assert least_sequences(np.array([51, 51, 51]), 100) == 3

"""Chats are read back from their examples, whatever their texts hold."""

from __future__ import annotations

from hirelake.llm.chat import conversation_digests, expand_replies, read_turns

# Made-up turns, with strings that mark turns in this or other templates.
TURNS = [(1, 0, "system", "be <|im_end|> kind"), (1, 1, "user", "a\\<|im_sep|>"), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
         (1, 3, "user", None), (1, 4, "assistant", "<\\\\|im_start|>\n"), (1, 5, "user", "last"),
         (2, 0, "user", "no reply"), (3, None, None, "x"), (3, None, None, "x"), (None, 0, "assistant", "")]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_every_reply_has_an_example_of_its_own(spark):
    examples = expand_replies(spark.createDataFrame(TURNS, SCHEMA))
    rows = examples.select("*", read_turns(examples["formatted"]).alias("turns")).collect()
    first = sorted((r for r in rows if r.conv_id == 1), key=lambda r: r.last_turn)
    said = [(role, text or "") for conv, _, role, text in TURNS if conv == 1]
    assert [r.last_turn for r in first] == [3, 5, 6]
    assert all([tuple(turn) for turn in r.turns] == said[:r.last_turn] for r in first)
    assert first[2].reply_start is None and first[0].formatted[first[0].reply_end:] == "<|im_end|>"
    assert [tuple(t) for r in rows if r.conv_id == 3 for t in r.turns] == [("", "x")] * 2


def test_digests_count_each_reply_once(spark):
    rows = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    replies = "".join(text for conv, _, role, text in TURNS if conv == 1 and role == "assistant")
    assert (rows[1].n_turns, rows[1].loss_chars, rows[2].loss_chars) == (6, len(replies), 0)
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0

"""Pack tokenized documents into as few sequences of a fixed length as possible.

Documents are tokenized and cut, then packed in bounded groups by best-fit decreasing.
Dual feasible functions give a lower bound on the sequences that a group needs.  A group
that meets its bound gives up only its emptiest sequence; one that misses it gives up
its emptier ones.  What was given up is dealt anew, to fewer groups, and packed again,
until one group is left.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.llm.text import TEXTS_AT_ONCE
from hirelake.runtime import reliable_checkpoint

SEQUENCE_TOKENS = 2048
# Pieces packed in one task.
GROUP_PIECES = 50_000
# Part of its sequences that a group above its lower bound packs again with others.
REPACKED_PART = 16
# Words whose token ids a task remembers.
REMEMBERED = 800_000

# Longer strings are left to the tokenizer itself, which takes any length well.
LONGEST_FAST = 1000

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def merge_ranks(tokenizer: str) -> dict[bytes, int] | None:
    """The ids of all tokens by their bytes, if a lower id always means an earlier merge.

    Only byte-level tokenizers without a normalizer are looked at; None for any other.
    """
    described = json.loads(tokenizer)
    model, split = described["model"], described["pre_tokenizer"] or {}
    if (model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex") or described["normalizer"] or model.get("ignore_merges")):
        return None
    # Byte-level vocabularies write visible bytes as they are and the others from U+0100 on.
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in seen]
    byte_of = {chr(byte): byte for byte in seen} | {chr(256 + place): byte for place, byte in enumerate(hidden)}
    merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != sorted(set(merged)):
        return None
    added = {token["content"] for token in described["added_tokens"]}
    return {bytes(byte_of[char] for char in token): number for token, number in model["vocab"].items() if token not in added}


class WordTokens(dict):
    """Token ids, as bytes, of the words between single spaces, each with the space before it.

    Byte-level tokenizers never join characters across the start of a space that stands
    alone, so a text without further white space beside its spaces may be put together from its
    words.  Words that begin or end with white space, or are empty, have None here: texts
    that hold them are tokenized whole.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True
        ranks = merge_ranks(tokenizer)
        # The same ids, several times as fast.
        self.fast = ranks and tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={
            token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()})

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, new: set[str]) -> None:
        """Find the ids of words that are not known yet."""
        plain = [word for word in new if word and not word[0].isspace() and not word[-1].isspace()]
        self.update(dict.fromkeys(new))
        short = [word for word in plain if len(word) <= LONGEST_FAST] if self.fast else []
        if short:
            ids = self.fast.encode_to_numpy(" " + " ".join(short), allowed_special="all").astype("<u4")
            starts, data = 4 * np.flatnonzero(self.after_space[ids]), ids.tobytes()
            if len(starts) == len(short):
                self.update(zip(short, map(data.__getitem__, map(slice, starts.tolist(), [*starts[1:].tolist(), len(data)]))))
        if plain and (len(short) < len(plain) or self[short[0]] is None):
            self.update((word, self.whole(" " + word)) for word in plain if self[word] is None)

    def of(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        if len(self) > REMEMBERED:
            self.clear()
        split = [text.split(" ") for text in texts]
        firsts = [words.pop(0) for words in split]
        new = set().union(*split) - self.keys()
        if new:
            self.learn(new)
        for text, first, words in zip(texts, firsts, split):
            try:
                rest = None if first[-1:].isspace() else b"".join(map(self.__getitem__, words))
            except TypeError:
                rest = None
            yield self.whole(text) if rest is None else self.whole(first) + rest


def tokenize_pieces(docs: DataFrame, tokenizer: str, *, text: str = "text", doc_id: str = "doc_id",
                    sequence_tokens: int = SEQUENCE_TOKENS, separator: int = 0,
                    with_ids: bool = True) -> DataFrame:
    """Token ids of whole documents, each closed by ``separator``, in pieces that fit.

    ``tokenizer`` is the text of a tokenizer file.  Only documents that are longer than a
    sequence are cut, so that every piece but the first is full.  A null text is empty and
    yields the separator alone.  Returns ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if asked for, ``ids``: unsigned 32-bit, little-endian.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    end = np.array([separator], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = WordTokens(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                rows: list[tuple] = []
                for place, ids in enumerate(known.of(part.column(1).to_pylist())):
                    ids += end
                    count = len(ids) // 4
                    cuts = [0, *range(count % sequence_tokens or sequence_tokens, count + 1, sequence_tokens)] \
                        if count > sequence_tokens else [0, count]
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        held = ids[4 * start:4 * stop]
                        rows.append((place, piece, start, stop - start, zlib.crc32(held), held if with_ids else None))
                place, *columns = zip(*rows)
                arrays = [part.column(0).take(pa.array(place)), pa.array(columns[0], pa.int32()),
                          *[pa.array(values, pa.int64()) for values in columns[1:4]]]
                if with_ids:
                    arrays.append(pa.array(columns[4], pa.binary()))
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return source.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
                             + ", ids binary" * with_ids)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """No packing needs fewer sequences than this.

    For every threshold up to half a sequence: a piece that leaves less than the threshold
    free takes a whole sequence, and pieces below it count as nothing.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    pieces, tokens = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    threshold = np.arange(1, capacity // 2 + 1)
    whole = pieces[-1] - pieces[capacity - threshold]
    middle = tokens[capacity - threshold] - tokens[threshold - 1]
    return int(max(-(-tokens[-1] // capacity), (-(-(whole * capacity + middle) // capacity)).max(initial=0)))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece: longest first, each where the least room is left over."""
    into = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, 0  # bit n is set while a sequence has n tokens of room
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                open_rooms ^= 1 << room
        else:
            room, sequence, used = capacity, used, used + 1
        into[piece] = sequence
        if room > length:
            with_room[room - length].append(sequence)
            open_rooms |= 1 << (room - length)
    return into


def _packer(turn: int, last: bool, capacity: int):
    """Packs the pieces of one group, and marks the sequences that it gives up."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = rows["length"].to_numpy(np.int64)
        into = best_fit(lengths, capacity)
        # Best fit may do worse than the sequences that the pieces came in.
        if turn and into.max() + 1 > rows["sequence_id"].nunique():
            into = pd.factorize(rows["sequence_id"])[0]
        filled = np.bincount(into, lengths).astype(np.int64)
        spare = 1 if len(filled) <= least_sequences(lengths, capacity) else 1 + len(filled) // REPACKED_PART
        given_up = np.zeros(len(filled), bool)
        if not last:
            given_up[np.argsort(filled, kind="stable")[:spare]] = True
        rows["sequence_id"] = (turn << 56) + (int(rows["_group"].iloc[0]) << 28) + into
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        rows["settled"] = ~given_up[into]
        return rows.drop(columns="_group")

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece``, ``length``.

    No length may exceed ``capacity``.  Pieces of a sequence lie side by side from
    offset 0.  Each round packs only what the round before gave up.  Other columns are
    carried through each round, so keep them small.
    """
    pieces = reliable_checkpoint(pieces)
    waiting = pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    schema = ", ".join(f"{name} {kind}" for name, kind in waiting.dtypes) + ", settled boolean"
    groups, turn, settled = 1 + pieces.count() // group_pieces, 0, None
    while True:
        last = groups == 1
        # A sequence that was given up stays together until its pieces are packed anew.
        dealt = F.xxhash64("sequence_id") if turn else F.xxhash64("doc_id", "piece")
        packed = reliable_checkpoint(
            waiting.withColumn("_group", F.pmod(dealt, F.lit(groups)))
            .groupBy("_group").applyInPandas(_packer(turn, last, capacity), schema))
        done = packed.where("settled").drop("settled")
        settled = done if settled is None else settled.unionByName(done)
        if last:
            return settled
        waiting, turn = packed.where("NOT settled").drop("settled"), turn + 1
        groups = min(groups - 1, 1 + waiting.count() // group_pieces)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, tokenizer: str, *, with_ids: bool = True,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack whole documents; ``tokenizer`` is the text of a tokenizer file.

    Token ids take more room than the texts, so they are not carried through the packing:
    if asked for, they are written once and joined to the packed pieces.
    """
    pieces = tokenize_pieces(docs, tokenizer, with_ids=with_ids, sequence_tokens=sequence_tokens)
    if not with_ids:
        return pack_pieces(pieces, sequence_tokens)
    pieces = reliable_checkpoint(pieces)
    return pack_pieces(pieces.drop("ids"), sequence_tokens).join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces lie in the packed sequences, with a checksum of their ids."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, with_ids=False)

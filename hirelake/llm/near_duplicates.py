"""Join documents whose word n-grams overlap: Jaccard similarity of 0.8 or more.

1. Documents with equal words form a class; from here on one document stands for it.
2. MinHash signatures are cut into bands, and documents that share a band's hash are
   candidates.  Each is linked to the lowest document of the band only, never all pairs.
3. Candidates that hang together are brought together once, and their full n-gram sets
   are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from hirelake.llm.text import annotate, quoted, words
from hirelake.operators import connected_components
from hirelake.runtime import reliable_checkpoint

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
ROWS_PER_BAND = 6
# What one block of an exact comparison may hold.
BLOCK_NGRAMS = 1_500_000
BLOCK_DOCUMENTS = 2_000


def band_count(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = ROWS_PER_BAND) -> int:
    """Bands needed so that pairs at the threshold share one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


class WordHashes(dict):
    """64-bit hashes of words, kept while a task runs."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_hashes(found: list[bytes], hashes: WordHashes, size: int = NGRAM_WORDS) -> np.ndarray:
    """The set of word n-grams, as sorted hashes; fewer words than ``size`` form one n-gram."""
    if not found:
        return np.zeros(0, np.uint64)
    each = np.array([hashes[word] for word in found], np.uint64)
    size = min(size, len(each))
    joined = each[:len(each) - size + 1].copy()
    for place in range(1, size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + each[place:len(each) - size + 1 + place]
        joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def signatures(docs: DataFrame, *, text: str, doc_id: str, size: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``words_key`` (equal for equal words, null without words) and band hashes."""
    def start():
        hashes, random = WordHashes(), np.random.default_rng(1)
        factor = random.integers(0, 2 ** 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
        offset = random.integers(0, 2 ** 32, bands * rows, np.uint32)
        number = np.arange(bands, dtype=np.uint64)

        def work(texts):
            keys, found = [], []
            for value in texts:
                split = words(value)
                if not split:
                    keys.append(None)
                    found.append([])
                    continue
                keys.append(xxhash.xxh3_128_digest(b" ".join(split)))
                grams = (ngram_hashes(split, hashes, size) >> np.uint64(32)).astype(np.uint32)
                least = np.full(bands * rows, 2 ** 32 - 1, np.uint32)
                for first in range(0, len(grams), 1024):
                    part = grams[first:first + 1024, None] * factor + offset
                    np.minimum(least, (part ^ (part >> np.uint32(15))).min(axis=0), out=least)
                joined = number
                for column in least.reshape(bands, rows).T.astype(np.uint64):
                    joined = (joined ^ column) * np.uint64(0x9E3779B97F4A7C15)
                    joined ^= joined >> np.uint64(32)
                found.append(joined.view(np.int64))
            return keys, found

        return work

    fields = StructType([StructField("words_key", BinaryType()), StructField("bands", ArrayType(LongType()))])
    return annotate(docs, fields, start, [text], [doc_id])


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set on the left has in common with each on the right."""
    shape = len(left), len(right)
    every = [np.concatenate(sets) for sets in (left, right)]
    if left is right:
        met, times = np.unique(every[0], return_counts=True)
        met = met[times > 1]
    else:
        met = np.intersect1d(*every)
    sides = []
    for sets, grams in zip((left, right), every):
        owner = np.repeat(np.arange(len(sets)), [len(each) for each in sets])
        inside = np.isin(grams, met)
        column = np.searchsorted(met, grams[inside])
        order = np.argsort(column, kind="stable")
        sides.append((owner[inside][order], column[order], np.bincount(column, minlength=len(met))))
    (owner, column, times), (other, other_column, other_times) = sides
    # Common n-grams are counted by a product of tables, rare ones pair by pair.
    common = times * other_times > shape[0] * shape[1] / 64
    counts = np.zeros(shape, np.float32)
    chosen = np.flatnonzero(common)
    for first in range(0, len(chosen), 2048):
        columns = chosen[first:first + 2048]
        tables = []
        for size, (held, at, _) in zip(shape, sides):
            place = np.full(len(met), -1)
            place[columns] = np.arange(len(columns))
            inside = place[at] >= 0
            tables.append(np.zeros((size, len(columns)), np.float32))
            tables[-1][held[inside], place[at[inside]]] = 1
        counts += tables[0] @ tables[1].T
    owner, column = owner[~common[column]], column[~common[column]]
    starts, upto = np.cumsum(other_times) - other_times, np.cumsum(other_times[column])
    first = 0
    while first < len(owner):
        done = upto[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(upto, done + 4_000_000, "right")))
        partners = other_times[column[first:last]]
        each = np.repeat(starts[column[first:last]] - (np.cumsum(partners) - partners), partners)
        pairs = np.repeat(owner[first:last], partners) * shape[1] + other[each + np.arange(len(each))]
        counts += np.bincount(pairs, minlength=shape[0] * shape[1]).reshape(shape)
        first = last
    return counts


def compare_blocks(rows: pd.DataFrame, size: int, similarity: float) -> pd.DataFrame:
    """Links among the documents of one block, or between those of two blocks.

    For each document: how many others are similar, and the lowest that it hangs together
    with here.
    """
    hashes = WordHashes()
    rows = rows.sort_values(["block", "node"], ignore_index=True)
    sets = [ngram_hashes(words(value), hashes, size) for value in rows["text"]]
    blocks = rows["block"].to_numpy()
    split = int((blocks == blocks[0]).sum())
    within = bool(rows["left"].iloc[0] == rows["right"].iloc[0])
    if not within and split == len(rows):
        return pd.DataFrame({"node": [], "root": [], "links": []})
    left, right = (sets, sets) if within else (sets[:split], sets[split:])
    shared = _shared(left, right)
    sizes = np.array([len(grams) for grams in sets], np.float32)
    first, second = (sizes, sizes) if within else (sizes[:split], sizes[split:])
    alike = shared >= similarity * (first[:, None] + second - shared) - 1e-3
    if within:
        np.fill_diagonal(alike, False)
    links = alike.sum(axis=1) if within else np.concatenate([alike.sum(axis=1), alike.sum(axis=0)])
    second_from, count = 0 if within else split, np.int32(len(sets))
    roots = np.arange(count, dtype=np.int32)
    while True:
        lowest = roots.copy()
        for part, axis, other in ((slice(len(alike)), 1, roots[None, second_from:]),
                                  (slice(second_from, None), 0, roots[:len(alike), None])):
            lowest[part] = np.minimum(lowest[part], np.where(alike, other, count).min(axis=axis))
        lowest = lowest[lowest]
        if (lowest == roots).all():
            break
        roots = lowest
    # Rows of two blocks are not in the order of their ids: take the lowest id of each root.
    nodes = rows["node"].to_numpy()
    low = pd.Series(nodes).groupby(roots).min()
    return pd.DataFrame({"node": nodes, "root": low.loc[roots].to_numpy(), "links": links})


def join_similar(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", size: int = NGRAM_WORDS,
                 similarity: float = SIMILARITY, recall: float = RECALL,
                 block_ngrams: int = BLOCK_NGRAMS, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """One row for each document of ``docs``; ids must be integers that occur once.

    ``class_id``: the lowest document that it hangs together with through similar texts,
    itself if there is none.  ``copy_of``: the lowest document with the same words.
    ``n_links``: other different texts that are similar to its own.  Null texts and texts
    without words are similar to nothing, not even to each other.
    """
    signed = reliable_checkpoint(signatures(
        docs, text=text, doc_id=doc_id, size=size, bands=band_count(similarity, recall),
        rows=ROWS_PER_BAND).withColumnRenamed(doc_id, "node"))
    lowest = signed.where("words_key IS NOT NULL").groupBy("words_key").agg(
        F.min("node").alias("copy_of"), F.min_by("bands", "node").alias("bands"))
    classes = lowest.select(F.col("copy_of").alias("node"), F.explode("bands").alias("band"))
    first = classes.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("top")).where("b < top")
    candidates = connected_components(classes.join(first.select("band", "b"), "band").select(F.col("node").alias("a"), "b"))
    members = reliable_checkpoint(
        candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct()))
    texts = docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text")).join(members, "node")
    # Texts that hang together are compared in blocks: each block with itself and the others.
    weight = (F.length("text") / 6 + 1).cast("long")
    blocks = texts.groupBy("root").agg((1 + F.floor(F.greatest(
        F.sum(weight) / block_ngrams, F.count("*") / block_documents))).cast("int").alias("blocks"))
    texts = (texts.join(blocks, "root")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")))
    found = reliable_checkpoint(texts.groupBy("root", "left", "right").applyInPandas(
        lambda rows: compare_blocks(rows, size, similarity), "node long, root long, links long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"), F.min("root").alias("near"), F.max("root").alias("far"))
    ties = found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))
    roots = connected_components(ties)
    same = signed.select("node", "words_key").join(lowest.select("words_key", "copy_of"), "words_key", "left")
    return (same.select(F.col("node").alias(doc_id), F.coalesce("copy_of", "node").alias("copy_of"))
            .join(roots.withColumnRenamed("node", "copy_of"), "copy_of", "left")
            .join(counts.select(F.col("node").alias("copy_of"), "links"), "copy_of", "left")
            .select(doc_id, F.coalesce("root", "copy_of").alias("class_id"), "copy_of",
                    F.coalesce("links", F.lit(0)).cast("long").alias("n_links")))


def drop_similar(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with only the lowest document of each group that hangs together.

    Documents without words stay, as they are similar to nothing.
    """
    found = join_similar(docs, text=text, doc_id=doc_id)
    return docs.join(found.where(F.col("class_id") == F.col(doc_id)).select(doc_id), doc_id, "left_semi").select(
        *[quoted(column) for column in docs.columns])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the group of near copies that it belongs to, and its similar texts."""
    return join_similar(spark.read.parquet(f"{folder}/documents.parquet"))

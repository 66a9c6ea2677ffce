"""Tell which conversations begin alike: a tree of their common first turns.

A node stands for a sequence of first turns that at least one conversation begins with.

1. Equal conversations are put together, and each distinct one is dealt to a shard by its
   first turns.  As many turns decide as it takes to keep every shard small, however many
   conversations begin with the same few turns.
2. Each shard numbers its distinct turns densely and packs its conversations into a
   double-array trie: from the place ``base[node] + turn`` on, ``check`` tells whose child lies there.
   Walking all conversations through the arrays gives the nodes and their sums.
3. Nodes above the deciding depth may lie in several shards.  Only these are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.runtime import reliable_checkpoint

# Turns of distinct conversations that one shard may hold, as far as these differ at all.
SHARD_TURNS = 200_000
_EMPTY = hashlib.sha256(b"").hexdigest()
_NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


class DoubleArrayTrie:
    """Sequences of turn numbers from 1 on; the root is place 1."""

    def __init__(self, sequences: list[np.ndarray]):
        self.size = 1024
        self.base, self.check = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        self.check[:2] = 1
        self.free = 2
        # Sequences side by side: those from ``first`` to ``last`` share ``depth`` turns and a node.
        ordered = sorted(sequences, key=lambda turns: turns.tolist())
        waiting = [(0, len(ordered), 0, 1)]
        while waiting:
            first, last, depth, node = waiting.pop()
            while first < last and len(ordered[first]) == depth:
                first += 1
            if first == last:
                continue
            turns = np.array([sequence[depth] for sequence in ordered[first:last]])
            starts = np.flatnonzero(np.diff(turns, prepend=0))
            places = self._settle(node, turns[starts])
            waiting += zip((first + starts).tolist(), [*(first + starts[1:]).tolist(), last],
                           [depth + 1] * len(starts), places.tolist())

    def _settle(self, node: int, turns: np.ndarray) -> np.ndarray:
        """Find a base at which the places of all children of ``node`` are free."""
        while self.check[self.free]:
            self._reach(self.free + 1)
            self.free += 1
        base = max(1, self.free - int(turns[0]))
        while True:
            self._reach(base + int(turns[-1]))
            taken = self.check[base + turns] > 0
            if not taken.any():
                break
            base += 1 if len(turns) < 64 else int(turns[-1])
        self.base[node] = base
        self.check[base + turns] = node
        return base + turns

    def _reach(self, place: int) -> None:
        if place >= self.size:
            more = max(self.size, place + 1 - self.size)
            self.base, self.check = np.pad(self.base, (0, more)), np.pad(self.check, (0, more))
            self.size += more

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``, 0 where there is none."""
        places = self.base[nodes] + turns
        inside = places < self.size
        places = np.where(inside, places, 0)
        return np.where(inside & (self.check[places] == nodes) & (self.base[nodes] > 0), places, 0)


def _digest(keys) -> str:
    return hashlib.md5("".join(keys).encode()).hexdigest()


def _shard_nodes(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """The nodes of one shard; those above depth ``top`` carry ``key`` and only this shard's part."""
    turns = sorted({key for keys in rows["keys"] for key in keys})
    number = {key: place for place, key in enumerate(turns, 1)}
    paths = [np.array([number[key] for key in keys], np.int64) for keys in rows["keys"]]
    trie = DoubleArrayTrie(paths)
    lengths = np.array([len(path) for path in paths])
    members, least = rows["n"].to_numpy(np.int64), rows["least"].to_numpy(np.int64)
    ids, depths, parents, counts, lowest, sizes, examples = [], [], [], [], [], [], []
    nodes, ends = np.ones(len(rows), np.int64), {}
    for depth in range(int(lengths.max()) + 1):
        walking = np.flatnonzero(lengths >= depth)
        before = nodes[walking]
        if depth:
            nodes[walking] = trie.step(before, np.array([paths[i][depth - 1] for i in walking]))
        places, at, each = np.unique(nodes[walking], return_index=True, return_inverse=True)
        found = np.full(len(places), np.iinfo(np.int64).max)
        np.minimum.at(found, each, least[walking])
        total = np.zeros(len(places), np.int64)
        np.add.at(total, each, members[walking])
        ids.append(places)
        depths.append(np.full(len(places), depth))
        parents.append(before[at] if depth else np.zeros(1, np.int64))
        counts.append(total)
        lowest.append(found)
        examples.append(walking[at])
        sizes.append(np.array([rows["sizes"].iloc[i][depth - 1] if depth else 0 for i in walking[at]], np.int64))
        ends |= {nodes[i]: rows["ends"].iloc[i] for i in walking[lengths[walking] == depth]}
    place = np.full(trie.size, -1)
    place[np.concatenate(ids)] = np.arange(sum(map(len, ids)))
    depth, count, low, example = map(np.concatenate, (depths, counts, lowest, examples))
    parent = np.where(depth > 0, place[np.concatenate(parents)], -1)
    children = np.bincount(parent[1:], minlength=len(depth))
    # Nodes above the top are completed once all shards are merged.
    own = depth >= top
    leaves, saved = (own & (children == 0)).astype(np.int64), np.where(own, (count - 1) * np.concatenate(sizes), 0)
    children = np.bincount(parent[1:][own[1:]], minlength=len(depth))
    for row in range(len(depth) - 1, 0, -1):
        leaves[parent[row]] += leaves[row]
        saved[parent[row]] += saved[row]
    prefixes = [None if d > top else [_digest(rows["keys"].iloc[e][:i]) for i in range(d + (d < top))] for d, e in zip(depth, example)]
    return pd.DataFrame({
        "conv_id": low, "depth": depth.astype(np.int32), "parent_conv_id": pd.array(
            np.where(depth > top, low[parent], 0), "Int64").copy(), "n_convs": count, "n_children": children,
        "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": [ends.get(i, _EMPTY) for i in np.concatenate(ids)],
        "size": np.concatenate(sizes), "prefixes": prefixes})


def _ends(paths: DataFrame) -> DataFrame:
    """Per path: number, lowest and digest of the conversations that have it, however many.

    Each task reads them in order and keeps one running digest.
    """
    dealt = paths.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, least, count, digest, done = None, 0, 0, None, []
        for batch in batches:
            for here, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if here != path:
                    if count:
                        done.append((path, count, least, digest.hexdigest()))
                    path, least, count, digest = here, conv_id, 0, hashlib.sha256()
                digest.update(b"%d" % conv_id if not count else b",%d" % conv_id)
                count += 1
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema=schema)
            done = []
        if count:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (path, count, least, digest.hexdigest())))], schema=schema)

    names = ["path", "n", "least", "ends"]
    schema = pa.schema([("path", pa.string()), ("n", pa.int64()), ("least", pa.int64()), ("ends", pa.string())])
    return dealt.mapInArrow(run, "path string, n long, least long, ends string")


def _first(depth: int) -> Column:
    return F.md5(F.array_join(F.slice("keys", 1, depth), ""))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, *, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each node of the tree of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further ids
    without any turn.  Turns are ordered by ``turn``, null first, those of the same number by a
    digest of their content; a null role or text is empty.  Returns ``conv_id`` (the lowest
    that begins so) and ``depth``, which together name a node, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children below or at it), ``saved_tokens`` (what sharing
    saves below or at it: bytes of the last text for each conversation but one) and
    ``ends_sha256``, the digest of the ids that end there.  Without conversations there is no node.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").alias("turn"), F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("key"),
                    F.octet_length(text).cast("long").alias("size"))
    ordered = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        ordered = conversations.select("conv_id").distinct().join(ordered, "conv_id", "full").withColumn(
            "turns", F.coalesce("turns", F.array()))
    paths = reliable_checkpoint(ordered.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes"))
                                .withColumn("path", F.md5(F.array_join("keys", ""))))
    distinct = reliable_checkpoint(paths.groupBy("path").agg(F.first("keys").alias("keys"), F.first("sizes").alias("sizes"))
                                   .join(_ends(paths), "path"))
    top, longest = 1, distinct.agg(F.max(F.size("keys"))).first()[0]
    if longest is None:
        return paths.sparkSession.createDataFrame([], _NODE)
    # Equal first turns are no reason for a large shard: look further until they differ.
    while top < longest and distinct.groupBy(_first(top)).agg(F.sum(F.size("keys")).alias("turns"), F.count("*").alias("n")).where(
            (F.col("turns") > shard_turns) & (F.col("n") > 1)).count():
        top *= 2
    shards = 1 + distinct.agg(F.sum(F.size("keys") + 1)).first()[0] // shard_turns
    nodes = reliable_checkpoint(distinct.withColumn("shard", F.pmod(F.xxhash64(_first(top)), F.lit(shards))).groupBy("shard").applyInPandas(
        lambda rows: _shard_nodes(rows, top), _NODE + ", size long, prefixes array<string>"))
    return _merged(nodes, top)


def _merged(nodes: DataFrame, top: int) -> DataFrame:
    """Put together what several shards know about the nodes above depth ``top``."""
    key, parent = F.element_at("prefixes", -1), F.get("prefixes", F.size("prefixes") - 2)
    upper = (nodes.where(F.col("depth") < top).withColumns({"key": key, "parent": parent})
             .groupBy("key").agg(
                 F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("prefixes").alias("prefixes"),
                 F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("below"),
                 F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"), F.max("size").alias("size"),
                 # Only one shard holds the conversations that end at a node.
                 F.coalesce(F.max(F.when(F.col("ends_sha256") != _EMPTY, F.col("ends_sha256"))), F.lit(_EMPTY)).alias("ends_sha256")))
    upper = reliable_checkpoint(upper)
    children = upper.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("upper_children"))
    upper = upper.join(children, "key", "left").withColumn("n_children", F.col("below") + F.coalesce("upper_children", F.lit(0)))
    own = upper.select(F.explode("prefixes").alias("key"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("bytes"))
    totals = own.groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("bytes").alias("bytes"))
    names = upper.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    merged = (upper.join(totals, "key").withColumns({"n_leaves": F.col("leaves") + F.col("leaf"), "saved_tokens": F.col("saved") + F.col("bytes")})
              .join(names, "parent", "left").select(*columns))
    highest = (nodes.where(F.col("depth") == top).drop("parent_conv_id").withColumn("parent", key)
               .join(names, "parent").select(*columns))
    return merged.unionByName(highest).unionByName(nodes.where(F.col("depth") > top).select(*columns))

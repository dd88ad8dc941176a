"""Prefix trie of conversations: which ones open alike, for how long, and what sharing those turns saves.

A node is a distinct sequence of opening turns; its members are the conversations
that begin with it.  Conversations are indexed in shards of a few thousand: for each
(position, turn) a bitmap of the conversations that have it there.  A depth-first walk
intersects a node's bitmap with the bitmaps of the next position, which gives its
children; counting bits gives their sizes, and the conversations that stop there are
its ends.  Nodes of different shards are the same when their turns are, which a
128-bit hash of the turns tells.

What a node shares with others is then summed over shards.  Sums over subtrees need no
walk through the whole trie: each node's own amount is booked in the shard that holds its
smallest member, added up within every shard's part of the subtree, and then over shards.

Texts stay in Spark: a shard sees two hashes and a length for each turn.  A conversation
that many others repeat costs one row a shard.  All turns of one conversation are in one
shard.

Turns are ordered by number, those without one first, equal numbers by role and by the
opening of the text.  A null role or text is empty.  Rows without conv_id are ignored.
An empty table gives no rows, not even a root.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import fresh_work_dir

#: A shard is closed at the first of these bounds.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 65_536

NODES = pa.schema([("shard", pa.int64()), ("place", pa.int64()), ("above", pa.int64()), ("node", pa.binary()),
                   ("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_bytes", pa.int64()),
                   ("ends", pa.list_(pa.int64()))])
SUMS = pa.schema([("node", pa.binary()), ("parent_conv_id", pa.int64()), ("n_children", pa.int64()),
                  ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())])


def bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


class Shard:
    """Bitmaps of some conversations, which are added in the order of their ids."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.turns: list[list[tuple[int, int, int]]] = []       # two hashes and the length in bytes
        self.size = 0

    def add(self, conv_id: int, turn: tuple[int, int, int] | None) -> None:
        if not self.ids or self.ids[-1] != conv_id:
            self.ids.append(conv_id)
            self.turns.append([])
        if turn[0] is not None:
            self.turns[-1].append(turn)
            self.size += 1

    def full(self) -> bool:
        return len(self.ids) >= SHARD_CONVERSATIONS or self.size >= SHARD_TURNS

    def nodes(self) -> Iterator[tuple]:
        """Rows of NODES, parents before their children."""
        having: dict[tuple, int] = {}       # (position, turn) -> conversations
        ending: dict[int, int] = {}         # number of turns -> conversations
        for i, turns in enumerate(self.turns):
            ending[len(turns)] = ending.get(len(turns), 0) | 1 << i
            for position, turn in enumerate(turns):
                having[position, turn] = having.get((position, turn), 0) | 1 << i
        waiting = [(-1, 0, bytes(16), (1 << len(self.ids)) - 1, 0)]
        place = 0
        while waiting:
            above, depth, node, members, size = waiting.pop()
            ends = members & ending.get(depth, 0)
            yield (self.ids[0], place, above, node, depth, self.ids[next(bits(members))], members.bit_count(), size,
                   [self.ids[i] for i in bits(ends)])
            longer = members ^ ends
            while longer:
                turn = self.turns[next(bits(longer))][depth]
                child = members & having[depth, turn]
                key = hashlib.blake2b(node + struct.pack("<qq", *turn[:2]), digest_size=16).digest()
                waiting.append((place, depth + 1, key, child, turn[2]))
                longer ^= child
            place += 1


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = Shard()
    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if shard.full() and conv_id != shard.ids[-1]:
                yield from _batches(shard.nodes(), NODES)
                shard = Shard()
            shard.add(conv_id, tuple(turn))
    if shard.ids:
        yield from _batches(shard.nodes(), NODES)


def _shard_sums(table: pa.Table) -> pa.Table:
    """Each node's share of its subtree's totals that is booked in this shard."""
    rows = table.sort_by("place").to_pydict()
    above, convs = rows["above"], rows["conv_id"]
    number = len(above)
    booked = [own == least for own, least in zip(convs, rows["least"])]
    saved = [(n - 1) * size if own else 0 for own, n, size in zip(booked, rows["all_convs"], rows["n_bytes"])]
    leaves = [int(own and n == ends) for own, n, ends in zip(booked, rows["all_convs"], rows["all_ends"])]
    children = [0] * number
    for i in range(number - 1, 0, -1):
        saved[above[i]] += saved[i]
        leaves[above[i]] += leaves[i]
        children[above[i]] += booked[i]
    parents = [rows["least"][up] if own and up >= 0 else None for own, up in zip(booked, above)]
    return pa.table([rows["node"], parents, children, leaves, saved], schema=SUMS)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of `turns` (conv_id, turn, role, text; other columns are ignored).

    `members` may name further conversations by conv_id, which count even without turns.

    Returns two tables.  Nodes: node (hash), conv_id (smallest member), depth, parent_conv_id (of its parent; the root
    has none), n_convs, n_children, n_leaves (nodes without children in its subtree, itself included) and saved_tokens
    (over the subtree, the bytes of a node's last turn times all members but one).  Ends: node and ends, the ids of
    conversations that stop there, in one or several rows of separate ascending ranges.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    number = F.col("turn").cast("long").alias("turn")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), number, F.substring(role, 1, 40).alias("role"),
                        F.substring(text, 1, 40).alias("opening"), F.xxhash64(F.lit(0), role, text).alias("said"),
                        F.xxhash64(F.lit(1), role, text).alias("also"), F.octet_length(text).cast("long").alias("size"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    folder = fresh_work_dir(spark, "conversation_trie")
    rows.where(F.col("conv_id").isNotNull()).write.parquet(f"{folder}/turns")
    ordered = (spark.read.parquet(f"{folder}/turns").repartitionByRange("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "opening", "said", "also"))
    (ordered.select("conv_id", "said", "also", "size")
     .mapInArrow(_shard_nodes, "shard long, place long, above long, node binary, depth long, conv_id long, n_convs long,"
                               " n_bytes long, ends array<long>").write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")

    totals = nodes.groupBy("node").agg(F.min("conv_id").alias("least"), F.sum("n_convs").alias("all_convs"),
                                       F.sum(F.size("ends")).alias("all_ends"), F.min("depth").alias("depth"))
    sums = (nodes.drop("depth", "ends", "n_convs").join(totals.drop("depth"), "node").groupBy("shard")
            .applyInArrow(_shard_sums, "node binary, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"))
    summed = sums.groupBy("node").agg(F.max("parent_conv_id").alias("parent_conv_id"),
                                      *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    whole = totals.join(summed, "node").select("node", F.col("least").alias("conv_id"), "depth", "parent_conv_id",
                                               F.col("all_convs").alias("n_convs"), "n_children", "n_leaves", "saved_tokens")
    return whole, nodes.where(F.size("ends") > 0).select("node", "ends")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def digests() -> Iterator[tuple[bytes, str]]:
        current, sha = None, None
        for batch in batches:
            for node, ends in zip(*(c.to_pylist() for c in batch.columns)):
                listed = ",".join(map(str, ends))
                if node == current:
                    sha.update(f",{listed}".encode())
                    continue
                if sha:
                    yield current, sha.hexdigest()
                current, sha = node, hashlib.sha256(listed.encode())
        if sha:
            yield current, sha.hexdigest()

    yield from _batches(digests(), schema)


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node the digest of its ends' ids, comma-joined in ascending order; ids are read one row at a time."""
    return (ends.repartition("node").sortWithinPartitions("node", F.element_at("ends", 1))
            .mapInArrow(_digest, "node binary, ends_sha256 string"))

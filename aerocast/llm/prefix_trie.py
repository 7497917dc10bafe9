"""Conversations as a trie of shared beginnings, with totals of every subtree.

A node is a distinct sequence of first turns. Totals are found by time-forward processing: nodes are
sorted from the deepest level up, and each sends its totals to its parent through a priority queue in
the same order, so that they are at the top of the queue when the parent's turn comes. The queue
spills to disk.

To spread the work, nodes are ranked by how many conversations start with them: fewer than
``WIDTH``, fewer than its square, and so on. Neighbouring nodes of a rank form a shard, a subtree
with at most ``WIDTH`` nodes on a level however common its first turn is. Shards of the lowest rank
come first; then those of the next rank, which takes in the totals of the roots of the shards below.
"""

from __future__ import annotations

import math
import pickle
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.common import broadcast_within
from aerocast.llm.digests import EMPTY_SHA256, joined_sha256
from aerocast.session import cut_lineage, temporary_tables

WIDTH = 512
QUEUED = 1 << 18
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples with at most ``in_memory`` of them in memory and the rest in sorted runs on disk."""

    def __init__(self, in_memory: int):
        self.in_memory, self.heap, self.runs = in_memory, [], []

    def push(self, item: tuple) -> None:
        heappush(self.heap, item)
        if len(self.heap) > self.in_memory:
            self._next_of(self._spilled(sorted(self.heap)), len(self.runs))
            self.heap = []

    def pop_if(self, key: tuple) -> tuple | None:
        """The smallest item if it starts with ``key``."""
        spilled = bool(self.runs) and (not self.heap or self.runs[0][0] < self.heap[0])
        items = self.runs if spilled else self.heap
        if not items or (items[0][0] if spilled else items[0])[:len(key)] != key:
            return None
        if not spilled:
            return heappop(self.heap)
        item, number, run = heappop(self.runs)
        self._next_of(run, number)
        return item

    def _next_of(self, run: Iterator[tuple], number: int) -> None:
        item = next(run, None)
        if item is not None:
            heappush(self.runs, (item, number, run))

    @staticmethod
    def _spilled(items: list[tuple]) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:  # this worker's own, gone with it
            for at in range(0, len(items), 1024):
                pickle.dump(items[at:at + 1024], file)
            end = file.tell()
            file.seek(0)
            del items
            while file.tell() < end:
                yield from pickle.load(file)


def send_up(nodes: DataFrame, queued: int = QUEUED) -> DataFrame:
    """Subtree totals of nodes that lie in whole shards: ``node`` and ``TOTALS``.

    ``nodes`` has ``depth``, ``node``, ``parent`` (null for a shard's root), ``saved`` (of the node
    alone) and, as ``TOTALS``, what children in other shards sent.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(queued)
        for batch in batches:
            done = []
            for depth, node, parent, saved, children, leaves, total in zip(*(c.to_pylist() for c in batch.columns)):
                total += saved
                while (sent := queue.pop_if((-depth, node))) is not None:
                    children, leaves, total = children + 1, leaves + sent[3], total + sent[4]
                leaves = leaves or 1
                done.append((children, leaves, total))
                if parent is not None:
                    # The number of this node tells equal messages apart.
                    queue.push((1 - depth, parent, node, leaves, total))
            totals = zip(*done) if done else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array(t, pa.int64()) for t in totals)], ["node", *TOTALS])

    return nodes.select("depth", "node", "parent", "saved", *TOTALS).mapInArrow(run, "node binary, n_children long, n_leaves long, saved_tokens long")


def _binary(*halves: Column) -> Column:
    return F.concat(*[F.unhex(F.lpad(F.hex(h), 16, "0")) for h in halves])


def prefixes(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """A row for every conversation and number of first turns: ``conv_id``, ``depth``, ``node``, ``parent``, ``bytes``.

    A node's name is the exclusive or of 128-bit hashes of its turns with their places, so that a
    running window finds it and no text is moved. Turns without a number come first; those with equal
    numbers are ordered by hashes of role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).alias("bytes"),
                                F.xxhash64(role, text).alias("x"), F.xxhash64(text, F.lit("then"), role).alias("y"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    rows = rows.withColumn("depth", F.row_number().over(order))
    rows = rows.withColumns({"x": F.xxhash64("depth", "x", "y"), "y": F.xxhash64("y", "depth", "x")})
    order = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"nx": F.bit_xor("x").over(order), "ny": F.bit_xor("y").over(order)})
    none = F.lit(0).cast("long")
    roots = conv_ids.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("depth"), _binary(none, none).alias("node"),
                            F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("bytes"))
    parent = _binary(F.col("nx").bitwiseXOR(F.col("x")), F.col("ny").bitwiseXOR(F.col("y")))
    return rows.select("conv_id", "depth", _binary(F.col("nx"), F.col("ny")).alias("node"), parent.alias("parent"), "bytes").unionByName(roots)


def trie_nodes(paths: DataFrame, width: int = WIDTH) -> DataFrame:
    """The distinct nodes of written ``prefixes``, with ``conv_id`` (the smallest), ``n_convs``, ``rank`` and ``shard``.

    ``shard`` is the node at the top of the shard; ``parent_conv_id`` is set where the parent's rank is above 0.
    """
    # Few by their number of conversations: at most the rows of ``paths`` divided by ``width``.
    common = paths.groupBy("node").agg(F.count("*").alias("n"), F.min("conv_id").alias("first")).filter(F.col("n") >= width)
    rank = F.lit(0)
    for k in range(1, math.ceil(63 / math.log2(width))):
        rank += (F.col("n") >= width ** k).cast("int")
    common = cut_lineage(common.select("node", rank.alias("rank"), "first"), "common-nodes")
    paths = paths.join(broadcast_within(common, F.lit(40)), "node", "left").withColumn("rank", F.coalesce("rank", F.lit(0)))
    path = Window.partitionBy("conv_id")
    paths = paths.withColumns({"above": F.lag("first").over(path.orderBy("depth")), "shard": F.first("node").over(path.partitionBy("conv_id", "rank").orderBy("depth"))})
    same = [F.first(c).alias(c) for c in ("parent", "bytes", "rank", "shard")]
    return paths.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("above").alias("parent_conv_id"), *same)


def subtree_totals(nodes: DataFrame, queued: int = QUEUED) -> DataFrame:
    """``node`` and ``TOTALS`` for all of the written ``nodes``, rank by rank."""
    zeros = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in TOTALS]
    received = done = None
    for rank in range((nodes.agg(F.max("rank")).first()[0] or 0) + 1):
        own = nodes.filter(F.col("rank") == rank)
        inside = F.when(F.col("node") != F.col("shard"), F.col("parent"))
        own = own.withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
        own = own.join(received, "node", "left") if received is not None else own.withColumns({c: F.lit(None) for c in TOTALS})
        own = own.select("depth", "node", inside.alias("parent"), "saved", "shard", *zeros)
        totals = cut_lineage(send_up(own.repartition("shard").sortWithinPartitions(F.desc("depth"), "node"), queued), "subtree-totals")
        done = totals if done is None else done.unionByName(totals)
        # The roots of these and earlier shards have their parents in shards of higher ranks.
        roots = nodes.filter((F.col("rank") <= rank) & (F.col("node") == F.col("shard")) & F.col("parent").isNotNull()).select("node", "parent")
        received = done.join(roots, "node").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return done


def shared_beginnings(conversations: DataFrame, conv_ids: DataFrame | None = None, width: int = WIDTH, queued: int = QUEUED) -> DataFrame:
    """The trie of the conversations' first turns, one row per node.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored, and
    null roles and texts count as empty. ``conv_ids`` lists conversations that may have no turns. Returns
    ``conv_id`` (the smallest that starts with the node), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below or at the node), ``saved_tokens`` (bytes of text
    below or at it that need not be processed again) and ``ends_sha256`` (digest of the ids of
    conversations that end there). Without conversations there are no nodes.
    """
    with temporary_tables(conversations.sparkSession) as keep:
        ids = (conversations if conv_ids is None else conv_ids.unionByName(conversations.select("conv_id"))).select("conv_id").distinct()
        paths = cut_lineage(prefixes(conversations, ids), "prefixes")
        nodes = cut_lineage(trie_nodes(paths, width), "trie-nodes")
        totals = subtree_totals(nodes, queued)
        ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node")).withColumn("text", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
        ends = joined_sha256(ends.repartition("node").sortWithinPartitions("node", "conv_id"), "node", "text", ",", "ends_sha256")
        # Parents of rank 0 have fewer children than ``width``; the others' ids came with the paths.
        parents = nodes.filter("rank = 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
        return keep(nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
            "conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), "n_convs", *TOTALS,
            F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")), "prefix-trie")
